"""Creator collection: landed profile and video-list responses to tables.

Responses are landed per fetch (username, collected_at). Every step here is a
set operation over those fetches: the latest fetch per account is an
aggregate, "already seen" is an anti-join, first-seen-wins is a min over
(collected_at, position) per video id, and an upsert is a full outer join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import messages as M
from quarry.functions.cleaning import epoch_seconds_text, resolve_handle
from quarry.functions.scoring import engagement_score
from quarry.functions.timeparts import utc_hour

REFRESH_INTERVAL_SECONDS = 3600
VIDEOS_PER_RESPONSE = 20

PROFILE_SCHEMA = (
    "username string, collected_at timestamp, userInfo struct<user struct<id string, nickname string, "
    "signature string>, stats struct<followerCount bigint, followingCount bigint, heartCount bigint, "
    "videoCount bigint>>"
)
VIDEO_LIST_SCHEMA = (
    "username string, collected_at timestamp, videos array<struct<id string, desc string, "
    "createTime string, stats struct<diggCount bigint, commentCount bigint, playCount bigint, "
    "shareCount bigint>>>"
)
USER_COLUMNS = ["id", "username", "display_name", "bio", "follower_count", "following_count",
                "created_at", "updated_at"]
PROFILE_VALUES = ["username", "display_name", "bio", "follower_count", "following_count"]
VIDEO_COLUMNS = ["id", "user_id", "caption", "create_time", "like_count", "comment_count",
                 "view_count", "share_count", "collected_at"]


def ts_literal(value) -> Column:
    """A timestamp literal from an ISO text (UTC) or a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


# ---------------------------------------------------------------- flattening


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """id, nickname, signature and the four counters of each profile response."""
    u, s = "userInfo.user", "userInfo.stats"
    return profiles.select(
        "username", "collected_at",
        F.col(f"{u}.id").alias("id"), F.col(f"{u}.nickname").alias("nickname"),
        F.col(f"{u}.signature").alias("signature"),
        F.col(f"{s}.followerCount").alias("follower_count"),
        F.col(f"{s}.followingCount").alias("following_count"),
        F.col(f"{s}.heartCount").alias("heart_count"),
        F.col(f"{s}.videoCount").alias("video_count"),
    )


def video_entries(video_lists: DataFrame, cap: int | None = None) -> DataFrame:
    """One row per list entry: username, collected_at, position (1-based) and
    the raw entry; with ``cap`` only positions 1..cap (before any skipping)."""
    videos = F.col("videos") if cap is None else F.slice("videos", 1, cap)
    carried = [c for c in video_lists.columns if c != "videos"]
    return video_lists.select(*carried, F.posexplode(videos).alias("_pos", "v")).select(
        *carried, (F.col("_pos") + 1).cast("int").alias("position"), "v"
    )


def flatten_video_entry(prefix: str = "v") -> list[Column]:
    """Video-table values of a list entry: caption '' when missing, create_time
    1970-01-01 when missing or unparsable, counters 0 when missing."""
    st = f"{prefix}.stats"
    zero = F.lit(0).cast("bigint")
    return [
        F.col(f"{prefix}.id").alias("id"),
        F.coalesce(F.col(f"{prefix}.desc"), F.lit("")).alias("caption"),
        epoch_seconds_text(F.col(f"{prefix}.createTime")).alias("create_time"),
        F.coalesce(F.col(f"{st}.diggCount"), zero).alias("like_count"),
        F.coalesce(F.col(f"{st}.commentCount"), zero).alias("comment_count"),
        F.coalesce(F.col(f"{st}.playCount"), zero).alias("view_count"),
        F.coalesce(F.col(f"{st}.shareCount"), zero).alias("share_count"),
    ]


def flatten_videos(video_lists: DataFrame, cap: int | None = None) -> DataFrame:
    return video_entries(video_lists, cap).select(
        "username", "collected_at", "position", *flatten_video_entry()
    )


def conform_entities(profiles: DataFrame) -> DataFrame:
    """Profiles with an id as users-table rows; audit times are the fetch time."""
    flat = flatten_profiles(profiles).where(F.col("id").isNotNull())
    return flat.select(
        "id", "username", F.col("nickname").alias("display_name"), F.col("signature").alias("bio"),
        "follower_count", "following_count",
        F.col("collected_at").alias("created_at"), F.col("collected_at").alias("updated_at"),
    )


# ---------------------------------------------------------------- accounts


def resolve_handles(roster: DataFrame) -> DataFrame:
    return roster.select("username", "url", resolve_handle(F.col("url"), F.col("username")).alias("handle"))


def accounts_due(roster: DataFrame, state: DataFrame, as_of,
                 interval_seconds: int = REFRESH_INTERVAL_SECONDS) -> DataFrame:
    """Roster accounts never refreshed, or last refreshed ``interval`` or more ago."""
    cutoff = ts_literal(as_of) - F.expr(f"INTERVAL {interval_seconds} SECONDS")
    last = state.select("username", "last_update")
    return (
        resolve_handles(roster)
        .join(last, "username", "left")
        .where(F.col("last_update").isNull() | (F.col("last_update") <= cutoff))
        .select("username", "handle", "last_update")
    )


def latest_fetches(due: DataFrame, profiles: DataFrame, as_of, after=None) -> DataFrame:
    """Per due handle, its latest profile fetch with collected_at <= as_of
    (and > ``after`` when given): handle, collected_at, user_id and the
    profile fields. Copies of a fetch agree, so the max is well defined."""
    p = profiles.where(F.col("collected_at") <= ts_literal(as_of))
    if after is not None:
        p = p.where(F.col("collected_at") > ts_literal(after))
    handles = due.select(F.col("handle").alias("username")).distinct()
    latest = (
        p.join(handles, "username", "left_semi")
        .groupBy("username")
        .agg(F.max(F.struct("collected_at", "userInfo")).alias("f"))
    )
    return latest.select(
        F.col("username").alias("handle"), F.col("f.collected_at").alias("collected_at"),
        F.col("f.userInfo").alias("userInfo"), F.col("f.userInfo.user.id").alias("user_id"),
    )


def fetch_lists(fetches: DataFrame, video_lists: DataFrame) -> DataFrame:
    """The video list of each fetch (copies of a response collapsed)."""
    wanted = fetches.select(F.col("handle").alias("username"), "collected_at", "user_id")
    return video_lists.join(wanted, ["username", "collected_at"]).dropDuplicates(["username", "collected_at"])


def first_sightings(sightings: DataFrame) -> DataFrame:
    """Per video id, the sighting with the earliest collected_at, then lowest
    position (then username): one grouped min, combined map-side."""
    keep = ["user_id", "caption", "create_time", "like_count", "comment_count", "view_count",
            "share_count"]
    first = sightings.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min(F.struct("collected_at", "position", "username", *keep)).alias("s")
    )
    return first.select("id", *[F.col(f"s.{c}").alias(c) for c in keep], F.col("s.collected_at").alias("collected_at"))


def add_new_videos(snapshot: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The videos table plus rows whose id it does not hold; stored rows never change."""
    fresh = new_rows.join(snapshot.select("id"), "id", "left_anti")
    return snapshot.select(*VIDEO_COLUMNS).unionByName(fresh.select(*VIDEO_COLUMNS))


def upsert_users(profiles_as_users: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge the latest profile per id into the users table: created_at kept,
    updated_at moved to the fetch time only when a value changed."""
    vals = PROFILE_VALUES
    latest = profiles_as_users.groupBy("id").agg(
        F.max(F.struct("updated_at", *vals)).alias("p")
    ).select("id", *[F.col(f"p.{c}").alias(f"p_{c}") for c in vals], F.col("p.updated_at").alias("p_at"))
    old = snapshot.select("id", *[F.col(c).alias(f"o_{c}") for c in vals], "created_at", "updated_at",
                          F.lit(True).alias("_stored"))
    merged = old.join(latest, "id", "full_outer")
    in_profile = F.col("p_at").isNotNull()
    in_old = F.col("_stored").isNotNull()
    changed = F.lit(False)
    for c in vals:
        changed = changed | ~F.col(f"o_{c}").eqNullSafe(F.col(f"p_{c}"))
    return merged.select(
        "id",
        *[F.when(in_profile, F.col(f"p_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in vals],
        F.when(in_old, F.col("created_at")).otherwise(F.col("p_at")).alias("created_at"),
        F.when(in_profile & (~in_old | changed), F.col("p_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def advance_refresh_state(state: DataFrame, refreshed_usernames: DataFrame, as_of) -> DataFrame:
    """State with every refreshed username's last_update set to as_of."""
    refreshed = refreshed_usernames.select("username").distinct().withColumn("last_update", ts_literal(as_of))
    kept = state.select("username", "last_update").join(refreshed.select("username"), "username", "left_anti")
    return kept.unionByName(refreshed)


# ---------------------------------------------------------------- metrics


def hourly_video_metrics(video_lists: DataFrame) -> DataFrame:
    """Last observed counters per video and UTC hour, from every list entry
    with an id and stats. Equal times: the largest playCount wins, NULL last."""
    obs = video_entries(video_lists).where(F.col("v.id").isNotNull() & F.col("v.stats").isNotNull())
    st = "v.stats"
    best = obs.groupBy(F.col("v.id").alias("video_id"), utc_hour(F.col("collected_at")).alias("hour")).agg(
        F.max(
            F.struct(
                "collected_at", F.col(f"{st}.playCount").alias("view_count"),
                F.col(f"{st}.diggCount").alias("like_count"), F.col(f"{st}.commentCount").alias("comment_count"),
                F.col(f"{st}.shareCount").alias("share_count"),
            )
        ).alias("o")
    )
    return best.select(
        "video_id", "hour", "o.like_count", "o.comment_count", "o.view_count", "o.share_count", "o.collected_at"
    )


def scored_videos(videos: DataFrame) -> DataFrame:
    return videos.withColumn(
        "engagement_score",
        engagement_score(F.col("like_count"), F.col("comment_count"), F.col("share_count"), F.col("view_count")),
    )


def video_engagement(videos: DataFrame, users: DataFrame) -> DataFrame:
    """Videos whose author is a known user, with username and score."""
    authors = users.select(F.col("id").alias("user_id"), "username").dropDuplicates(["user_id"])
    return scored_videos(videos.select(*VIDEO_COLUMNS).join(authors, "user_id")).select(
        *VIDEO_COLUMNS, "username", "engagement_score"
    )


# ---------------------------------------------------------------- messages


def encode_messages(users: DataFrame, videos: DataFrame) -> DataFrame:
    """Users keyed by username and videos keyed by id, as typed JSON envelopes."""
    u = users.select(
        F.col("username").alias("key"), F.lit(M.USER_MESSAGE).alias("type"),
        M.encode_value(M.USER_MESSAGE, F.struct(*USER_COLUMNS)).alias("value"),
    )
    v = videos.select(
        F.col("id").alias("key"), F.lit(M.VIDEO_MESSAGE).alias("type"),
        M.encode_value(M.VIDEO_MESSAGE, F.struct(*VIDEO_COLUMNS)).alias("value"),
    )
    return u.unionByName(v)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message as partition, offset, msg_type and the nine video fields."""
    m = messages.select("partition", "offset", F.explode(F.array(M.parsed_message(F.col("value")))).alias("m"))
    return m.select("partition", "offset", M.message_field(F.col("m"), "$.type").alias("msg_type"), *M.message_data(F.col("m")))


def _routed(messages: DataFrame, kind: str, fields: str, keep: list[str] | None) -> DataFrame:
    """Messages of one kind with their fields. Both steps generate rows, so a filter on
    what they return doesn't parse a message or read its fields again."""
    keep = keep or []
    m = messages.select(*keep, F.explode(F.array(M.parsed_message(F.col("value")))).alias("m"))
    ours = m.where(M.message_field(F.col("m"), "$.type") == kind)
    return ours.select(*keep, F.inline(F.array(F.struct(*M.message_data(F.col("m"), fields)))))


def route_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Video messages only, payload expanded; ``keep`` carries message columns."""
    return _routed(messages, M.VIDEO_MESSAGE, M.VIDEO_FIELDS, keep)


def route_user_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Profile messages only, payload expanded; ``keep`` carries message columns."""
    return _routed(messages, M.USER_MESSAGE, M.USER_FIELDS, keep)


def newest_rows(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the one that is largest in ``order`` (NULL lowest)."""
    rest = [c for c in rows.columns if c not in key + order]
    newest = rows.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_r"))
    return newest.select(*key, *(F.col(f"_r.{c}").alias(c) for c in order + rest)).select(*rows.columns)


def engagement_totals(grouped) -> DataFrame:
    """Videos, counter sums and the guarded engagement ratio of grouped video rows."""
    totals = grouped.agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("like_count").alias("likes"), F.sum("comment_count").alias("comments"),
        F.sum("share_count").alias("shares"), F.sum("view_count").alias("views"),
    )
    weighted = 2.0 * F.col("likes") + 3.0 * F.col("comments") + 5.0 * F.col("shares")
    return totals.withColumn("engagement", F.when(F.col("views") > 0, weighted / F.col("views").cast("double")))


def creator_engagement_windows(routed: DataFrame, window: str = "1 hour") -> DataFrame:
    """Per creator and tumbling window of collected_at: each video's latest
    row, then counts, counter sums and the guarded engagement ratio."""
    rows = routed.dropna(subset=["id", "user_id", "collected_at"]).withColumn(
        "window_start", F.window("collected_at", window).start)
    order = ["collected_at"] + [c for c in ("partition", "offset") if c in routed.columns]
    counters = ["like_count", "comment_count", "share_count", "view_count"]
    latest = newest_rows(rows.select("user_id", "window_start", "id", *order, *counters), ["user_id", "window_start", "id"], order)
    return engagement_totals(latest.groupBy("user_id", "window_start"))


# ---------------------------------------------------------------- integrity


def _duplicates(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    value = F.col(cols[0]).cast("string") if len(cols) == 1 else F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    nonnull = df
    for c in cols:
        nonnull = nonnull.where(F.col(c).isNotNull())
    return (
        nonnull.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("column_name"), "value",
                F.lit("duplicate").alias("violation"), "rows")
    )


def _orphans(child: DataFrame, table: str, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    return (
        child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")
        .groupBy(F.col(fk).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), F.lit(fk).alias("column_name"), "value",
                F.lit("orphan").alias("violation"), "rows")
    )


def key_violations(subjects, courses, packages, users, videos) -> DataFrame:
    """Orphan foreign keys and duplicated unique keys; NULL never violates."""
    parts = [
        _orphans(courses, "known_courses", "subject_id", subjects, "subject_id"),
        _orphans(videos, "video_snapshot", "user_id", users, "id"),
        _duplicates(subjects, "known_subjects", ["subject_id"]),
        _duplicates(subjects, "known_subjects", ["subject_name"]),
        _duplicates(courses, "known_courses", ["course_id"]),
        _duplicates(courses, "known_courses", ["course_name", "subject_id"]),
        _duplicates(packages, "known_packages", ["package_id"]),
        _duplicates(packages, "known_packages", ["package_name"]),
        _duplicates(users, "account_snapshot", ["id"]),
        _duplicates(users, "account_snapshot", ["username"]),
        _duplicates(videos, "video_snapshot", ["id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
