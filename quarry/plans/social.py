"""Creator-collection jobs over landed responses and stored snapshots.

Tables read from ``data_dir``: ``roster``, ``refresh_state``,
``profile_payloads``, ``video_payloads``, ``account_snapshot``,
``video_snapshot`` and ``video_messages``. ``as_of`` is the run time (UTC).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timeparts import month_label, utc_date
from quarry.operators import gaps, growth
from quarry.operators import social as SO
from quarry.session import new_run_dir
from quarry.sources.tables import overwrite_partitions, read_table, table_exists, write_table
from quarry.sources.topic import publish_messages, read_topic

COLLECTION_AS_OF = "2026-02-15T00:00:00"
REPLAY_FIRST_RUN = "2026-02-10T01:00:00"
REPLAY_LAST_RUN = "2026-02-15T00:00:00"
#: The period in which every tracked account is collected hourly.
TRACKED_FROM = dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc)
TRACKED_UNTIL = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- flat views


def flatten_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return SO.flatten_profiles(_t(spark, data_dir, "profile_payloads"))


def flatten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return SO.flatten_videos(_t(spark, data_dir, "video_payloads"))


def conform_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return SO.conform_entities(_t(spark, data_dir, "profile_payloads"))


def resolve_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    return SO.resolve_handles(_t(spark, data_dir, "roster"))


def accounts_due(spark: SparkSession, data_dir: str, as_of=COLLECTION_AS_OF) -> DataFrame:
    return SO.accounts_due(_t(spark, data_dir, "roster"), _t(spark, data_dir, "refresh_state"), as_of)


def _counted_fetches(spark, data_dir, as_of):
    due = accounts_due(spark, data_dir, as_of)
    fetches = SO.latest_fetches(due, _t(spark, data_dir, "profile_payloads"), as_of)
    return due, fetches.where(F.col("user_id").isNotNull())


def videos_of_due_accounts(spark: SparkSession, data_dir: str, as_of=COLLECTION_AS_OF) -> DataFrame:
    """Every list entry (no cap) of the fetch that refreshed each due handle."""
    _, counted = _counted_fetches(spark, data_dir, as_of)
    lists = SO.fetch_lists(counted, _t(spark, data_dir, "video_payloads"))
    return SO.video_entries(lists).select(
        F.col("username").alias("handle"), "collected_at", "position", F.col("v.id").alias("id")
    )


def cap_videos_per_account(spark: SparkSession, data_dir: str, cap: int = SO.VIDEOS_PER_RESPONSE) -> DataFrame:
    return SO.video_entries(_t(spark, data_dir, "video_payloads"), cap).select(
        "username", "collected_at", "position", F.col("v.id").alias("id")
    )


def unseen_videos(spark: SparkSession, data_dir: str, cap: int = SO.VIDEOS_PER_RESPONSE) -> DataFrame:
    ids = cap_videos_per_account(spark, data_dir, cap).where(F.col("id").isNotNull()).select("id").distinct()
    return ids.join(_t(spark, data_dir, "video_snapshot").select("id"), "id", "left_anti")


def _sightings(video_lists: DataFrame, profiles: DataFrame, cap: int) -> DataFrame:
    """Capped entries with values as stored, and the fetch's profile user id."""
    ids = profiles.select("username", "collected_at", F.col("userInfo.user.id").alias("user_id")).dropDuplicates(
        ["username", "collected_at"]
    )
    entries = SO.flatten_videos(video_lists, cap)
    return entries.join(ids, ["username", "collected_at"], "left")


def _next_snapshot(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = f"{new_run_dir(spark, job)}/snapshot"
    write_table(df, path)
    return spark.read.parquet(path)


def append_new_videos(spark: SparkSession, table: str, sightings: DataFrame) -> None:
    """Append to the videos table at ``table`` the first sighting of every id it
    does not hold; stored rows are never rewritten, and a rerun appends nothing."""
    fresh = SO.first_sightings(sightings).join(spark.read.parquet(table).select("id"), "id", "left_anti")
    # The new rows are staged first: the anti-join reads the table they go into.
    staged = f"{table}_staging"
    write_table(fresh.select(*SO.VIDEO_COLUMNS), staged)
    write_table(spark.read.parquet(staged), table, mode="append")


def insert_videos_once(spark: SparkSession, data_dir: str, cap: int = SO.VIDEOS_PER_RESPONSE) -> DataFrame:
    """The videos table with every first-seen video appended."""
    table = f"{new_run_dir(spark, 'insert_videos_once')}/videos"
    write_table(_t(spark, data_dir, "video_snapshot").select(*SO.VIDEO_COLUMNS), table)
    sightings = _sightings(_t(spark, data_dir, "video_payloads"), _t(spark, data_dir, "profile_payloads"), cap)
    append_new_videos(spark, table, sightings)
    return spark.read.parquet(table)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table after merging the latest profile of every id."""
    merged = SO.upsert_users(SO.conform_entities(_t(spark, data_dir, "profile_payloads")),
                             _t(spark, data_dir, "account_snapshot"))
    return _next_snapshot(spark, merged, "upsert_users")


def hourly_metrics_table(spark: SparkSession, video_lists: DataFrame, path: str) -> DataFrame:
    """Write hourly metrics partitioned by month of hour (replacing only the
    months present) and read the table back."""
    metrics = SO.hourly_video_metrics(video_lists).withColumn("month", month_label(utc_date(F.col("hour"))))
    overwrite_partitions(metrics, path, ["month"], sort_within=["video_id", "hour"])
    return spark.read.parquet(path).drop("month")


def hourly_video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'hourly_video_metrics')}/video_metrics_hourly"
    return hourly_metrics_table(spark, _t(spark, data_dir, "video_payloads"), path)


def creator_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers, views, likes, comments and shares gained per account and day."""
    return growth.creator_daily_growth(_t(spark, data_dir, "profile_payloads"), _t(spark, data_dir, "video_payloads"))


def collection_gaps(spark: SparkSession, data_dir: str, start=TRACKED_FROM, end=TRACKED_UNTIL) -> DataFrame:
    """When tracked accounts missed their hourly collection, and for how long."""
    return gaps.collection_gaps(resolve_handles(spark, data_dir), _t(spark, data_dir, "profile_payloads"), start, end)


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return SO.scored_videos(_t(spark, data_dir, "video_snapshot")).select("id", "engagement_score")


def video_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return SO.video_engagement(_t(spark, data_dir, "video_snapshot"), _t(spark, data_dir, "account_snapshot"))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return SO.key_violations(
        _t(spark, data_dir, "known_subjects"), _t(spark, data_dir, "known_courses"),
        _t(spark, data_dir, "known_packages"), _t(spark, data_dir, "account_snapshot"),
        _t(spark, data_dir, "video_snapshot"),
    )


# ---------------------------------------------------------------- messages


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return SO.encode_messages(_t(spark, data_dir, "account_snapshot"), _t(spark, data_dir, "video_snapshot"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return SO.decode_messages(_t(spark, data_dir, "video_messages"))


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return SO.route_messages(_t(spark, data_dir, "video_messages"))


def keyed_message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored users and videos to a topic and read back what landed."""
    topic = f"{new_run_dir(spark, 'keyed_message_sink')}/topic"
    publish_messages(encode_messages(spark, data_dir), topic)
    landed = read_topic(spark, topic)
    decoded = landed.select(
        F.col("key").cast("string").alias("key"),
        F.get_json_object(F.col("value").cast("string"), "$.type").alias("msg_type"),
        F.get_json_object(F.col("value").cast("string"), "$.data.id").alias("data_id"),
    )
    return decoded


def creator_engagement_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return SO.creator_engagement_windows(
        SO.route_messages(_t(spark, data_dir, "video_messages"), keep=["partition", "offset"])
    )


# ---------------------------------------------------------------- one collection run


@dataclass
class CollectionInputs:
    roster: DataFrame
    state: DataFrame
    profiles: DataFrame
    video_lists: DataFrame
    users: DataFrame
    videos: DataFrame

    @classmethod
    def landed(cls, spark: SparkSession, data_dir: str) -> "CollectionInputs":
        return cls(*(_t(spark, data_dir, n) for n in (
            "roster", "refresh_state", "profile_payloads", "video_payloads", "account_snapshot",
            "video_snapshot")))


def _instant(as_of) -> dt.datetime:
    t = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def _stamp(as_of) -> str:
    return _instant(as_of).strftime("%Y%m%dT%H%M%S")


def run_collection(spark: SparkSession, inputs: CollectionInputs, store: str, as_of=COLLECTION_AS_OF,
                   fetch_after=None, cap: int = SO.VIDEOS_PER_RESPONSE) -> str:
    """One collection run at ``as_of`` into ``store/<as_of>``; returns the folder.

    The videos table is ``inputs.videos`` plus the rows runs append to
    ``store/videos_added`` (one ``run`` partition per run): a run appends only
    ids that neither holds, so stored rows never change. Order of writes: new
    videos, users, messages, then refresh state, then the summary, which marks
    the run complete. A rerun at the same ``as_of`` finds the summary and
    changes nothing; a run that stopped half-way replaces its own partition.
    ``store/runs`` keeps one row of counts per run; see ``collect`` for a run that
    goes on from the last one.
    """
    stamp = _stamp(as_of)
    out = f"{store}/{stamp}"
    if table_exists(spark, f"{out}/summary"):
        return out
    due = SO.accounts_due(inputs.roster, inputs.state, as_of)
    latest = SO.latest_fetches(due, inputs.profiles, as_of, after=fetch_after)
    counted = latest.where(F.col("user_id").isNotNull())

    lists = SO.fetch_lists(counted, inputs.video_lists)
    entries = SO.video_entries(lists, cap).select(
        "username", "collected_at", "position", "user_id", *SO.flatten_video_entry()
    )
    added = f"{store}/videos_added"
    seen = inputs.videos.select("id").unionByName(
        _added_videos(spark, added).where(F.col("run") != stamp).select("id")
    )
    new_videos = SO.first_sightings(entries).join(seen, "id", "left_anti")
    overwrite_partitions(new_videos.select(*SO.VIDEO_COLUMNS).withColumn("run", F.lit(stamp)), added, ["run"])
    new_videos = _added_videos(spark, added).where(F.col("run") == stamp).select(*SO.VIDEO_COLUMNS)

    profiles = counted.select(
        F.col("user_id").alias("id"), F.col("handle").alias("username"),
        F.col("userInfo.user.nickname").alias("display_name"), F.col("userInfo.user.signature").alias("bio"),
        F.col("userInfo.stats.followerCount").alias("follower_count"),
        F.col("userInfo.stats.followingCount").alias("following_count"),
        F.col("collected_at").alias("created_at"), F.col("collected_at").alias("updated_at"),
    )
    write_table(SO.upsert_users(profiles, inputs.users), f"{out}/users")
    users = spark.read.parquet(f"{out}/users")
    refreshed_users = users.join(profiles.select("id").distinct(), "id", "left_semi")
    publish_messages(SO.encode_messages(refreshed_users, new_videos), f"{out}/messages")

    refreshed = due.join(counted.select("handle"), "handle", "left_semi").select("username")
    write_table(SO.advance_refresh_state(inputs.state, refreshed, as_of), f"{out}/state")

    ids = profiles.select("id").distinct().join(inputs.users.select("id", F.lit(True).alias("known")), "id", "left")
    before = inputs.users.select("id", F.struct(*SO.PROFILE_VALUES).alias("old"))
    after = refreshed_users.select("id", F.struct(*SO.PROFILE_VALUES).alias("new"))
    counts = {
        "accounts_due": due.count(),
        "users_refreshed": refreshed.count(),
        "users_inserted": ids.where("known IS NULL").count(),
        "users_changed": before.join(after, "id").where(~F.col("old").eqNullSafe(F.col("new"))).count(),
        "videos_new": new_videos.count(),
    }
    run = [(_instant(as_of), *counts.values(), stamp)]
    overwrite_partitions(spark.createDataFrame(run, RUN_SCHEMA), f"{store}/runs", ["run"])
    summary = {
        "accounts_due": counts["accounts_due"],
        "fetches_failed": counts["accounts_due"] - counts["users_refreshed"],
        **{name: counts[name] for name in ("users_refreshed", "users_inserted", "videos_new")},
        "messages_published": counts["users_refreshed"] + counts["videos_new"],
    }
    write_table(spark.createDataFrame(list(summary.items()), "metric string, value bigint"), f"{out}/summary")
    return out


RUN_SCHEMA = (
    "as_of timestamp, accounts_due bigint, users_refreshed bigint, users_inserted bigint, users_changed bigint, "
    "videos_new bigint, run string"
)


def collection_runs(spark: SparkSession, store: str) -> DataFrame:
    """One row of counts for every run in ``store`` (empty before the first)."""
    if not table_exists(spark, f"{store}/runs"):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(f"{store}/runs")


def collect(spark: SparkSession, data_dir: str, store: str, as_of=COLLECTION_AS_OF) -> str:
    """The next collection run: it starts from the users and refresh state that
    the latest run before ``as_of`` left in ``store``, the first run from the
    landed tables. Returns the run's folder."""
    inputs = CollectionInputs.landed(spark, data_dir)
    earlier = collection_runs(spark, store).where(F.col("as_of") < SO.ts_literal(as_of))
    last = earlier.agg(F.max_by("run", "as_of")).first()[0]
    if last:
        inputs.users = spark.read.parquet(f"{store}/{last}/users")
        inputs.state = spark.read.parquet(f"{store}/{last}/state")
    return run_collection(spark, inputs, store, as_of)


CONSECUTIVE_RUNS = ("2026-02-15T00:00:00", "2026-02-15T00:30:00", "2026-02-15T01:00:00")


def consecutive_collection_runs(spark: SparkSession, data_dir: str, runs=CONSECUTIVE_RUNS) -> DataFrame:
    """The counts of several runs, each going on from the one before."""
    store = new_run_dir(spark, "consecutive_collection_runs")
    for as_of in runs:
        collect(spark, data_dir, store, as_of)
    return collection_runs(spark, store).drop("run")


VIDEO_TABLE_SCHEMA = (
    "id string, user_id string, caption string, create_time timestamp, like_count bigint, "
    "comment_count bigint, view_count bigint, share_count bigint, collected_at timestamp"
)


def _added_videos(spark: SparkSession, added: str) -> DataFrame:
    """Rows appended by runs, with their run partition (empty before the first run)."""
    schema = VIDEO_TABLE_SCHEMA + ", run string"
    if not table_exists(spark, added):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(added)


def videos_table(spark: SparkSession, inputs: CollectionInputs, store: str) -> DataFrame:
    """The stored videos table: the base snapshot plus every appended run."""
    base = inputs.videos.select(*SO.VIDEO_COLUMNS)
    return base.unionByName(_added_videos(spark, f"{store}/videos_added").select(*SO.VIDEO_COLUMNS))


def _one_run(spark, data_dir, as_of, job):
    return run_collection(spark, CollectionInputs.landed(spark, data_dir), new_run_dir(spark, job), as_of)


def social_incremental_etl(spark: SparkSession, data_dir: str, as_of=COLLECTION_AS_OF) -> DataFrame:
    """The videos table after one collection run."""
    inputs = CollectionInputs.landed(spark, data_dir)
    store = new_run_dir(spark, "social_incremental_etl")
    run_collection(spark, inputs, store, as_of)
    return videos_table(spark, inputs, store)


def social_run_summary(spark: SparkSession, data_dir: str, as_of=COLLECTION_AS_OF) -> DataFrame:
    return spark.read.parquet(f"{_one_run(spark, data_dir, as_of, 'social_run_summary')}/summary")


def advance_refresh_state(spark: SparkSession, data_dir: str, as_of=COLLECTION_AS_OF) -> DataFrame:
    return spark.read.parquet(f"{_one_run(spark, data_dir, as_of, 'advance_refresh_state')}/state")


# ---------------------------------------------------------------- hourly replay


def hourly_fetches(inputs: CollectionInputs, first_run, last_run) -> DataFrame:
    """The fetches that hourly runs from ``first_run`` to ``last_run`` count.

    With an hourly cadence and a one-hour refresh interval every account is due
    at every run (a run marks refreshed accounts with its as_of, which is
    exactly one interval before the next run). So each run takes, per handle,
    the latest fetch of ``(as_of - 1h, as_of]``, if its profile has an id.
    """
    handles = SO.resolve_handles(inputs.roster).select(F.col("handle").alias("username")).distinct()
    p = inputs.profiles.join(handles, "username", "left_semi")
    micros = F.unix_micros("collected_at")
    hour = 3_600_000_000
    run_at = F.timestamp_micros(micros + F.pmod(F.lit(hour) - F.pmod(micros, F.lit(hour)), F.lit(hour)))
    p = p.withColumn("run_at", run_at).where(
        (F.col("run_at") >= SO.ts_literal(first_run)) & (F.col("run_at") <= SO.ts_literal(last_run))
    )
    latest = p.groupBy("username", "run_at").agg(F.max(F.struct("collected_at", "userInfo")).alias("f"))
    return latest.select(
        F.col("username").alias("handle"), "run_at", F.col("f.collected_at").alias("collected_at"),
        F.col("f.userInfo.user.id").alias("user_id"),
    ).where(F.col("user_id").isNotNull())


def replay_hourly_runs(inputs: CollectionInputs, first_run, last_run, cap: int = SO.VIDEOS_PER_RESPONSE) -> DataFrame:
    """The videos table after hourly runs from ``first_run`` to ``last_run``,
    computed as one set-based job: a video keeps its earliest counted sighting."""
    lists = SO.fetch_lists(hourly_fetches(inputs, first_run, last_run), inputs.video_lists)
    entries = SO.video_entries(lists, cap).select(
        "username", "collected_at", "position", "user_id", *SO.flatten_video_entry()
    )
    return SO.add_new_videos(inputs.videos, SO.first_sightings(entries))


def replayed_state(inputs: CollectionInputs, first_run, last_run) -> DataFrame:
    """The refresh state after those runs: each account's last counted run."""
    last = hourly_fetches(inputs, first_run, last_run).groupBy("handle").agg(F.max("run_at").alias("last_update"))
    return SO.resolve_handles(inputs.roster).join(last, "handle").select("username", "last_update")


def hourly_collection_replay(spark: SparkSession, data_dir: str, first_run=REPLAY_FIRST_RUN,
                             last_run=REPLAY_LAST_RUN) -> DataFrame:
    """Store the videos table and the refresh state after the replayed runs, so
    that collection can go on from them; return the videos."""
    inputs, out = CollectionInputs.landed(spark, data_dir), new_run_dir(spark, "hourly_collection_replay")
    write_table(replay_hourly_runs(inputs, first_run, last_run), f"{out}/videos")
    write_table(replayed_state(inputs, first_run, last_run), f"{out}/state")
    return spark.read.parquet(f"{out}/videos")
