"""Creator and event operators on small rows built here, plus laws checked on
the landed tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions import messages as M
from quarry.operators import social as SO
from quarry.plans import events as EV
from quarry.sources.sheets import infer_csv_types
from quarry.sources.tables import read_table

from result_rows import rows_of

AS_OF = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
ROSTER = "username string, url string"
STATE = "username string, last_update timestamp"


def test_accounts_due_boundaries(spark):
    roster = spark.createDataFrame(
        [("a", "https://h/@a_b?x=1"), ("b", None), ("c", "https://h/"), ("d", "https://h/@d/video/1")], ROSTER)
    state = spark.createDataFrame(
        [("a", AS_OF - dt.timedelta(seconds=3599)), ("b", AS_OF - dt.timedelta(seconds=3600)),
         ("gone", AS_OF - dt.timedelta(days=3))], STATE)
    due = {r["username"]: r["handle"] for r in SO.accounts_due(roster, state, AS_OF).collect()}
    assert due == {"b": "b", "c": "c", "d": "d"}


def _lists(spark, rows):
    return spark.createDataFrame(rows, SO.VIDEO_LIST_SCHEMA)


def _video(i, plays=10):
    return (str(i), f"caption {i}", "1770381500", (1, 2, plays, 3))


def test_cap_applies_before_skipping_seen(spark):
    t = dt.datetime(2026, 2, 14, 10)
    lists = _lists(spark, [("a", t, [_video(i) for i in range(25)])])
    seen = spark.createDataFrame([(str(i),) for i in range(20)], "id string")
    capped = SO.video_entries(lists, 20).select(F.col("v.id").alias("id"))
    assert capped.count() == 20
    assert capped.join(seen, "id", "left_anti").count() == 0


def test_first_sighting_wins_and_rerun_changes_nothing(spark):
    t1, t2 = dt.datetime(2026, 2, 14, 10), dt.datetime(2026, 2, 14, 11)
    # Made-up responses: video 1 appears twice with growing counters, video 2
    # has no stats, and one entry has no id.
    lists = _lists(spark, [
        ("a", t2, [_video(1, plays=99), _video(2)]),
        ("a", t1, [_video(1, plays=5), (None, None, None, None), ("2", None, "1.5e9", None)]),
    ])
    entries = SO.flatten_videos(lists, 20).withColumn("user_id", F.lit("u"))
    snapshot = spark.createDataFrame([], ", ".join(
        ["id string", "user_id string", "caption string", "create_time timestamp", "like_count bigint",
         "comment_count bigint", "view_count bigint", "share_count bigint", "collected_at timestamp"]))
    once = SO.add_new_videos(snapshot, SO.first_sightings(entries))
    rows = {r["id"]: r for r in once.collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"]["view_count"] == 5 and rows["1"]["collected_at"] == t1
    assert rows["2"]["view_count"] == 0 and rows["2"]["caption"] == ""
    assert rows["2"]["create_time"] == dt.datetime(2017, 7, 14, 2, 40)
    twice = SO.add_new_videos(once, SO.first_sightings(entries))
    assert rows_of(twice) == rows_of(once)


def test_upsert_users_keeps_created_and_moves_updated_only_on_change(spark):
    old = spark.createDataFrame(
        [("1", "a", "A", None, 10, 1, dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)),
         ("2", "b", "B", "bio", 20, 2, dt.datetime(2025, 1, 2), dt.datetime(2025, 6, 2)),
         ("3", "c", "C", None, 30, 3, dt.datetime(2025, 1, 3), dt.datetime(2025, 6, 3))],
        "id string, username string, display_name string, bio string, follower_count bigint, "
        "following_count bigint, created_at timestamp, updated_at timestamp")
    t = dt.datetime(2026, 2, 14)
    profiles = spark.createDataFrame(
        [("1", "a", "A", None, 10, 1, t, t),            # unchanged, NULL equals NULL
         ("2", "b", "B", None, 21, 2, t, t),            # changed; NULL overwrites
         ("4", "d", "D", None, None, None, t, t)],      # new
        old.schema)
    merged = {r["id"]: r for r in SO.upsert_users(profiles, old).collect()}
    assert merged["1"]["updated_at"] == dt.datetime(2025, 6, 1)
    assert merged["2"]["updated_at"] == t and merged["2"]["bio"] is None
    assert merged["2"]["created_at"] == dt.datetime(2025, 1, 2)
    assert merged["3"]["updated_at"] == dt.datetime(2025, 6, 3)
    assert merged["4"]["created_at"] == merged["4"]["updated_at"] == t
    again = SO.upsert_users(profiles, SO.upsert_users(profiles, old))
    assert rows_of(again) == rows_of(SO.upsert_users(profiles, old))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encoded_messages_decode_to_the_rows(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    users, videos = read_table(spark, d, "account_snapshot"), read_table(spark, d, "video_snapshot")
    msgs = SO.encode_messages(users, videos)
    back_u, back_v = SO.route_user_messages(msgs), SO.route_messages(msgs)
    assert rows_of(back_u) == rows_of(users.select(*SO.USER_COLUMNS))
    assert rows_of(back_v) == rows_of(videos.select(*SO.VIDEO_COLUMNS))
    keys = rows_of(msgs.select("key", "type"))
    assert len(keys) == users.count() + videos.count()


def test_malformed_and_user_messages_do_not_route(spark):
    # Made-up topic records: broken JSON, a user message, a video message.
    rows = [(b"k", b"{bad"), (b"u", b'{"type": "user_data", "data": {"id": "1"}}'),
            (b"v", b'{"type": "video_data", "data": {"id": "9", "view_count": "12", "like_count": 1.5}}')]
    msgs = spark.createDataFrame(rows, "key binary, value binary")
    routed = SO.route_messages(msgs).collect()
    assert [(r["id"], r["view_count"], r["like_count"]) for r in routed] == [("9", None, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_within_bound(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in EV.unique_event_counts(spark, d).collect()}
    approx = EV.approx_unique_event_counts(spark, d).collect()
    assert len(approx) == len(exact)
    for r in approx:
        rows, distinct = exact[(r["event_date"], r["event_type"])]
        assert r["rows"] == rows
        assert abs(r["distinct_events_est"] - distinct) <= 0.05 * distinct


def test_schema_inference_reads_every_value(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("csv"))
    # Made-up CSV: one column per type, an empty column, and a column whose
    # last value is junk, which makes it text.
    lines = ["i,b,d,f,dt,ts,s,e,j",
             "1,3000000000,1.5,true,2024-01-02,2024-01-02 10:00:00,x,,7",
             "-2,4,2,false,2024-02-03,2024-02-03 11:30:00,1,,8",
             ",,,,,,,,nine"]
    with open(os.path.join(folder, "sheet.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = [tuple(r) for r in infer_csv_types(spark, folder).orderBy("position").collect()]
    assert [r[2] for r in got] == ["int", "bigint", "double", "boolean", "date", "timestamp", "string",
                                   "string", "string"]
