"""Creator tables kept from the topic, and runs that go on from one another.
All messages and events are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quarry.operators import growth, journeys
from quarry.operators import social as SO
from quarry.plans import social
from quarry.session import new_run_dir
from quarry.streaming import creators

from result_rows import rows_of

RECORD = "value string, partition int, offset bigint"


def video(at, views, likes=1, id="v", user="u"):
    data = {"id": id, "user_id": user, "view_count": views, "like_count": likes, "comment_count": 0, "share_count": 0,
            "collected_at": at}
    return json.dumps({"type": "video_data", "data": data})


def user(at, followers, id="u", name="nick"):
    data = {"id": id, "username": name, "display_name": name.upper(), "follower_count": followers, "updated_at": at}
    return json.dumps({"type": "user_data", "data": data})


BATCHES = [
    [(video("2026-02-10T01:10:00", 10), 0, 1), (user("2026-02-10T01:00:00", 5), 0, 2)],
    [(video("2026-02-10T01:50:00", 20), 0, 3), (video("2026-02-10T02:00:00", 30), 1, 1), (user(None, 1), 1, 2), ("junk", 1, 3)],
    [(video("2026-02-10T01:20:00", 15), 1, 4), (user("2026-02-10T03:00:00", 9), 0, 4), (video(None, 99), 0, 5),
     (video("2026-02-10T01:30:00", 7, id="w", user="other"), 0, 6)],
]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 1, 2, 2)])
def test_arrival_order_and_repeats_change_nothing(spark, order):
    run = new_run_dir(spark, "creators")
    for number, batch in enumerate(order):
        records = spark.createDataFrame(BATCHES[batch], RECORD)
        creators.update_windows(records, f"{run}/states", f"{run}/windows")
        creators.update_creators(records, number, f"{run}/users", f"{run}/videos")
    windows = {(r.user_id, r.window_start.hour): (r.videos, r.views) for r in creators.read_windows(spark, f"{run}/windows").collect()}
    assert windows == {("u", 1): (1, 20), ("u", 2): (1, 30), ("other", 1): (1, 7)}
    board = creators.creator_scoreboard(*creators.read_creators(spark, f"{run}/users", f"{run}/videos"))
    assert {tuple(r)[:9] for r in board.collect()} == {("u", "nick", "NICK", 9, 1, 1, 0, 0, 30), ("other", None, None, None, 1, 1, 0, 0, 7)}


def test_late_message_rewrites_only_its_hour(spark):
    run = new_run_dir(spark, "late")
    update = lambda batch: creators.update_windows(spark.createDataFrame(batch, RECORD), f"{run}/states", f"{run}/windows")
    files = lambda: {f for f in spark.read.parquet(f"{run}/windows").inputFiles() if "T02" in f}
    update(BATCHES[0] + BATCHES[1])
    before = files()
    update([(video("2026-02-10T01:55:00", 21), 2, 1)])
    assert files() == before and {r.views for r in creators.read_windows(spark, f"{run}/windows").collect()} == {21, 30}


def test_batch_is_read_once_for_each_table(spark):
    run, read = new_run_dir(spark, "once"), spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    records = lambda batch: spark.createDataFrame(BATCHES[batch], RECORD).mapInPandas(counted, RECORD)
    creators.update_creators(records(0), 0, f"{run}/users", f"{run}/videos")
    before = read.value
    creators.update_creators(records(1), 1, f"{run}/users", f"{run}/videos")
    assert read.value - before == 2 * len(BATCHES[1])


def test_runs_go_on_from_what_the_last_one_stored(spark, sf001):
    store = new_run_dir(spark, "runs")
    first, second, third = social.CONSECUTIVE_RUNS
    one = social.collect(spark, sf001, store, first)
    users = {r.id: r.created_at for r in spark.read.parquet(f"{one}/users").collect()}
    social.collect(spark, sf001, store, second)
    last = social.collect(spark, sf001, store, third)
    due = {r.as_of: (r.accounts_due, r.users_refreshed) for r in social.collection_runs(spark, store).collect()}
    (d1, r1), (d2, _), (d3, _) = (due[k] for k in sorted(due))
    # Accounts refreshed half an hour ago are not due, an hour ago they are.
    assert d2 <= d1 - r1 + spark.read.parquet(f"{sf001}/refresh_state.parquet").count() and d3 >= r1
    after = {r.id: r.created_at for r in spark.read.parquet(f"{last}/users").collect()}
    assert users.items() <= after.items()
    tables = lambda: [rows_of(spark.read.parquet(f"{store}/{t}")) for t in ("runs", "videos_added", last.rpartition("/")[2] + "/state")]
    before = tables()
    assert social.collect(spark, sf001, store, third) == last and tables() == before


def test_gains_skip_gaps_and_count_young_videos_whole(spark):
    day = lambda d, h=0: dt.datetime(2026, 2, d, h)
    stats = lambda views: (None, None, views, None)
    lists = spark.createDataFrame([
        ("a", day(1), [("old", None, "1600000000.5", stats(100))]),
        ("a", day(1, 5), [("old", None, None, None), ("new", None, "1769923800", stats(7)), ("new", None, None, stats(3))]),
        ("a", day(2), [("old", None, None, stats(90)), ("new", None, None, stats(None)), (None, None, None, stats(5))]),
        ("a", day(2), [("old", None, None, stats(90)), ("new", None, None, stats(None)), (None, None, None, stats(5))]),
        ("a", day(3), None),
    ], SO.VIDEO_LIST_SCHEMA)
    profile = lambda n: ((None, None, None), (n, None, None, None))
    profiles = spark.createDataFrame(
        [("a", day(1), profile(10)), ("a", day(2), profile(None)), ("a", day(4), profile(25)), ("b", day(4), None)], SO.PROFILE_SCHEMA)
    got = {(r.username, r.day.day): (r.followers, r.followers_gain, r.views_gain, r.likes_gain)
           for r in growth.creator_daily_growth(profiles, lists).collect()}
    assert got == {("a", 1): (10, None, 7, None), ("a", 2): (None, None, -10, None), ("a", 3): (None, None, None, None),
                   ("a", 4): (25, 15, None, None), ("b", 4): (None, None, None, None)}


def test_journeys_equal_brute_force(spark):
    start = dt.datetime(2026, 3, 1)
    # Times repeat and spread over several hours.
    kinds = ["view", "click", "view", "purchase", "Click", "click", "purchase"]
    rows = [(i, kinds[(i * 5 + i // 7) % 7], start + dt.timedelta(minutes=(i * 37 % 60) * 10), i % 3 or None, f"c{i}" if i % 4 else None)
            for i in range(120)]
    events = spark.createDataFrame(rows, "event_id bigint, event_type string, event_time timestamp, user_id bigint, content_id string")
    got = {r.event_id: (r.views, r.clicks, r.journey_start, r.last_content_id)
           for r in journeys.purchase_journeys(events.withColumn("amount", F.lit(None).cast("decimal(10,2)"))).collect()}
    expected = {}
    for i, kind, at, who, _ in rows:
        if kind == "purchase" and who:
            before = max((e[2] for e in rows if e[3] == who and e[1] == "purchase" and e[2] < at), default=dt.datetime.min)
            steps = [e for e in rows if e[3] == who and e[1] in ("view", "click") and before < e[2] <= at]
            named = max(((e[2], e[0], e[4]) for e in steps if e[4]), default=(None,) * 3)
            expected[i] = (sum(e[1] == "view" for e in steps), sum(e[1] == "click" for e in steps),
                           min((e[2] for e in steps), default=None), named[2])
    assert got == expected and len(got) > 10
