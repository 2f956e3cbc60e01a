"""Repair of tables and topic after runs that stopped midway. All rows are made up for the tests."""

import datetime as dt
import json

from quarry.functions.messages import USER_FIELDS, VIDEO_FIELDS
from quarry.operators import social as SO
from quarry.plans.repair import repair_topic_and_tables
from quarry.session import new_run_dir
from quarry.sources.topic import RECORD_SCHEMA, read_topic

DAY = dt.datetime(2026, 2, 10)


def message(kind, offset, **data):
    return (b"k", json.dumps({"type": kind, "data": data}).encode(), "creators", 0, offset, DAY)


def test_both_sides_hold_the_same_afterwards(spark):
    run = new_run_dir(spark, "repair-test")
    users, videos, topic = f"{run}/users", f"{run}/videos", f"{run}/topic"
    user = lambda id, bio: (id, id, id, bio, 1, 2, DAY, DAY)
    spark.createDataFrame([user("both", "stored"), user("quiet", "")], USER_FIELDS).select(*SO.USER_COLUMNS).write.parquet(users)
    spark.createDataFrame([("v", "both", None, None, 1, 1, 1, 1, DAY)], VIDEO_FIELDS).select(*SO.VIDEO_COLUMNS).write.parquet(videos)
    lost = [message("video_data", n, id="lost", like_count=likes, collected_at=at)
            for n, likes, at in ((1, 5, "2026-02-11T00:00:00"), (2, 3, "2026-02-10T00:00:00"), (3, 9, None), (4, 3, "2026-02-10T00:00:00"))]
    told = [message("user_data", 5, id="new", bio="old", updated_at="2026-02-10T00:00:00"),
            message("user_data", 6, id="new", bio="latest", updated_at="2026-02-12T00:00:00"),
            message("user_data", 7, id="both", bio="told"), message("user_data", 8, id=None), message("User_data", 9, id="other"),
            message("video_data", 10, id="untimed"), (None, b"no message", "creators", 0, 11, DAY)]
    spark.createDataFrame(lost + told, RECORD_SCHEMA).write.parquet(topic)

    found = {tuple(r) for r in repair_topic_and_tables(spark, users, videos, topic).collect()}
    assert found == {("user", "quiet", "topic", DAY), ("video", "v", "topic", DAY), ("user", "new", "table", DAY + dt.timedelta(2)),
                     ("video", "lost", "table", DAY), ("video", "untimed", "table", None)}
    stored = {r.id: r.bio for r in spark.read.parquet(users).collect()}
    assert stored == {"both": "stored", "quiet": "", "new": "latest"}
    assert {r.id: r.like_count for r in spark.read.parquet(videos).collect()} == {"v": 1, "lost": 3, "untimed": None}
    assert read_topic(spark, topic).count() == len(lost + told) + 2
    assert repair_topic_and_tables(spark, users, videos, topic).isEmpty()
