"""Engagement scores of videos.

Both scores weigh likes 2, comments 3 and shares 5 per view and compute in
double precision, so counters above 2^31 never overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIKE_WEIGHT, COMMENT_WEIGHT, SHARE_WEIGHT = 2, 3, 5


def _weighted(likes: Column, comments: Column, shares: Column) -> Column:
    return (
        F.lit(float(LIKE_WEIGHT)) * likes.cast("double")
        + F.lit(float(COMMENT_WEIGHT)) * comments.cast("double")
        + F.lit(float(SHARE_WEIGHT)) * shares.cast("double")
    )


def engagement_score(likes: Column, comments: Column, shares: Column, views: Column) -> Column:
    """Stored-video score: 0.0 unless views > 0; a missing counter gives NULL."""
    return F.when(views > 0, _weighted(likes, comments, shares) / views.cast("double")).otherwise(
        F.lit(0.0)
    )


def raw_engagement_score(likes: Column, comments: Column, shares: Column, views: Column) -> Column:
    """Streamed-message score without the guard: NULL for zero or missing views,
    negative views divide normally."""
    return F.try_divide(_weighted(likes, comments, shares), views.cast("double"))
