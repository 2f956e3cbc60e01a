"""Batch jobs over the ``activity_events`` table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import events as E
from quarry.operators.journeys import purchase_journeys as journeys_of
from quarry.sources.tables import read_table


def _events(spark, data_dir):
    return read_table(spark, data_dir, "activity_events")


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id, from its earliest received copy."""
    return E.earliest_copies(_events(spark, data_dir))


def unique_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.unique_event_counts(_events(spark, data_dir))


def approx_unique_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_unique_event_counts(_events(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.late_events(_events(spark, data_dir))


def window_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-type rollup of the de-duplicated events, as one batch job."""
    return E.hourly_rollup(E.earliest_copies(_events(spark, data_dir)))


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The views and clicks that led to each purchase."""
    return journeys_of(dedup_events(spark, data_dir))
