"""Named Parquet tables in a folder, and the table writes jobs use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a job has written Parquet files to ``path``. Only a missing path or
    one without files counts as no; any other error is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, max_records_per_file: int | None = None) -> None:
    """Write Parquet, optionally partitioned and sorted within files.

    Partitioned writes are rebalanced on the partition columns first, so each
    partition value is written by few tasks into few files, and adaptive
    execution splits a value that holds a large share of the rows.
    """
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*(partition_by or []), *sort_within)
    writer = out.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         sort_within: list[str] | None = None) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    out = df.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_partitions(fresh: DataFrame, path: str, column: str, staged: str,
                       merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the partitions of ``column`` that ``fresh`` touches by
    ``merge(stored rows, fresh rows)``.

    The merge reads what it replaces, so its result goes to ``staged`` first. A
    retry under the same ``staged`` finds it there and only copies it into place.
    """
    spark = fresh.sparkSession
    if not table_exists(spark, staged):
        if table_exists(spark, path):
            values = [r[0] for r in fresh.select(column).distinct().collect()]
            fresh = merge(spark.read.parquet(path).where(F.col(column).isin(values)), fresh)
        write_table(fresh, staged)
    overwrite_partitions(spark.read.parquet(staged), path, [column])
