"""Order sheets landed as CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.sheet import SHEET_COLUMNS, map_na
from quarry.sources.csv_records import csv_records

FILLER_COLUMNS = ["col_8", "col_9"]
SHEET_CSV_COLUMNS = SHEET_COLUMNS + FILLER_COLUMNS

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: For single records: line breaks are part of a field and stay as they are.
RECORD_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "lineSep": "\n", "mode": "PERMISSIVE"}


def sheet_schema(columns: list[str] = SHEET_CSV_COLUMNS) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_order_csv(spark: SparkSession, path: str, header: bool, columns: list[str] = SHEET_CSV_COLUMNS,
                   multi_line: bool = True) -> DataFrame:
    """Read sheet files by position with an all-string schema; short lines are
    padded with NULLs, extra fields ignored, NA strings become NULL.

    ``multi_line`` keeps quoted line breaks inside a field; a large file is
    still read by many tasks.
    """
    if multi_line:
        fields = F.from_csv("value", sheet_schema(columns).toDDL(), RECORD_OPTIONS)
        return map_na(csv_records(spark, path, header).select(fields.alias("fields")).select("fields.*"))
    raw = (
        spark.read.schema(sheet_schema(columns))
        .options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return map_na(raw)


def write_order_csv(df: DataFrame, path: str, header: bool) -> None:
    """Write a sheet as UTF-8 CSV files, one for each partition, quoting where
    needed, NULL as an empty field."""
    (
        df.write.mode("overwrite").options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .csv(path)
    )


_TYPE_NAMES = {
    T.IntegerType: "int", T.ShortType: "int", T.ByteType: "int", T.LongType: "bigint",
    T.DoubleType: "double", T.FloatType: "double", T.DecimalType: "double", T.BooleanType: "boolean",
    T.DateType: "date", T.TimestampType: "timestamp", T.TimestampNTZType: "timestamp",
}


def infer_csv_types(spark: SparkSession, path: str) -> DataFrame:
    """(position, column_name, data_type) of a headed CSV, inferred over every
    value of the file; a column without values is string."""
    names = spark.read.options(**CSV_OPTIONS).option("header", "true").option("multiLine", "true").csv(path).columns
    # Spark drops every line that equals the header, so this one is like no line of the file.
    mark = uuid.uuid4().hex
    header = spark.sparkContext.parallelize([",".join(f"{mark}-{i}" for i in range(len(names)))], 1)
    records = csv_records(spark, path, header=True).rdd.map(lambda r: r.value)
    inferred = (
        spark.read.options(**RECORD_OPTIONS).option("header", "true").option("inferSchema", "true")
        .option("samplingRatio", "1.0").csv(header.union(records))
    )
    rows = [
        (i + 1, name, _TYPE_NAMES.get(type(f.dataType), "string"))
        for i, (name, f) in enumerate(zip(names, inferred.schema.fields))
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
