"""Command line for the two load jobs.

    spark-submit --py-files quarry.zip quarry/plans/cli.py order-etl --input s3://landing/sheet/ --format csv --header \\
        --known s3://warehouse/orders --out s3://warehouse/orders --as-of 2026-03-01 --mode append
    spark-submit --py-files quarry.zip quarry/plans/cli.py collect --landed s3://landing/creators --store s3://warehouse/creators \\
        --as-of 2026-02-15T00:00:00

``--known`` is a folder holding ``subjects``, ``courses`` and ``packages``
tables (a previous load's output), or one holding the landed ``known_*``
tables; without it every name is new.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quarry.plans import orders, social
from quarry.sources.sheets import read_order_csv
from quarry.sources.tables import table_exists


def _known(spark: SparkSession, folder: str | None):
    if not folder:
        return (
            spark.createDataFrame([], "subject_id bigint, subject_name string"),
            spark.createDataFrame([], "course_id bigint, course_name string, subject_id bigint"),
            spark.createDataFrame([], "package_id bigint, package_name string"),
        )
    if table_exists(spark, f"{folder}/subjects"):
        return tuple(spark.read.parquet(f"{folder}/{t}") for t in ("subjects", "courses", "packages"))
    return orders.known_dimensions(spark, folder)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="job", required=True)
    load = sub.add_parser("order-etl", help="load an order sheet into dimension and fact tables")
    load.add_argument("--input", required=True)
    load.add_argument("--format", choices=["csv", "parquet"], default="csv")
    load.add_argument("--header", action="store_true", help="the CSV files start with a header line")
    load.add_argument("--known")
    load.add_argument("--out", required=True)
    load.add_argument("--as-of", required=True)
    load.add_argument("--mode", choices=["append", "overwrite"], default="append")
    run = sub.add_parser("collect", help="the next creator collection run")
    run.add_argument("--landed", required=True)
    run.add_argument("--store", required=True)
    run.add_argument("--as-of", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quarry {args.job}").getOrCreate()
    if args.job == "order-etl":
        raw = (read_order_csv(spark, args.input, header=args.header) if args.format == "csv"
               else spark.read.parquet(args.input))
        orders.run_order_etl(spark, raw, *_known(spark, args.known), out_dir=args.out, as_of=args.as_of,
                             mode=args.mode)
    else:
        social.collect(spark, args.landed, args.store, args.as_of)


if __name__ == "__main__":
    main()
