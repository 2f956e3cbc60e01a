"""Order-sheet jobs: cleaning views, dimension upserts, fact loads and reports.

Each public function with the signature ``(spark, data_dir, ...)`` reads the
landed tables ``order_sheet`` and ``known_subjects`` / ``known_courses`` /
``known_packages`` from ``data_dir`` and returns a DataFrame. ``as_of`` is the
run date that replaces unparsable order dates; it defaults to the date of the
landed extract.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions import cleaning as C
from quarry.functions.timeparts import month_label, month_start, utc_date
from quarry.operators import business as B
from quarry.operators import dimensions as D
from quarry.operators import facts as FX
from quarry.operators import reports as R
from quarry.operators import sheet as S
from quarry.session import new_run_dir
from quarry.sources.tables import overwrite_partitions, read_table, table_exists, write_table

ORDER_AS_OF = "2026-03-01"
RANGE_START = "2025-01-01"
RANGE_END = "2025-02-01"
APPEND_BATCH_ROWS = 10_000


# ---------------------------------------------------------------- inputs


def raw_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_sheet")


def known_dimensions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "known_subjects"),
        read_table(spark, data_dir, "known_courses"),
        read_table(spark, data_dir, "known_packages"),
    )


def cleaned_sheet(raw: DataFrame, as_of=ORDER_AS_OF) -> DataFrame:
    return S.clean_lines(S.sheet_lines(raw), as_of)


def named_facts_of(raw: DataFrame, as_of=ORDER_AS_OF) -> DataFrame:
    """Facts of a raw sheet keyed by names (no ids needed)."""
    return FX.named_facts(S.accepted_lines(cleaned_sheet(raw, as_of)))


def _cleaned(spark, data_dir, as_of):
    return cleaned_sheet(raw_sheet(spark, data_dir), as_of)


def _facts(spark, data_dir, as_of):
    return FX.named_facts(S.accepted_lines(_cleaned(spark, data_dir, as_of)))


def staged_lines(spark: SparkSession, raw: DataFrame, as_of, job: str) -> DataFrame:
    """Clean the sheet once into a table under the shared checkpoint folder and
    read it back, so every later pass reads column-pruned Parquet instead of
    re-running the cleaning expressions (and its lineage stays short)."""
    path = f"{new_run_dir(spark, job)}/lines"
    write_table(cleaned_sheet(raw, as_of), path)
    return spark.read.parquet(path)


def _dims(spark, data_dir, as_of) -> tuple[DataFrame, D.Dimensions]:
    cleaned = staged_lines(spark, raw_sheet(spark, data_dir), as_of, "order_dimensions")
    dims = D.upsert_dimensions(S.feeding_lines(cleaned), *known_dimensions(spark, data_dir))
    return cleaned, dims


# ---------------------------------------------------------------- sheet views


def conform_order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheet's first seven columns named by position, filler dropped."""
    return S.conform_columns(raw_sheet(spark, data_dir))


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet lines with a value left in a named column after NA mapping."""
    return S.sheet_lines(raw_sheet(spark, data_dir))


def _distinct_texts(spark, data_dir, column):
    return S.conform_columns(raw_sheet(spark, data_dir)).select(column).distinct()


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct amount text with its decimal money value and fit flag."""
    texts = _distinct_texts(spark, data_dir, "amount")
    return C.with_money(texts, "amount", "_value", "fits").select(
        F.col("amount").alias("amount_text"), F.col("_value").alias("amount"), "fits"
    )


def clean_amounts_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct amount text as a whole number truncated toward zero."""
    t = F.col("amount")
    return _distinct_texts(spark, data_dir, "amount").select(
        t.alias("amount_text"), C.clean_amount_whole(t).alias("amount")
    )


def clean_dates_with_default(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    """Each distinct order-date text as a date, ``as_of`` when unparsable."""
    texts = C.with_order_timestamp(_distinct_texts(spark, data_dir, "order_date"), "order_date", "_ts")
    parsed = utc_date(F.col("_ts"))
    return texts.select(
        F.col("order_date").alias("date_text"),
        F.coalesce(parsed, F.lit(dt.date.fromisoformat(as_of))).alias("order_date"),
        parsed.isNull().alias("defaulted"),
    )


def clean_timestamps_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order-date text as a UTC timestamp keeping the time of day."""
    texts = C.with_order_timestamp(_distinct_texts(spark, data_dir, "order_date"), "order_date", "order_ts")
    return texts.select(F.col("order_date").alias("date_text"), "order_ts")


def split_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct subjects text as its ordered list of cleaned items."""
    t = F.col("subjects")
    return _distinct_texts(spark, data_dir, "subjects").select(
        t.alias("subjects_text"), C.split_subjects(C.na_to_null(t)).alias("subject_list")
    )


def _stored(df: DataFrame, table: str) -> DataFrame:
    """Write a table into a folder of its own and read it back."""
    path = f"{new_run_dir(df.sparkSession, table)}/{table}"
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def split_invalid_rows(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    """The quarantine table: rejected lines with their sorted reasons."""
    return _stored(S.rejected_lines(_cleaned(spark, data_dir, as_of)), "quarantine")


# ---------------------------------------------------------------- dimensions


def distinct_subjects(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    return D.distinct_subjects(S.feeding_lines(_cleaned(spark, data_dir, as_of)))


def distinct_courses(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    return D.distinct_courses(S.feeding_lines(_cleaned(spark, data_dir, as_of)))


def distinct_packages(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    return D.distinct_packages(S.feeding_lines(_cleaned(spark, data_dir, as_of)))


def upsert_dimensions(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    """Every subject, course and package after the load, tagged by dimension."""
    _, dims = _dims(spark, data_dir, as_of)
    tables = (_stored(df, name) for name, df in (("subjects", dims.subjects), ("courses", dims.courses), ("packages", dims.packages)))
    return D.dimension_rows(D.Dimensions(*tables, dims.new_subjects, dims.new_courses, dims.new_packages))


def package_course_bridge(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    cleaned, dims = _dims(spark, data_dir, as_of)
    return _stored(D.package_course_bridge(S.feeding_lines(cleaned), dims), "package_courses")


def resolve_course(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    """Course id of each distinct (course_name, subjects text) pair."""
    _, dims = _dims(spark, data_dir, as_of)
    pairs = (
        S.map_na(S.conform_columns(raw_sheet(spark, data_dir)))
        .select("course_name", "subjects")
        .distinct()
        .withColumn("subject_name", F.get(C.split_subjects(F.col("subjects")), 0))
    )
    return pairs.join(dims.course_lookup(), ["course_name", "subject_name"], "left").select(
        "course_name", "subjects", "course_id"
    )


def resolve_package(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    """Package id of each distinct duration value."""
    _, dims = _dims(spark, data_dir, as_of)
    values = (
        S.map_na(S.conform_columns(raw_sheet(spark, data_dir)))
        .select(F.col("duration"))
        .distinct()
        .withColumn("package_name", F.col("duration"))
    )
    return values.join(dims.package_lookup(), ["package_name"], "left").select("duration", "package_id")


# ---------------------------------------------------------------- facts


def build_order_facts(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    cleaned, dims = _dims(spark, data_dir, as_of)
    return FX.fact_rows(FX.named_facts(S.accepted_lines(cleaned)), dims)


def assign_order_ids(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    return FX.assign_order_ids(build_order_facts(spark, data_dir, as_of))


def monthly_course_sales(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    return R.monthly_course_sales(_facts(spark, data_dir, as_of))


def monthly_business_metrics(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    """Orders, revenue and refunds per month: in total and by sales channel, subject
    and package, each beside the month before."""
    channel = B.sales_channel(F.col("source")).alias("channel")
    return B.monthly_business_metrics(FX.named_facts(S.accepted_lines(_cleaned(spark, data_dir, as_of)), channel))


def month_buckets(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    """Each distinct fact date with its month and yyyy-MM label."""
    d = F.col("order_date")
    return _facts(spark, data_dir, as_of).select(d).distinct().select(
        d, month_start(d).alias("month"), month_label(d).alias("month_label")
    )


def orders_in_range(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END,
                    as_of=ORDER_AS_OF) -> DataFrame:
    return R.orders_in_range(_facts(spark, data_dir, as_of), start, end)


def orders_with_dimensions(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    return R.orders_with_dimensions(_facts(spark, data_dir, as_of))


def _links(spark, data_dir, as_of):
    return D.course_package_links(S.feeding_lines(_cleaned(spark, data_dir, as_of)))


def package_bridge_join(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    return R.package_bridge_join(_facts(spark, data_dir, as_of), _links(spark, data_dir, as_of)).select(
        "order_date", "amount", "package_name", "course_name", "subject_name"
    )


def package_subject_counts(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    return R.package_subject_counts(_facts(spark, data_dir, as_of), _links(spark, data_dir, as_of))


def package_subject_courses(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    return R.package_subject_courses(_links(spark, data_dir, as_of))


def top_courses_by_month(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF, k: int = 5) -> DataFrame:
    """The k best-selling courses of every month."""
    return R.top_courses_by_month(_facts(spark, data_dir, as_of), k)


def top_courses_in_range(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END,
                         as_of=ORDER_AS_OF, k: int = 5) -> DataFrame:
    return R.top_courses_in_range(_facts(spark, data_dir, as_of), start, end, k)


def top_packages_by_subject(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF, k: int = 3) -> DataFrame:
    return R.top_packages_by_subject(_facts(spark, data_dir, as_of), _links(spark, data_dir, as_of), k)


# ---------------------------------------------------------------- loads


@dataclass
class OrderLoad:
    """Where one order load wrote its tables."""

    out_dir: str

    def path(self, table: str) -> str:
        return f"{self.out_dir}/{table}"


def last_order_id(spark: SparkSession, load: OrderLoad) -> int:
    """The highest order id ever given out. Orders can be removed again, so a
    sync also keeps this number in a table of its own."""
    found = [0]
    for table, column in (("orders", "order_id"), ("last_order_id", "order_id")):
        if table_exists(spark, load.path(table)):
            found.append(spark.read.parquet(load.path(table)).agg(F.max(column)).first()[0] or 0)
    return max(found)


def stage_lines(spark: SparkSession, raw: DataFrame, load: OrderLoad, as_of) -> tuple[DataFrame, dict]:
    """Clean the sheet once into the load's staging table; return the staged
    lines and their counts, which are observed while they are written."""
    staging = load.path("_staging/lines")
    sheet_seen, lines_seen = Observation("sheet"), Observation("lines")
    observed = cleaned_sheet(raw.observe(sheet_seen, F.count(F.lit(1)).alias("sheet_lines")), as_of).observe(
        lines_seen,
        F.count(F.lit(1)).alias("kept"),
        F.sum(F.when(F.size("reasons") == 0, 1).otherwise(0)).alias("facts"),
        F.sum(F.when(F.size("reasons") > 0, 1).otherwise(0)).alias("rejected"),
    )
    write_table(observed, staging, mode="overwrite")
    return spark.read.parquet(staging), {**sheet_seen.get, **lines_seen.get}


def stored_dimensions(spark: SparkSession, load: OrderLoad) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """The dimension tables that an earlier load left in this folder."""
    if not table_exists(spark, load.path("subjects")):
        return None
    return tuple(spark.read.parquet(load.path(t)) for t in ("subjects", "courses", "packages"))


def store_dimensions(spark: SparkSession, feeding: DataFrame, known: tuple, load: OrderLoad,
                     mode: str) -> tuple[D.Dimensions, dict[str, int]]:
    """Write the subjects, courses and packages after this load; return them and
    how many of each are new. In append mode the tables already stored come
    first, so that the ids on stored orders keep their names."""
    stored = stored_dimensions(spark, load) if mode == "append" else None
    dims = D.upsert_dimensions(feeding, *(D.stored_first(stored, known) if stored else known))
    added = {
        r["dim"]: r["n"]
        for r in D.dimension_rows(D.Dimensions(dims.new_subjects, dims.new_courses, dims.new_packages, *[None] * 3))
        .groupBy("dim").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    # The known tables may be the very tables this load replaces, so the next
    # versions are written aside first and then copied into place.
    for table, df in (("subjects", dims.subjects), ("courses", dims.courses), ("packages", dims.packages)):
        write_table(df, load.path(f"_next/{table}"))
    for table in ("subjects", "courses", "packages"):
        write_table(spark.read.parquet(load.path(f"_next/{table}")), load.path(table))
    return D.Dimensions(*stored_dimensions(spark, load), dims.new_subjects, dims.new_courses, dims.new_packages), added


def run_order_etl(
    spark: SparkSession,
    raw: DataFrame,
    known_subjects: DataFrame,
    known_courses: DataFrame,
    known_packages: DataFrame,
    out_dir: str,
    as_of=ORDER_AS_OF,
    mode: str = "append",
) -> OrderLoad:
    """Load a sheet into ``out_dir``: subjects, courses, packages,
    package_courses, orders (partitioned by month), quarantine, summary.

    The cleaned lines are staged once, so dimension harvesting, fact building
    and quarantine read column-pruned Parquet instead of re-cleaning the sheet.
    ``mode`` is ``append`` (facts add to the table, ids continue) or
    ``overwrite``. Known dimension rows keep their ids, unless the folder holds
    orders that use an id for another name: stored orders are never renamed.
    """
    load = OrderLoad(out_dir)
    lines, counts = stage_lines(spark, raw, load, as_of)
    feeding = S.feeding_lines(lines)
    stored, added = store_dimensions(spark, feeding, (known_subjects, known_courses, known_packages), load, mode)
    bridge = D.package_course_bridge(feeding, stored)
    if mode == "append" and table_exists(spark, load.path("package_courses")):
        bridge = bridge.unionByName(spark.read.parquet(load.path("package_courses"))).distinct()
    write_table(bridge, load.path("_next/package_courses"))
    write_table(spark.read.parquet(load.path("_next/package_courses")), load.path("package_courses"))

    facts = FX.assign_order_ids(FX.fact_rows(FX.named_facts(S.accepted_lines(lines)), stored))
    first_id = last_order_id(spark, load) if mode == "append" else 0
    facts = facts.withColumn("order_id", F.col("order_id") + F.lit(first_id)).withColumn(
        "month", month_label(F.col("order_date"))
    )
    write_table(facts, load.path("orders"), mode=mode, partition_by=["month"], sort_within=["order_date"])
    write_table(S.rejected_lines(lines), load.path("quarantine"), mode=mode)
    summary = load_summary_rows(spark, counts, stored, spark.read.parquet(load.path("package_courses")), added)
    write_table(summary, load.path("load_summary"))
    return load


def load_summary_rows(spark: SparkSession, counts: dict, dims: D.Dimensions, bridge: DataFrame,
                      added: dict[str, int]) -> DataFrame:
    """Row counts of one load as (metric, value) rows: the line counts were
    observed during staging, the table sizes come from one aggregate."""
    sizes = {
        r["t"]: r["n"]
        for r in dims.subjects.groupBy().count().select(F.lit("subjects").alias("t"), F.col("count").alias("n"))
        .unionByName(dims.courses.groupBy().count().select(F.lit("courses").alias("t"), F.col("count").alias("n")))
        .unionByName(dims.packages.groupBy().count().select(F.lit("packages").alias("t"), F.col("count").alias("n")))
        .unionByName(bridge.groupBy().count().select(F.lit("bridge").alias("t"), F.col("count").alias("n")))
        .collect()
    }
    sheet = int(counts["sheet_lines"])
    metrics = [
        ("sheet_lines", sheet),
        ("empty_lines", sheet - int(counts["kept"])),
        ("facts_loaded", int(counts["facts"] or 0)),
        ("lines_rejected", int(counts["rejected"] or 0)),
        ("subjects", sizes["subjects"]),
        ("courses", sizes["courses"]),
        ("packages", sizes["packages"]),
        ("new_subjects", added.get("subject", 0)),
        ("new_courses", added.get("course", 0)),
        ("new_packages", added.get("package", 0)),
        ("bridge_links", sizes["bridge"]),
    ]
    return spark.createDataFrame(metrics, "metric string, value bigint")


def read_loaded_facts(spark: SparkSession, load: OrderLoad, months: list[str] | None = None) -> DataFrame:
    """Stored facts with course, subject and package names attached; with
    ``months`` (yyyy-MM labels) only those partitions are read."""
    subjects = spark.read.parquet(load.path("subjects"))
    courses = spark.read.parquet(load.path("courses")).join(subjects, "subject_id")
    packages = spark.read.parquet(load.path("packages"))
    facts = spark.read.parquet(load.path("orders"))
    if months is not None:
        facts = facts.where(F.col("month").isin(months))
    return (
        facts.join(courses.select("course_id", "course_name", "subject_name"), "course_id", "left")
        .join(packages, "package_id", "left")
        .select("order_id", "user_id", "order_date", "amount", "course_name", "subject_name",
                "package_name", "payment_status")
    )


def order_etl(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    """Run a full order load into a fresh folder and return its facts with names."""
    load = run_order_etl(spark, raw_sheet(spark, data_dir), *known_dimensions(spark, data_dir),
                         out_dir=new_run_dir(spark, "order_etl"), as_of=as_of, mode="overwrite")
    return read_loaded_facts(spark, load)


def load_summary(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    """The stored row-count summary of a full order load."""
    load = run_order_etl(spark, raw_sheet(spark, data_dir), *known_dimensions(spark, data_dir),
                         out_dir=new_run_dir(spark, "load_summary"), as_of=as_of, mode="overwrite")
    return spark.read.parquet(load.path("load_summary"))


def write_month_partitions(facts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Facts into one partition per yyyy-MM month, sorted by order_date within
    files; overwrite mode replaces only the months present in ``facts``."""
    labelled = facts.withColumn("month", month_label(F.col("order_date")))
    if mode == "overwrite":
        overwrite_partitions(labelled, path, ["month"], sort_within=["order_date"])
    else:
        write_table(labelled, path, mode=mode, partition_by=["month"], sort_within=["order_date"])


def facts_between(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Stored facts with start <= order_date < end. The month predicate is
    stated alongside the date one, so only the matching partitions are read."""
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    facts = spark.read.parquet(path)
    return facts.where(
        (F.col("month") >= s.strftime("%Y-%m"))
        & (F.col("month") <= (e - dt.timedelta(days=1)).strftime("%Y-%m"))
        & (F.col("order_date") >= F.lit(s))
        & (F.col("order_date") < F.lit(e))
    )


def month_partitioned_write(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    """Write facts by month and report each stored partition's rows and total."""
    path = f"{new_run_dir(spark, 'month_partitioned_write')}/orders"
    write_month_partitions(assign_order_ids(spark, data_dir, as_of), path)
    return (
        spark.read.parquet(path)
        .groupBy(F.col("month").cast("string").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(20,2)").alias("amount_total"))
    )


def append_rows(df: DataFrame, target: str, mode: str = "append", batch_rows: int = APPEND_BATCH_ROWS,
                jdbc_url: str | None = None, jdbc_table: str | None = None,
                jdbc_properties: dict | None = None) -> None:
    """Append (or overwrite) rows into a stored table in batches of at most
    ``batch_rows``: files of that many records for a folder table, insert
    batches of that size for a JDBC table. Rows are never de-duplicated."""
    if jdbc_url:
        (
            df.write.mode(mode)
            .option("batchsize", batch_rows)
            .jdbc(jdbc_url, jdbc_table or target, properties=jdbc_properties or {})
        )
    else:
        write_table(df, target, mode=mode, max_records_per_file=batch_rows)


def bulk_table_append(spark: SparkSession, data_dir: str, as_of=ORDER_AS_OF) -> DataFrame:
    """Append the facts with ids to an empty table and read the table back."""
    target = f"{new_run_dir(spark, 'bulk_table_append')}/orders"
    append_rows(assign_order_ids(spark, data_dir, as_of), target, mode="append")
    return spark.read.parquet(target)


def flat_order_rows(raw: DataFrame) -> DataFrame:
    """The sheet as one flat table: NA-mapped, empty lines dropped, timestamps
    parsed (NULL when unparsable) and whole-number amounts."""
    lines = C.with_order_timestamp(S.sheet_lines(raw), "order_date", "_ts")
    return lines.select(
        "name", "source",
        F.col("_ts").alias("order_date"),
        C.clean_amount_whole(F.col("amount")).alias("amount"),
        "subjects", "course_name", "duration",
    )


def flat_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the flat rows to a table and read it back."""
    target = f"{new_run_dir(spark, 'flat_order_load')}/flat_orders"
    append_rows(flat_order_rows(raw_sheet(spark, data_dir)), target, mode="append")
    return spark.read.parquet(target)


def store_monthly_sales(facts: DataFrame, rollup_path: str, months: DataFrame | None = None) -> None:
    """Store monthly course sales partitioned by month. With ``months``, only
    those months are recomputed and replaced; other partitions stay as stored."""
    if months is not None:
        facts = facts.withColumn("_m", month_start(F.col("order_date"))).join(
            F.broadcast(months.select(F.col("month").alias("_m")).distinct()), "_m", "left_semi"
        ).drop("_m")
    overwrite_partitions(R.monthly_course_sales(facts), rollup_path, ["month"])


def read_monthly_sales(spark: SparkSession, rollup_path: str) -> DataFrame:
    return spark.read.parquet(rollup_path).select(
        F.col("month").cast("date").alias("month"), "course_name", "subject_name", "sales_count", "total_revenue"
    )


def refresh_monthly_sales(spark: SparkSession, load: OrderLoad, new_facts: DataFrame, rollup_path: str) -> None:
    """After ``new_facts`` were loaded into ``load``, recompute the stored
    rollup for exactly the months they touch, from the stored facts of those
    months (partition-pruned), and replace only those partitions."""
    touched = new_facts.select(month_start(F.col("order_date")).alias("month")).distinct()
    # One label per calendar month: a bounded list that drives partition pruning.
    labels = [r["m"] for r in touched.select(month_label(F.col("month")).alias("m")).collect()]
    store_monthly_sales(read_loaded_facts(spark, load, labels), rollup_path, months=touched)
