"""Allow and block rules for urls, matched by a sorted sweep.

A rule names a host and the start of a path, and holds for the host and its
subdomains. Reversing a host's labels (www.example.com: com.example.www) makes
every host above it a prefix, so a url asks one question for each of these
prefixes: which rules of exactly that host begin its path? There each rule is an
interval of paths, and intervals are nested or apart.

Rule starts, paths and rule ends are sorted together. The running sum of starts
less ends is the height of the stack of open rules, and the latest rule opened
at that height is its top. Both are window functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Paths that one sweep takes; a busier host gets several sweeps, each with all its rules.
SWEEP_PATHS = 500_000

#: Verdict, host and path of the rules in use.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def judged_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` has verdict, host and path; rows with a null in any of them are
    ignored, and ``block`` wins between equal rules. The longest matching rule
    (host and path together, then host) decides; without one ``rule`` is null and
    the verdict is ``otherwise``. Other columns of both tables are ignored.
    """
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rules = (
        rules.select("verdict", "host", "path").dropna()
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .select(reversed_host(F.col("host")).alias("above"), F.encode("path", "utf-8").alias("key"),
                F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                         F.concat("host", "path").alias("rule"), "verdict").alias("rule"))
    )
    places = pages.where("host <> ''").select("host", "path").distinct()
    labels = F.split(reversed_host(F.col("host")), r"\.")
    asked = places.select(
        "host", "path",
        F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))).alias("above"))
    busy = (
        asked.join(rules.select("above").distinct(), "above", "left_semi").groupBy("above")
        .agg(F.ceil(F.count("*") / SWEEP_PATHS).alias("sweeps"))
    )
    asked = asked.join(busy, "above").select(
        "above", F.pmod(F.xxhash64("host", "path"), "sweeps").alias("sweep"), F.encode("path", "utf-8").alias("key"),
        F.lit(1).alias("turn"), F.lit(0).alias("step"), F.lit(None).cast(rules.schema["rule"].dataType).alias("rule"), "host", "path")
    nobody = [F.lit(None).cast("string").alias(c) for c in ("host", "path")]
    copied = rules.join(busy, "above").withColumn("sweep", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("sweeps") - 1)))
    opened = copied.select("above", "sweep", "key", F.lit(0).alias("turn"), F.lit(1).alias("step"), "rule", *nobody)
    # No UTF-8 text has the byte FF, so this key follows every path that the rule begins.
    closed = copied.select("above", "sweep", F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(2).alias("turn"),
                           F.lit(-1).alias("step"), F.lit(None).cast(rules.schema["rule"].dataType).alias("rule"), *nobody)
    sweep = Window.partitionBy("above", "sweep").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy("above", "sweep", "height").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    best = (
        asked.unionByName(opened).unionByName(closed)
        .withColumn("height", F.sum("step").over(sweep))
        .withColumn("top", F.last("rule", ignorenulls=True).over(level))
        .where("turn = 1 AND height > 0").groupBy("host", "path").agg(F.max("top").alias("top"))
    )
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the url of every page."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judged_urls(read_table(spark, data_dir, "pages"), rules)
