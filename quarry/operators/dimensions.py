"""Subject, course and package dimensions harvested from sheet lines.

A course is the pair (course name, subject): one name under two subjects is
two courses. Known dimension rows keep their ids; new names get the next ids
after the largest known id, in ascending binary order of name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import with_offsets


def distinct_subjects(feeding: DataFrame) -> DataFrame:
    """Every cleaned subject item of every feeding line, course or not."""
    return feeding.select(F.explode("subject_list").alias("subject_name")).distinct()


def distinct_courses(feeding: DataFrame) -> DataFrame:
    """(course_name, subject_name) over every listed subject of lines with a course."""
    return (
        feeding.where(F.col("course_name").isNotNull())
        .select("course_name", F.explode("subject_list").alias("subject_name"))
        .distinct()
    )


def distinct_packages(feeding: DataFrame) -> DataFrame:
    """Distinct non-null package names (the sheet's duration column)."""
    return (
        feeding.where(F.col("duration").isNotNull())
        .select(F.col("duration").alias("package_name"))
        .distinct()
    )


def course_package_links(feeding: DataFrame) -> DataFrame:
    """Distinct (package_name, course_name, subject_name) links of feeding lines."""
    return (
        feeding.where(F.col("course_name").isNotNull() & F.col("duration").isNotNull())
        .select(
            F.col("duration").alias("package_name"),
            "course_name",
            F.explode("subject_list").alias("subject_name"),
        )
        .distinct()
    )


def _max_ids(known_subjects: DataFrame, known_courses: DataFrame, known_packages: DataFrame) -> dict[str, int]:
    """Largest known id of each dimension, in one job."""
    tops = (
        known_subjects.select(F.lit("subject").alias("dim"), F.col("subject_id").alias("id"))
        .unionByName(known_courses.select(F.lit("course").alias("dim"), F.col("course_id").alias("id")))
        .unionByName(known_packages.select(F.lit("package").alias("dim"), F.col("package_id").alias("id")))
        .groupBy("dim").agg(F.max("id").alias("m"))
        .collect()
    )
    found = {r["dim"]: int(r["m"]) for r in tops if r["m"] is not None}
    return {d: found.get(d, 0) for d in ("subject", "course", "package")}


@dataclass
class Dimensions:
    """The three dimension tables after a load, plus what the load added."""

    subjects: DataFrame  # subject_id, subject_name
    courses: DataFrame  # course_id, course_name, subject_id
    packages: DataFrame  # package_id, package_name
    new_subjects: DataFrame
    new_courses: DataFrame
    new_packages: DataFrame

    def course_lookup(self) -> DataFrame:
        """(course_name, subject_name) -> lowest course_id, one row per pair."""
        return (
            self.courses.join(self.subjects, "subject_id")
            .groupBy("course_name", "subject_name")
            .agg(F.min("course_id").alias("course_id"))
        )

    def package_lookup(self) -> DataFrame:
        """package_name -> lowest package_id, one row per name."""
        return self.packages.groupBy("package_name").agg(F.min("package_id").alias("package_id"))


def _rows_added(stored: DataFrame, known: DataFrame, id_column: str, key: list[str]) -> DataFrame:
    fresh = known.join(stored.select(id_column), id_column, "left_anti").join(stored.select(*key), key, "left_anti")
    return stored.unionByName(fresh.select(*stored.columns))


def stored_first(
    stored: tuple[DataFrame, DataFrame, DataFrame], known: tuple[DataFrame, DataFrame, DataFrame]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored subjects, courses and packages, plus the known rows whose id and
    name they lack. A stored id never changes its name: where a known row
    claims that id for another name, the name gets a new id when it is needed."""
    subjects = _rows_added(stored[0], known[0], "subject_id", ["subject_name"])
    # A known course follows its subject's name, which may be stored under another id.
    ids = subjects.groupBy("subject_name").agg(F.min("subject_id").alias("subject_id"))
    moved = known[1].join(known[0], "subject_id").drop("subject_id").join(ids, "subject_name")
    courses = _rows_added(stored[1], moved, "course_id", ["course_name", "subject_id"])
    return subjects, courses, _rows_added(stored[2], known[2], "package_id", ["package_name"])


def upsert_dimensions(
    feeding: DataFrame,
    known_subjects: DataFrame,
    known_courses: DataFrame,
    known_packages: DataFrame,
) -> Dimensions:
    """Get-or-create ids. New names of all three dimensions are numbered in
    one ordered pass (per dimension, ascending binary name order; courses by
    course name, then subject name); a new course then takes its subject's id
    from the merged subjects. Re-running with the output as the known tables
    renumbers nothing."""
    ks = known_subjects.select("subject_id", "subject_name")
    kc = known_courses.select("course_id", "course_name", "subject_id")
    kp = known_packages.select("package_id", "package_name")
    known_course_names = kc.join(ks, "subject_id").select("course_name", "subject_name")

    new_s = distinct_subjects(feeding).join(ks, "subject_name", "left_anti")
    new_c = distinct_courses(feeding).join(known_course_names, ["course_name", "subject_name"], "left_anti")
    new_p = distinct_packages(feeding).join(kp, "package_name", "left_anti")
    names = (
        new_s.select(F.lit("subject").alias("dim"), F.col("subject_name").alias("k1"), F.lit(None).cast("string").alias("k2"))
        .unionByName(new_c.select(F.lit("course").alias("dim"), F.col("course_name").alias("k1"), F.col("subject_name").alias("k2")))
        .unionByName(new_p.select(F.lit("package").alias("dim"), F.col("package_name").alias("k1"), F.lit(None).cast("string").alias("k2")))
    )
    tops = _max_ids(ks, kc, kp)
    base = F.when(F.col("dim") == "subject", tops["subject"]).when(F.col("dim") == "course", tops["course"]).otherwise(
        tops["package"]
    )
    numbered = with_offsets(names, [F.col("k1").asc(), F.col("k2").asc_nulls_first()], out="_pos", group="dim")
    numbered = numbered.withColumn("id", (base + 1 + F.col("_pos")).cast("bigint"))

    new_s = numbered.where(F.col("dim") == "subject").select(F.col("id").alias("subject_id"), F.col("k1").alias("subject_name"))
    subjects = ks.unionByName(new_s)
    subject_ids = subjects.groupBy("subject_name").agg(F.min("subject_id").alias("subject_id"))
    new_c = numbered.where(F.col("dim") == "course").select(
        F.col("id").alias("course_id"), F.col("k1").alias("course_name"), F.col("k2").alias("subject_name")
    ).join(subject_ids, "subject_name").select("course_id", "course_name", "subject_id")
    courses = kc.unionByName(new_c)
    new_p = numbered.where(F.col("dim") == "package").select(F.col("id").alias("package_id"), F.col("k1").alias("package_name"))
    packages = kp.unionByName(new_p)
    return Dimensions(subjects, courses, packages, new_s, new_c, new_p)


def dimension_rows(dims: Dimensions) -> DataFrame:
    """All dimension rows in one frame: dim, id, name, subject_id (courses only)."""
    return (
        dims.subjects.select(
            F.lit("subject").alias("dim"), F.col("subject_id").alias("id"),
            F.col("subject_name").alias("name"), F.lit(None).cast("bigint").alias("subject_id"),
        )
        .unionByName(
            dims.courses.select(
                F.lit("course").alias("dim"), F.col("course_id").alias("id"),
                F.col("course_name").alias("name"), F.col("subject_id"),
            )
        )
        .unionByName(
            dims.packages.select(
                F.lit("package").alias("dim"), F.col("package_id").alias("id"),
                F.col("package_name").alias("name"), F.lit(None).cast("bigint").alias("subject_id"),
            )
        )
    )


def package_course_bridge(feeding: DataFrame, dims: Dimensions) -> DataFrame:
    """(package_id, course_id) for every distinct package-course link."""
    links = course_package_links(feeding)
    return (
        links.join(dims.course_lookup(), ["course_name", "subject_name"])
        .join(dims.package_lookup(), "package_name")
        .select("package_id", "course_id")
        .distinct()
    )
