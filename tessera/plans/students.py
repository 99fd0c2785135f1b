"""Student record jobs over nested columns: arrays exploded, tested, transformed and gathered per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import read_table

# Default subject lookup for student_subject_transforms: subject name to its number.
DEFAULT_SUBJECT_CODES = {"algebra": 1, "biology": 2, "chemistry": 3}


def _students(spark, data_dir):
    return read_table(spark, data_dir, "students")


def student_subject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per student and subject taken, with the subject's 0-based position."""
    s = _students(spark, data_dir)
    return s.select("student_id", F.posexplode("subjects").alias("pos", "subject")).select(
        "student_id", F.col("pos").cast("int"), "subject")


def student_subject_flags(spark: SparkSession, data_dir: str, subject: str = "history") -> DataFrame:
    """Whether each student takes ``subject`` (three-valued, as array membership is) and their attendance."""
    s = _students(spark, data_dir)
    return s.select("student_id", F.array_contains("subjects", F.lit(subject)).alias("takes"),
                    (F.col("total_days_present") / F.col("total_days")).cast("double").alias("attendance"))


def student_subject_transforms(spark: SparkSession, data_dir: str, codes: dict[str, int] | None = None) -> DataFrame:
    """Per student: lengths of the subjects, subjects longer than six characters upper-cased, and the
    lookup numbers of the subjects found in ``codes``."""
    lookup = codes or DEFAULT_SUBJECT_CODES
    mapping = F.create_map(*[x for k, v in lookup.items() for x in (F.lit(k), F.lit(v).cast("int"))])
    s = _students(spark, data_dir)
    return s.select(
        "student_id",
        F.transform("subjects", lambda x: F.char_length(x).cast("int")).alias("lengths"),
        F.transform(F.filter("subjects", lambda x: F.char_length(x) > 6), lambda x: F.upper(x)).alias("long_upper"),
        F.array_compact(F.transform("subjects", lambda x: F.when(x.isNotNull(), F.try_element_at(mapping, x))))
        .alias("codes"),
    )


def city_subject_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: its students, every subject they take as one list, and the distinct subjects sorted.

    The distinct subjects are reduced per (city, subject) before they are gathered; the full list is, by
    its nature, as long as the city's subject entries."""
    s = _students(spark, data_dir).where(F.col("address.city").isNotNull()).select(
        F.col("address.city").alias("city"), "subjects")
    lists = s.groupBy("city").agg(F.count(F.lit(1)).cast("long").alias("students"),
                                  F.flatten(F.collect_list("subjects")).alias("all_subjects"))
    distinct = (s.select("city", F.explode("subjects").alias("subject")).where(F.col("subject").isNotNull())
                .distinct().groupBy("city").agg(F.array_sort(F.collect_list("subject")).alias("distinct_subjects")))
    out = lists.join(distinct, on="city", how="left")
    return out.select("city", "students", "all_subjects",
                      F.coalesce("distinct_subjects", F.array().cast("array<string>")).alias("distinct_subjects"))


STUDENT_SUBJECT_ROWS_SQL = """
SELECT student_id, CAST(pos - 1 AS INTEGER) AS pos, subjects[pos] AS subject
FROM students, range(1, len(subjects) + 1) r(pos) WHERE subjects IS NOT NULL
"""

STUDENT_SUBJECT_FLAGS_SQL = """
SELECT student_id,
  CASE WHEN subjects IS NULL THEN NULL WHEN list_contains(subjects, 'history') THEN true
       WHEN list_contains(list_transform(subjects, lambda x: x IS NULL), true) THEN NULL ELSE false END AS takes,
  CAST(total_days_present AS DOUBLE) / total_days AS attendance
FROM students
"""

STUDENT_SUBJECT_TRANSFORMS_SQL = """
SELECT student_id, list_transform(subjects, lambda x: CAST(length(x) AS INTEGER)) AS lengths,
       list_transform(list_filter(subjects, lambda x: length(x) > 6), lambda x: upper(x)) AS long_upper,
       list_filter(list_transform(subjects, lambda x: CASE x WHEN 'algebra' THEN 1 WHEN 'biology' THEN 2
                                                          WHEN 'chemistry' THEN 3 END), lambda x: x IS NOT NULL) AS codes
FROM students
"""
