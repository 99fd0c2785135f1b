"""Column functions: UDFs against their native twins, text cleaning, month names, array functions, time
parsing and repeatable labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tessera.functions.calendar import month_name
from tessera.functions.text import short_name, whole_integer
from tessera.functions.time import local_wall, parse_utc
from tessera.plans import loans


def test_whole_integer_never_fails(spark):
    df = spark.createDataFrame([(t,) for t in [" 12 ", "NA", "12.0", None, "-3", "", "1e3"]], "t string")
    assert [r[0] for r in df.select(whole_integer("t")).collect()] == [12, None, None, None, -3, None, None]


def test_short_names(spark):
    names = ["Afghanistan, Islamic Republic of", "Antarctica (the territory South of 60 deg S)", " Chad ", "Xy, (a)"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(short_name("n")).collect()] == ["Afghanistan", "Antarctica", "Chad", "Xy"]


def test_month_names(spark):
    df = spark.createDataFrame([(1,), (12,), (13,), (0,), (None,)], "m int")
    assert [r[0] for r in df.select(month_name("m")).collect()] == [
        "January", "December", "Invalid month", "Invalid month", None]


def test_twelve_hour_text_parses_in_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("01/02/2020 01:05:06 PM",), ("N/A",), ("",), (None,), ("13/40/2020 01:05:06 AM",)],
                               "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(F.unix_seconds(parse_utc("t")).alias("e"),
                        local_wall(parse_utc("t"), "America/Los_Angeles").alias("w")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.e for r in got] == [1577970306, None, None, None, None]
    assert got[0].w == dt.datetime(2020, 1, 2, 5, 5, 6)


def test_array_functions(spark, small_dir):
    from tessera.plans import students
    rows = [("a", ["algebra", None, "history"]), ("b", []), ("c", None), ("d", ["chemistry", "art"])]
    spark.createDataFrame(rows, "student_id string, subjects array<string>").createOrReplaceTempView("arrays_probe")
    df = spark.table("arrays_probe")
    takes = {r.student_id: r.t for r in df.select("student_id", F.array_contains("subjects", "history").alias("t")).collect()}
    assert takes == {"a": True, "b": False, "c": None, "d": False}
    out = students.student_subject_transforms(spark, small_dir)
    assert out.where(F.col("lengths").isNull() != F.col("codes").isNull()).count() == 0


@pytest.mark.parametrize("seed", [0, 7])
def test_category_labels_are_repeatable_and_even(spark, seed):
    ids = spark.range(1_000_000).withColumnRenamed("id", "loan_id")
    labelled = ids.select("loan_id", loans.assign_category("loan_id", seed=seed).alias("c"))
    shares = {r.c: r["count"] for r in labelled.groupBy("c").count().collect()}
    assert set(shares) == set(loans.DEFAULT_LABELS)
    assert all(abs(n - 250_000) <= 0.05 * 250_000 for n in shares.values())
    again = ids.select("loan_id", loans.assign_category("loan_id", seed=seed).alias("c"))
    assert labelled.exceptAll(again).isEmpty()


def test_incident_dedupe_keeps_one_whole_input_row_per_number(spark, data_root):
    from tessera.plans import fire
    import os
    for folder in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{folder}"
        if not os.path.isdir(data_dir):
            continue
        out = fire.incidents_dedupe(spark, data_dir)
        incidents = spark.read.parquet(f"{data_dir}/incidents.parquet")
        numbers = incidents.where("incident_number is not null").select("incident_number").distinct().count()
        assert out.count() == numbers == out.select("incident_number").distinct().count()
        assert out.exceptAll(incidents).isEmpty()
        assert sorted(out.collect()) == sorted(fire.incidents_dedupe(spark, data_dir).collect())
