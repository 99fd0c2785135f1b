"""The worked window table: group statistics, ranks, lags, leads, moving averages and running totals,
computed with the chunked operators and checked against stated values."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.ordered import neighbours, running_total
from tessera.operators.ranking import group_stats_beside_rows, rank_desc_within

ROWS = [("a", 1, 1, 4, 9, 1), ("a", 1, 2, 3, 8, 2), ("a", 1, 3, 2, 7, 4), ("a", 1, 4, 1, 6, 6),
        ("b", 2, 5, 1, 5, 1), ("b", 2, 6, 1, 4, 1), ("b", 2, 7, 3, 3, 1), ("c", 3, 8, 1, 2, 20),
        ("c", 3, 9, 5, 1, 30)]
SCHEMA = "partition string, col_1 long, aggregation long, ranking long, lagging long, cumulative long"


def _by_group(rows, key, value, order):
    out = {}
    for r in sorted(rows, key=order):
        out.setdefault(r[key], []).append(r[value])
    return out


def test_group_statistics_on_every_row(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = group_stats_beside_rows(df, ["partition"], "aggregation", "g").collect()
    stats = {r.partition: (r.g_sum, r.g_mean, r.g_min, r.g_max) for r in got}
    assert stats == {"a": (10, 2.5, 1, 4), "b": (18, 6.0, 5, 7), "c": (17, 8.5, 8, 9)}
    assert len(got) == 9


def test_ranks_with_ties(spark):
    # Ranking ascending by `ranking` equals ranking descending by its negation.
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("neg", -F.col("ranking"))
    got = rank_desc_within(df, ["partition"], "neg", [F.col("aggregation")], F.lit(0)).collect()
    rows = sorted(got, key=lambda r: (r.partition, r.row_num))

    def by(attr):
        return {p: [getattr(r, attr) for r in rows if r.partition == p] for p in "abc"}

    assert by("row_num") == {"a": [1, 2, 3, 4], "b": [1, 2, 3], "c": [1, 2]}
    assert by("rnk") == {"a": [1, 2, 3, 4], "b": [1, 1, 3], "c": [1, 2]}
    assert by("dense_rnk") == {"a": [1, 2, 3, 4], "b": [1, 1, 2], "c": [1, 2]}
    assert by("pct_rank") == {"a": [0, 1 / 3, 2 / 3, 1], "b": [0, 0, 1], "c": [0, 1]}
    assert by("half") == {"a": [1, 1, 2, 2], "b": [1, 1, 2], "c": [1, 2]}


def test_lags_and_leads(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = neighbours(df, "partition", [F.col("lagging")], F.floor(F.col("lagging") / 2), ["lagging", "cumulative"],
                     lags=2, leads=1).collect()
    rows = [tuple(r) for r in got]
    cols = list(got[0].asDict())
    idx = {c: i for i, c in enumerate(cols)}

    def by(c):
        return _by_group(rows, 0, idx[c], lambda r: (r[0], r[idx["lagging"]]))

    assert by("lag1_lagging") == {"a": [None, 6, 7, 8], "b": [None, 3, 4], "c": [None, 1]}
    assert by("lag2_lagging") == {"a": [None, None, 6, 7], "b": [None, None, 3], "c": [None, None]}
    assert by("lead1_lagging") == {"a": [7, 8, 9, None], "b": [4, 5, None], "c": [2, None]}
    assert by("lag1_cumulative") == {"a": [None, 6, 4, 2], "b": [None, 1, 1], "c": [None, 30]}


def test_moving_average_and_running_sum(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    n = neighbours(df, "partition", [F.col("cumulative"), F.col("aggregation")], F.lit(0), ["cumulative"],
                   lags=1, leads=1)
    vals = [F.col("lag1_cumulative"), F.col("cumulative"), F.col("lead1_cumulative")]
    present = sum((v.isNotNull().cast("int") for v in vals), F.lit(0))
    total = sum((F.coalesce(v, F.lit(0)) for v in vals), F.lit(0))
    avg = n.select("partition", "cumulative", "aggregation", (total / present).alias("m")).collect()
    got = _by_group([tuple(r) for r in avg], 0, 3, lambda r: (r[0], r[1], r[2]))
    assert {k: [round(x, 6) for x in v] for k, v in got.items()} == {
        "a": [1.5, round(7 / 3, 6), 4.0, 5.0], "b": [1.0, 1.0, 1.0], "c": [25.0, 25.0]}
    run = running_total(df, "partition", "cumulative", "cumulative", F.floor(F.col("cumulative") / 3), "run").collect()
    got = _by_group([tuple(r) for r in run], 0, 6, lambda r: (r[0], r[5]))
    assert got == {"a": [1, 3, 7, 13], "b": [3, 3, 3], "c": [20, 50]}
