"""Table changes and the signed change history: the loan walkthrough on a few rows, and laws of the
history operations on the loan tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import changes as chg
from tessera.operators import history as hist
from tessera.plans import loan_history
from tessera.sources.writers import same_multiset

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LOAN = "loan_id long, funded_amnt int, paid_amnt double, addr_state string, workload_source string, timestamp timestamp"


@pytest.fixture()
def loans(spark):
    rows = [(4420, 1000, 100.0, "CA", "batch", T), (1, 2000, 200.0, "TX", "batch", T),
            (1, 2000, 200.0, "TX", "batch", T), (2, None, None, None, "batch", T), (3, 7000, 1.5, " ny", "batch", T)]
    return spark.createDataFrame(rows, LOAN)


def test_checked_append_refuses_extra_column(spark, loans):
    staged = spark.createDataFrame([(99997, 1, 1.0, "CA", "batch", T, 649)], LOAN + ", credit_score int")
    with pytest.raises(chg.SchemaMismatch, match="credit_score"):
        chg.append_checked(loans, staged)
    upper_names = ("LOAN_ID long, FUNDED_AMNT int, PAID_AMNT double, ADDR_STATE string, WORKLOAD_SOURCE string, "
                   "TIMESTAMP timestamp")
    same = spark.createDataFrame([(99998, 1, 1.0, "CA", "batch", T)], upper_names)
    assert chg.append_checked(loans, same).count() == 6


def test_evolving_append_widens_schema(spark, loans):
    staged = spark.createDataFrame([(99997, 1, 1.0, "CA", "x", T, 649), (99998, 2, 2.0, "CA", "x", T, 702)],
                                   LOAN + ", credit_score int")
    out = chg.append_evolving(loans, staged)
    assert out.count() == 7 and out.columns[-1] == "credit_score"
    assert out.where(F.col("credit_score").isNull()).count() == 5


def test_delete_update_upsert(spark, loans):
    deleted = chg.delete_where(loans, F.col("loan_id") == 4420)
    assert deleted.count() == 4
    kept_nulls = chg.delete_where(loans, F.col("funded_amnt") < 6000)
    assert sorted(r.loan_id for r in kept_nulls.collect()) == [2, 3]
    updated = chg.update_where(loans, F.col("loan_id") == 4420,
                               {"funded_amnt": F.lit(33000), "paid_amnt": F.col("funded_amnt")})
    row = updated.where("loan_id = 4420").first()
    assert (row.funded_amnt, row.paid_amnt) == (33000, 1000.0) and updated.count() == 5
    source = spark.createDataFrame([(4420, 22000, 21500.0, "NY", "update", T), (1, 5, 5.0, "WA", "update", T),
                                    (99999, 10000, 1338.55, "CA", "insert", T)], LOAN)
    merged = chg.upsert(loans, source, "loan_id")
    assert merged.count() == 6
    assert {r.funded_amnt for r in merged.where("loan_id = 1").collect()} == {5}
    again = chg.upsert(merged, source, "loan_id")
    assert same_multiset(merged, again)
    forced_shuffle = chg.upsert(loans, source, "loan_id", max_broadcast_rows=0)
    assert same_multiset(merged, forced_shuffle)
    with pytest.raises(chg.DuplicateKeys):
        chg.upsert(loans, source.unionByName(source.limit(1)), "loan_id")


def test_history_round_trips_every_state(spark, loans):
    states = [loans, chg.delete_where(loans, F.col("loan_id") == 4420)]
    states.append(chg.update_where(states[-1], F.col("loan_id") == 1, {"funded_amnt": F.lit(9)}))
    rows = hist.start_history(loans, T)
    for v in range(1, len(states)):
        rows = rows.unionByName(hist.diff(states[v - 1], states[v], v, T + dt.timedelta(days=v), "CHANGE"))
    log = spark.createDataFrame([(v, T + dt.timedelta(days=v), "CHANGE") for v in range(len(states))],
                                "_version long, _changed_at timestamp, _operation string")
    h = hist.ChangeHistory(rows, log)
    for v, state in enumerate(states):
        assert same_multiset(hist.as_of(h, v), state)
        assert same_multiset(hist.as_of(h, v, key="loan_id"), state)
    assert hist.version_at(h, T + dt.timedelta(days=1, hours=5)) == 1
    with pytest.raises(ValueError):
        hist.version_at(h, T - dt.timedelta(days=1))
    with pytest.raises(ValueError):
        hist.as_of(h, -1)
    restored = hist.ChangeHistory(h.rows.unionByName(hist.restore(h, 0, T + dt.timedelta(days=9))),
                                  log.unionByName(spark.createDataFrame([(3, T + dt.timedelta(days=9), "RESTORE")],
                                                                        log.schema)))
    assert same_multiset(hist.as_of(restored, 3), loans)
    assert same_multiset(hist.as_of(restored, 1), states[1])
    pruned = hist.prune(restored, 2)
    for v in (2, 3):
        assert same_multiset(hist.as_of(pruned, v), hist.as_of(restored, v))
    assert pruned.rows.where("loan_id = 4420").count() == 1


def test_loan_history_equals_replaying_batches(spark, small_dir):
    """The declarative history equals applying the batches one at a time: every loan a batch names loses
    all its rows, and an update or insert adds back one row."""
    loans_df = spark.read.parquet(f"{small_dir}/loans.parquet")
    changes = spark.read.parquet(f"{small_dir}/loan_changes.parquet")
    h = loan_history.build_history(loans_df, changes)
    state = loans_df.select(*loan_history.LOAN_COLUMNS)
    batches = sorted(r.batch_no for r in changes.select("batch_no").distinct().collect())
    for b in batches[:6]:
        assert same_multiset(hist.as_of(h, b - 1, key="loan_id"), state), f"version {b - 1} by key"
        eff = chg.latest_per_key(changes.where(F.col("batch_no") == b), "loan_id", ["changed_at", "change_id"])
        source = eff.where("op != 'delete'").select(
            "loan_id", "funded_amnt", "paid_amnt", "addr_state", "workload_source", F.col("changed_at").alias("timestamp"))
        state = state.join(eff.select("loan_id"), "loan_id", "left_anti").unionByName(source).cache()
        assert same_multiset(hist.as_of(h, b), state), f"version {b}"
    summary = hist.summary(h).collect()
    assert [r.version for r in summary] == sorted([0, *batches], reverse=True)
