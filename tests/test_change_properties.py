"""Properties of table changes on random small tables: upserts are idempotent and do not depend on the
join strategy, and a history of random changes rebuilds every state it recorded."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import changes as chg
from tessera.operators import history as hist
from tessera.sources.writers import same_multiset

SCHEMA = "k long, a int, b string"
T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.one_of(st.none(), st.integers(0, 3)),
                          st.sampled_from(["x", "y", None])), max_size=12)


def unique_source(items):
    seen, out = set(), []
    for k, a, b in items:
        if k is not None and k not in seen:
            seen.add(k)
            out.append((k, a, b))
    return out


@settings(max_examples=8, deadline=None)
@given(target=rows, source=rows)
def test_upsert_is_idempotent_and_strategy_free(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(unique_source(source), SCHEMA)
    once = chg.upsert(t, s, "k")
    assert same_multiset(chg.upsert(once, s, "k"), once)
    assert same_multiset(chg.upsert(t, s, "k", max_broadcast_rows=0), once)
    matched = {k for k, _, _ in target if k is not None} & {k for k, _, _ in unique_source(source)}
    assert once.count() == len(target) + len(unique_source(source)) - len(matched)


@settings(max_examples=6, deadline=None)
@given(start=rows, steps=st.lists(st.tuples(st.sampled_from(["delete", "update"]), st.integers(0, 6)),
                                  min_size=1, max_size=4))
def test_history_rebuilds_every_state(spark, start, steps):
    states = [spark.createDataFrame(start, SCHEMA)]
    for op, key in steps:
        current = states[-1]
        if op == "delete":
            states.append(chg.delete_where(current, F.col("k") == key))
        else:
            states.append(chg.update_where(current, F.col("k") == key, {"a": F.lit(9)}))
    rows_ = hist.start_history(states[0], T)
    for v in range(1, len(states)):
        rows_ = rows_.unionByName(hist.diff(states[v - 1], states[v], v, T + dt.timedelta(days=v), "CHANGE"))
    log = spark.createDataFrame([(v, T + dt.timedelta(days=v), "CHANGE") for v in range(len(states))],
                                "_version long, _changed_at timestamp, _operation string")
    h = hist.ChangeHistory(rows_, log, 0)
    for v, state in enumerate(states):
        assert same_multiset(hist.as_of(h, v), state)
        assert same_multiset(hist.as_of(h, v, key="k"), state)
