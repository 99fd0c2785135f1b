"""Helpers shared by the text operators: bounded slices of a batch, a cache of per-word results, and
training samples of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slices(texts: pd.Series, chars: int = 500_000) -> Iterator[list[str]]:
    """The texts in order (null: empty), in runs of about ``chars`` characters, so that what is computed
    per run stays small however long the texts of a batch are. One longer text is a run by itself."""
    run, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if run and size + len(text) > chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


class WordCache(dict):
    """Results by word, computed by ``compute`` for many new words at once and forgotten when full."""

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 200_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def learn(self, words: set[str]) -> None:
        """After this call every one of ``words`` can be looked up."""
        new = {w for w in words if w not in self}
        if len(self) + len(new) > self.limit:
            self.clear()
            new = words
        if new:
            new = list(new)
            self.update(zip(new, self.compute(new)))


def hashed_fold(key: Column, folds: int) -> Column:
    """Fold number of a row from the CRC-32 of its key's text: stable across runs, engines and table sizes.
    A null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                    per_class: int) -> tuple[DataFrame, float]:
    """``(doc_id, text, label)`` of about ``per_class`` labelled documents of each class (all, if fewer), and
    the share of ones among all usable labels (0.5 without any).

    Rows are chosen by a hash of their id. Labels that are null or not 0 or 1 and rows outside ``usable`` are
    left out; ids labelled more than once count once per class.
    """
    known = labels.where(usable & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.distinct()
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    steps = 1_000_000
    rate = F.when(F.col("label") == 1, F.lit(int(steps * min(1, per_class / counts.get(1, 1)))))
    rate = rate.otherwise(F.lit(int(steps * min(1, per_class / counts.get(0, 1)))))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < rate).limit(4 * per_class)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    total = sum(counts.values())
    return sample, counts.get(1, 0) / total if total else 0.5
