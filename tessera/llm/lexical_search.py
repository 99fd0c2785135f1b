"""Ranked lexical search: the documents that fit each item of a query set best, by the words they share.

Every document is a sparse vector with one coordinate per word that any item uses: the word's saturated frequency.
An item is the sum of its words' weights, so a score is an inner product. Each task arranges its documents, and the
items, in a hierarchy whose nodes hold the greatest value of every coordinate below them. The product of an item
node and a document node bounds all scores between them. Where it is below the weakest k-th score that the node's
items already have, the whole pair is skipped, which never changes the result. The k-th scores start from a small
part of the collection that is searched first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import slices
from tessera.session import checkpoint_root
from tessera.tables import read_table

#: Lower-cases A-Z, keeps digits, letters and all bytes of other characters, and turns the rest into spaces.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str) -> list[bytes]:
    """The words of a text: runs of digits, letters and characters outside ASCII, with only A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


def word_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: all words of each text, and how often each word of the vocabulary occurs."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = shared.value.get
        for batch in batches:
            done = 0
            for texts in slices(batch["text"]):
                rows = []
                for text in texts:
                    found = words(text)
                    counts = Counter(map(place, found))
                    counts.pop(None, None)
                    rows.append((len(found), list(counts), list(counts.values())))
                part = pd.DataFrame(rows, columns=["n", "terms", "counts"])
                part.insert(0, "doc_id", batch["doc_id"].iloc[done:done + len(part)].to_numpy())
                done += len(part)
                yield part

    return documents.select("doc_id", "text").mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<int>")


class Items:
    """The items' hierarchy: nodes of up to 8 items or nodes, neighbours sharing their most frequent words.

    ``limits`` holds each item's k-th best score so far, 0 while it has fewer."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, limits: np.ndarray, k: int):
        self.terms, self.weights, self.limits, self.k = terms, weights, limits.astype(float), k
        self.best = [(np.empty(0), np.empty(0, np.int64)) for _ in terms]
        order = sorted(range(len(terms)), key=lambda i: sorted(terms[i].tolist(), key=lambda t: (weights[t], t))[:4])
        level = [(np.array([i]), terms[i], []) for i in order]
        while len(level) > 1:
            level = [(np.concatenate([x[0] for x in some]), np.unique(np.concatenate([x[1] for x in some])), some)
                     for some in (level[i:i + 8] for i in range(0, len(level), 8))]
        self.root = level[0]

    def offer(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.best[item][0], scores], np.r_[self.best[item][1], ids]
        order = np.lexsort((ids, -scores))[:self.k]
        self.best[item] = scores[order], ids[order]
        if len(order) == self.k:
            self.limits[item] = max(self.limits[item], scores[order[-1]])

    def search(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Compare all items with the documents ``ids``, whose coordinates are the columns of ``values``."""
        levels = [values]
        while levels[0].shape[1] > 8:
            levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, levels[0].shape[1], 8), axis=1))
        pending = [(self.root, 0, np.arange(levels[0].shape[1]))]
        while pending:
            (items, terms, below), level, columns = pending.pop()
            exact = level == len(levels) - 1 and not below
            bounds = self.weights[terms] @ levels[level][terms[:, None], columns]
            near = (bounds > 0) & (bounds * (1 if exact else 1 + 1e-9) >= self.limits[items].min())
            columns = columns[near]
            if exact and len(columns):
                self.offer(int(items[0]), bounds[near], ids[columns])
            elif len(columns) and below and (level > 0 or len(levels) == 1):
                pending += [(node, level, columns) for node in below]
            elif len(columns):
                level += 1
                columns = (columns[:, None] * 8 + np.arange(8)).ravel()
                pending.append(((items, terms, below), level, columns[columns < levels[level].shape[1]]))


def saturated(n: np.ndarray, counts: np.ndarray, documents: int, total: int) -> np.ndarray:
    """A word's value in a document of ``n`` words: its frequency, growing ever more slowly, and less in long texts."""
    sizes, place = np.unique(n, return_inverse=True)
    norms = np.array([10 + 90 * size * documents // total for size in sizes.tolist()], np.int64)[place]
    return 1_000_000_000 * counts // (1000 * counts + 8 * norms)


def best_documents(index: DataFrame, items: list[np.ndarray], weights: np.ndarray, limits: np.ndarray, documents: int,
                   total: int, k: int, cells: int = 4_000_000) -> DataFrame:
    """``item`` (its place in ``items``), ``doc_id`` and ``score``: each task's ``k`` best documents for every item,
    without those below the item's limit. ``cells`` bounds the coordinates that a task holds at once."""
    shared = index.sparkSession.sparkContext.broadcast((items, weights, limits))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, weights, limits = shared.value
        tree = Items(terms, weights, limits, k)
        size = max(64, cells // len(weights))
        for batch in batches:
            for begin in range(0, len(batch), size):
                part = batch.iloc[begin:begin + size]
                lengths = part["terms"].map(len).to_numpy()
                column = np.repeat(np.arange(len(part)), lengths)
                term, counts = (np.concatenate(part[c].to_list()).astype(np.int64) for c in ("terms", "counts"))
                value = saturated(np.repeat(part["n"].to_numpy(), lengths), counts, documents, total)
                # Documents with the same weightiest word become neighbours.
                order = np.lexsort((weights[term] * value, column))
                leading = term[order[np.cumsum(lengths) - 1]]
                turn = np.argsort(leading, kind="stable")
                place = np.empty(len(turn), np.int64)
                place[turn] = np.arange(len(turn))
                values = np.zeros((len(weights), len(part)))
                values[term, place[column]] = value
                tree.search(part["doc_id"].to_numpy()[turn], values)
        for item, (scores, ids) in enumerate(tree.best):
            fit = scores >= limits[item]
            yield pd.DataFrame({"item": item, "doc_id": ids[fit], "score": scores[fit].astype(np.int64)})

    some = index.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    return some.mapInPandas(search, "item long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 2_000_000) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents of highest score above 0 for each item, equal scores by
    ascending ``doc_id``; all of them, if fewer.

    ``documents(doc_id, text)`` and ``items(item_id, text)`` may have more columns. Null texts have no words; rows of
    one ``item_id`` are one item with all their words; repeated documents are documents of their own; documents
    without an id count in the statistics but are not ranked. Scores are exact for items of up to 300,000 different
    words. Items are taken in blocks of about ``block_chars``
    characters, so that what goes to every task is bounded; each block reads the documents once."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text")
        part = rank_for_block(documents, rows, k)
        found = part if found is None else found.unionByName(part)
    return found


def rank_for_block(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark, texts = documents.sparkSession, {}
    for row in items.toLocalIterator():
        texts.setdefault(row["item_id"], set()).update(words(row["text"] or ""))
    texts = {item: sorted(found) for item, found in texts.items() if found}
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*texts.values())))}
    index = word_counts(documents, vocabulary).checkpoint()
    total = index.agg(F.count(F.when(F.col("n") > 0, 1)).alias("documents"), F.sum("n").alias("words")).first()
    if not vocabulary or not total["words"]:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    weights = np.full(len(vocabulary), 1000 * math.log(2 * total["documents"] + 2)) // 1
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * row["count"] + 1)))
    terms = [np.array([vocabulary[word] for word in found]) for found in texts.values()]

    def search(some: DataFrame, limits: np.ndarray) -> DataFrame:
        each = best_documents(some, terms, weights, limits, total["documents"], total["words"], k)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        return each.withColumn("rank", rank).where(F.col("rank") <= k)

    limits = np.zeros(len(terms))
    for row in search(index.where(F.pmod(F.xxhash64("doc_id"), F.lit(64)) == 0), limits).where(F.col("rank") == k).collect():
        limits[row["item"]] = row["score"]
    names = spark.createDataFrame(list(enumerate(texts)), "item long, item_id long")
    found = search(index, limits).join(F.broadcast(names), "item")
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item, by shared words."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
