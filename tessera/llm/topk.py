"""Exact top-k search by inner product over vectors grouped by length.

Queries and candidates are dealt into blocks, and every two blocks meet in a task. There the candidates are put into
buckets of similar length, which are visited from the longest vectors on, keeping each query's k best. Once a query
has k results, the worst of them sets the cosine that a vector of the next bucket would need. If that is over 1, no
bucket from there on can matter. If it is high, the query's largest coordinate bounds the same coordinate of any match,
which leaves few candidates; otherwise only the bucket's vectors that are long enough are looked at. What is left is
verified by its full inner product.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root
from tessera.tables import read_table

RESULT = "query_id long, vec_id long, score long"


def keep_best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        worst = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = scores >= worst
        scores, ids = scores[some], ids[some]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def coordinate_range(own: float, cosine: float) -> tuple[float, float]:
    """Least and greatest value of a coordinate of a unit vector whose cosine with another unit vector, having
    ``own`` there, is at least ``cosine``."""
    slack = np.sqrt(max(0.0, 1 - cosine ** 2) * max(0.0, 1 - own ** 2))
    return -1.0 if cosine <= -own else cosine * own - slack, 1.0 if cosine <= own else cosine * own + slack


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
           bucket: int = 1024, steep: float = 0.8) -> list[tuple[np.ndarray, np.ndarray]]:
    """Scores and ids of each query's ``k`` best vectors other than its own id."""
    exact = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(vectors.shape[1], 1) < 2.0 ** 52
    kind = np.float64 if exact else np.int64
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order].astype(kind), ids[order], lengths[order]
    own_lengths, queries = np.sqrt((queries.astype(np.float64) ** 2).sum(1)), queries.astype(kind)
    best = [(np.empty(0, kind), np.empty(0, np.int64)) for _ in queries]
    worst = np.full(len(queries), -np.inf)

    def offer(number: int, scores: np.ndarray, some_ids: np.ndarray) -> None:
        fit = (scores >= worst[number]) & (some_ids != query_ids[number])
        if fit.any():
            old = best[number]
            best[number] = keep_best(np.r_[old[0], scores[fit]], np.r_[old[1], some_ids[fit]], k)
            if len(best[number][0]) == k:
                worst[number] = best[number][0][-1]

    for begin in range(0, len(ids), bucket):
        part, part_ids, sizes = (x[begin:begin + bucket] for x in (vectors, ids, lengths))
        # The length that a match's projection on the query needs; a little less, for rounding.
        needed = np.where(own_lengths > 0, worst / np.maximum(own_lengths, 1e-300), -np.inf)
        needed -= np.abs(np.where(np.isfinite(needed), needed, 0)) * 1e-9
        cosines = needed / sizes[0] if sizes[0] else np.where(needed > 0, 2.0, -np.inf)
        narrow = np.flatnonzero((cosines > steep) & (cosines <= 1))
        line = np.argsort(part, axis=0) if len(narrow) else None
        for number in narrow.tolist():
            top = int(np.argmax(np.abs(queries[number])))
            low, high = coordinate_range(float(queries[number][top]) / own_lengths[number], cosines[number])
            low, high = min(low * sizes[0], low * sizes[-1]) - 1e-6, max(high * sizes[0], high * sizes[-1]) + 1e-6
            places = line[:, top]
            first, last = np.searchsorted(part[places, top], [low, high])
            offer(number, part[places[first:last]] @ queries[number], part_ids[places[first:last]])
        wide = np.flatnonzero(cosines <= steep)
        if len(wide):
            long = int(np.searchsorted(-sizes, -needed[wide].min(), "right"))
            products = queries[wide] @ part[:long].T
            for row in np.flatnonzero((products >= worst[wide, None]).any(1)).tolist():
                offer(int(wide[row]), products[row], part_ids[:long])
    return [(scores.astype(np.int64), found) for scores, found in best]


def usable(vector: Column) -> Column:
    """Whether the vector has components, none null, NaN or infinite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 20, query_block: int = 2048,
                candidate_block: int = 8192) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables have a long ``vec_id`` and an integer array ``vector``, all of one size. A query does not match
    candidates of its own id; ties go to the smaller id; a query with fewer candidates gets them all. Rows that
    repeat an id and its vector count once, in both tables. Blocks of queries meet blocks of candidates, so a task
    holds one of each, and only the ``k`` best of each meeting move on.
    """
    checkpoint_root(queries.sparkSession)

    def blocks(table: DataFrame, size: int, name: str) -> DataFrame:
        table = table.select("vec_id", "vector").distinct()
        parts = max(1, -(-table.count() // size))
        block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).alias(name)
        grouped = table.groupBy(block).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        return grouped.select(name, F.col("rows.vec_id").alias(f"{name}_ids"),
                              F.flatten("rows.vector").alias(f"{name}_values")).checkpoint()

    left, right = blocks(queries, query_block, "q"), blocks(candidates, candidate_block, "c")
    meetings = right.select("c").agg(F.collect_set("c").alias("all"))
    pairs = left.select("q").join(F.broadcast(meetings)).select("q", F.explode("all").alias("c"))
    pairs = pairs.repartition(max(1, queries.sparkSession.sparkContext.defaultParallelism * 4))
    pairs = pairs.join(left, "q").join(right, "c")

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for q_ids, q, c_ids, c in zip(*(batch[x] for x in ("q_ids", "q_values", "c_ids", "c_values"))):
                q_ids, c_ids = np.asarray(q_ids), np.asarray(c_ids)
                found = search(np.asarray(q).reshape(len(q_ids), -1), q_ids, np.asarray(c).reshape(len(c_ids), -1), c_ids, k)
                yield pd.DataFrame({"query_id": np.repeat(q_ids, [len(s) for s, _ in found]),
                                    "vec_id": np.concatenate([i for _, i in found]),
                                    "score": np.concatenate([s for s, _ in found])})

    each = pairs.select("q_ids", "q_values", "c_ids", "c_values").mapInPandas(match, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str, scale: int = 64) -> DataFrame:
    """The 20 highest inner products of every vector whose id is divisible by 20 with all other vectors, on
    components scaled and rounded down to integers. Vectors with null or non-finite components take no part. Vectors of
    different sizes have no product, so each size is searched by itself."""
    table = read_table(spark, data_dir, "embeddings").where("vec_id is not null and embedding is not null")
    table = table.where(usable(F.col("embedding")))
    table = table.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    sizes = [r["size"] for r in table.groupBy(F.size("vector").alias("size")).count().collect()]
    found = [top_matches(part.where("vec_id % 20 = 0"), part) for part in (table.where(F.size("vector") == size) for size in sizes or [0])]
    return reduce(DataFrame.unionByName, found)
