"""Near-duplicate documents by SimHash fingerprints: 64 majority bits over the hashes of word shingles, linked
when few bits differ.

Fingerprints are compared exactly. Each distinct fingerprint goes to a tile of fingerprints with equal population
count (number of set bits); two fingerprints that differ in r bits have population counts that differ by at most
r, so only tiles that near each other meet. Within a pair of tiles, blocks are skipped if no part of their
fingerprints can be equal, or by the population counts of the fingerprints' quarters in the same way. A pair of tiles returns the links that hold its groups
together, not every pair of a group.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.texts import slices
from tessera.tables import read_table

BLOCK = 256


def fingerprint_text(text: str, words: int, seed: int = 42) -> int:
    """The 64-bit fingerprint as a signed integer; 0 for a text without words."""
    tokens = text.encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    words = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    last = len(tokens) - words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, last)
    counts = np.zeros(64, np.int64)
    for start in range(0, last, 65536):
        some = hashes[start:start + 65536]
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """Fingerprint (long) of a whole text over its shingles of ``words`` words: words are runs of anything but
    ASCII white space, A to Z count as lower case, repeated shingles count as often as they occur, and a text
    of fewer words is one shingle. Null and empty texts have fingerprint 0."""
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint_text(t, words) for texts in slices(batch) for t in texts], dtype="int64")

    return F.pandas_udf(compute, "long")(text)


def _flatten(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent
        parent = above


def _quarters(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint16).reshape(-1, 4)).astype(np.int8)


def meeting_blocks(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in two tiles (or twice the same one) of blocks that together hold every pair within ``radius`` bits.

    Two such fingerprints are equal in at least one of ``radius + 1`` parts of their bits. So the tiles are sorted by
    each part in turn, and only blocks whose values of it overlap meet, if their quarters' population counts allow it."""
    cuts = np.linspace(0, 64, radius + 2).astype(int).tolist()
    for begin, end in zip(cuts, cuts[1:]):
        places, bounds = [], []
        for tile in (left, right):
            part, quarters = tile >> np.uint64(begin) & np.uint64(2 ** (end - begin) - 1), _quarters(tile)
            order, begins = np.lexsort((*quarters.T, part)), np.arange(0, len(tile), BLOCK)
            places.append(np.split(order, begins[1:]))
            bounds.append([f.reduceat(x[order], begins) for x in (part, quarters) for f in (np.minimum, np.maximum)])
        (least, most, low, high), (least2, most2, low2, high2) = bounds
        overlap = (least[:, None] <= most2) & (least2 <= most[:, None])
        apart = np.maximum(np.maximum(low[:, None] - high2[None], low2[None] - high[:, None]), 0).sum(-1)
        for i, j in np.argwhere(overlap & (apart <= radius)).tolist():
            if left is not right or i <= j:
                yield places[0][i], places[1][j]


def linked(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of one or two tiles, as two arrays: each fingerprint that has a partner
    within ``radius`` bits, and the smallest-placed member of its group in these tiles."""
    tiles = [x.astype(np.int64).view(np.uint64) for x in (left, right) if x is not None]
    nodes, offset = np.concatenate(tiles), len(tiles[0]) if right is not None else 0
    parent = np.arange(len(nodes))
    for a, b in meeting_blocks(tiles[0], tiles[-1], radius):
        x, y = np.nonzero(np.bitwise_count(tiles[0][a][:, None] ^ tiles[-1][b][None]) <= radius)
        x, y = a[x], b[y] + offset
        while len(x):
            p, q = parent[x], parent[y]
            open_ = p != q
            if not open_.any():
                break
            x, y, p, q = x[open_], y[open_], p[open_], q[open_]
            np.minimum.at(parent, np.maximum(p, q), np.minimum(p, q))
            parent = _flatten(parent)
    at = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[at].view(np.int64), nodes[parent[at]].view(np.int64)


def near_links(fingerprints: DataFrame, radius: int = 3, tile: int = 32_768) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints (column ``fingerprint``) within ``radius`` bits of
    each other, directly or through others. ``tile`` bounds the fingerprints that a task holds of one side."""
    bits = F.bit_count("fingerprint")
    counts = {r["bits"]: r["n"] for r in fingerprints.groupBy(bits.alias("bits")).agg(F.count("*").alias("n")).collect()}
    parts = {k: math.ceil(n / tile) for k, n in counts.items()}
    if not parts:
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    split = F.create_map(*[F.lit(int(x)) for item in parts.items() for x in item])
    tiles = fingerprints.select("fingerprint", bits.alias("bits")).withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), split[F.col("bits")]).cast("int"))
    tiles = tiles.groupBy("bits", "part").agg(F.collect_list("fingerprint").alias("members")).checkpoint()
    keys = tiles.select(F.col("bits").alias("bits2"), F.col("part").alias("part2"))
    near = F.explode(F.sequence(F.col("bits"), F.col("bits") + radius)).alias("bits2")
    pairs = tiles.select("bits", "part", near).join(keys, "bits2").where("bits2 > bits or part2 >= part")
    other = tiles.select(F.col("bits").alias("bits2"), F.col("part").alias("part2"), F.col("members").alias("members2"))
    same = F.expr("bits = bits2 and part = part2")
    pairs = pairs.join(tiles, ["bits", "part"]).join(other, ["bits2", "part2"]).select(
        "members", F.when(~same, F.col("members2")).alias("members2"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["members"], batch["members2"]):
                a, b = linked(np.asarray(left), None if right is None else np.asarray(right), radius)
                yield pd.DataFrame({"a": a, "b": b})

    spread = max(1, min(pairs.sparkSession.sparkContext.defaultParallelism * 8, sum(parts.values()) ** 2))
    return pairs.repartition(spread).mapInPandas(compare, "a long, b long")


def smallest_of_groups(marked: DataFrame, column: str, radius: int = 3) -> DataFrame:
    """``fingerprint`` and ``smallest`` of every distinct fingerprint: the least value of ``column`` that can be
    reached over fingerprints that differ in at most ``radius`` bits."""
    first = marked.groupBy("fingerprint").agg(F.min(column).alias("first")).checkpoint()
    groups = connected_components(near_links(first, radius)).withColumnRenamed("node", "fingerprint")
    named = first.join(groups, "fingerprint", "left")
    component = F.coalesce("component", "fingerprint")
    smallest = named.groupBy(component.alias("component")).agg(F.min("first").alias("smallest")).checkpoint()
    named = named.select("fingerprint", component.alias("component")).join(smallest, "component")
    return named.select("fingerprint", "smallest").checkpoint()


def near_duplicates(documents: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document: the smallest id that can be
    reached over fingerprints that differ in at most ``radius`` bits.

    Equal fingerprints, those of null and empty texts included, belong together. Rows that repeat an id are
    kept. A document without a near duplicate is its own component."""
    marked = documents.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")).checkpoint()
    return marked.join(smallest_of_groups(marked, "doc_id", radius), "fingerprint").select(
        "doc_id", "fingerprint", F.col("smallest").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group, with its columns: the one with the smallest id, null ids last.

    Rows are told apart by a hash of all their columns, so ids may be null or repeat. Only rows that are equal in
    every column share it; where such a row is kept, its copies are made one."""
    row_hash = F.xxhash64(*documents.columns, *[F.isnull(c) for c in documents.columns])
    marked = documents.select(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("kept_id"),
                              row_hash.alias("kept_hash"), fingerprint(F.col("text")).alias("fingerprint"))
    marked = marked.groupBy(*marked.columns).agg(F.count("*").alias("copies")).select(
        "fingerprint", F.struct("unnamed", "kept_id", "kept_hash", "copies").alias("row")).checkpoint()
    kept = smallest_of_groups(marked, "row").select("smallest.*").distinct().checkpoint()
    hashed = documents.select(F.struct(*documents.columns).alias("document"), F.col("doc_id").alias("row_id"), row_hash.alias("row_hash"))

    def rows_of(some: DataFrame) -> DataFrame:
        same = (F.col("row_hash") == F.col("kept_hash")) & F.col("row_id").eqNullSafe(F.col("kept_id"))
        return hashed.join(some, same, "left_semi").select("document.*")

    return rows_of(kept.where("copies = 1")).unionByName(rows_of(kept.where("copies > 1")).distinct())
