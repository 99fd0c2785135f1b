"""Benchmark passages inside documents, exact or lightly edited, by character q-gram counting and alignment.

Benchmark items are cut into overlapping passages. By the q-gram lemma, a document region within k edits of a
passage of n characters shares at least n + 1 - q (k + 1) of its q-grams with it, all within k diagonals (places
in the document minus places in the passage). So shared q-grams are counted in overlapping bands of diagonals,
bands below the bound are left out, and the few others are verified by an alignment that only looks at the band.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import slices
from tessera.tables import read_table

HITS = "array<struct<item_id: long, start: int, end: int, edits: int>>"
BITS = 22


class Passages(NamedTuple):
    """Passages of one block of items, and all their q-grams by hash: passage number and place."""

    items: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    hashes: np.ndarray
    numbers: np.ndarray
    places: np.ndarray
    known: np.ndarray
    q: int
    short: dict[str, list[int]]


def normalised(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the text in lower case with white space runs as one space, and their places in the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(low if len(low := c.lower()) == 1 else c for c in text)
    low = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    space = (codes == 32) | (codes - 9 < 5) | (codes == 160)
    low[space] = 32
    keep = np.flatnonzero(~space | np.r_[True, ~space[:-1]][:len(space)])
    return low[keep], keep


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A 32-bit hash of the q characters that start at each place."""
    n = max(len(codes) - q + 1, 0)
    h = np.zeros(n, np.uint32)
    for i in range(q):
        h = h * np.uint32(0x01000193) + codes[i:i + n]
    h = (h ^ (h >> np.uint32(15))) * np.uint32(2246822519)
    return h ^ (h >> np.uint32(13))


def as_text(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def find_short(codes: np.ndarray, short: dict[str, list[int]]) -> Iterator[tuple[int, int, int]]:
    """``(item_id, start, end)`` of every short item that stands in the text as a whole word or words."""
    text = as_text(codes) if short else ""
    for item_text, items in short.items():
        at = text.find(item_text)
        while at >= 0:
            end = at + len(item_text)
            inside = (at > 0 and text[at - 1].isalnum() and item_text[0].isalnum()
                      or end < len(text) and text[end].isalnum() and item_text[-1].isalnum())
            if not inside:
                yield from ((item, at, end) for item in items)
            at = text.find(item_text, at + 1)


def index(items: list[tuple[int, str]], size: int, edits: float, q: int) -> Passages | None:
    """Passages of at most ``size`` characters, each half over the next; None without items. Those of items with less than
    two q-grams are kept as text, to be found as they are."""
    ids, codes, short = [], [], {}
    for item, text in items:
        whole = normalised((text or "").strip())[0]
        starts = range(0, max(len(whole) - size, 0) + size // 2, size // 2)
        for start in dict.fromkeys(min(s, max(len(whole) - size, 0)) for s in starts):
            if 0 < len(whole) < 2 * q:
                short.setdefault(as_text(whole), []).append(item)
            elif len(whole):
                ids.append(item)
                codes.append(whole[start:start + size])
    if not ids and not short:
        return None
    if not ids:  # a passage that nothing matches, so that the tables below are not empty
        ids, codes = [0], [np.full(size, 2 ** 32 - 1, np.uint32)]
    lengths = np.array([len(c) for c in codes])
    padded = np.zeros((len(codes), size), np.uint32)
    for row, c in zip(padded, codes):
        row[:len(c)] = c
    grams = [gram_hashes(c, q) for c in codes]
    hashes = np.concatenate(grams)
    order = np.argsort(hashes, kind="stable")
    known = np.zeros(1 << BITS, bool)
    known[hashes >> np.uint32(32 - BITS)] = True
    most = (lengths + 1 - q) // q - 1
    return Passages(np.array(ids), padded, lengths, np.minimum((lengths * edits).astype(int), most), hashes[order],
                    np.repeat(np.arange(len(codes)), [len(g) for g in grams])[order],
                    np.concatenate([np.arange(len(g)) for g in grams])[order], known, q, short)


def candidates(codes: np.ndarray, passages: Passages) -> np.ndarray:
    """Rows ``(passage, diagonal)`` of bands that share enough q-grams. A band starts at its diagonal and is made of
    two neighbouring strips, each as wide as the passage's edit budget plus one. A region within the budget
    touches at most two neighbouring strips, so it lies in the band that starts with the first of them."""
    hashes = gram_hashes(codes, passages.q)
    at = np.flatnonzero(passages.known[hashes >> np.uint32(32 - BITS)])
    first = np.searchsorted(passages.hashes, hashes[at])
    count = np.searchsorted(passages.hashes, hashes[at], side="right") - first
    at, first, count = at[count > 0], first[count > 0], count[count > 0]
    if not len(at):
        return np.empty((0, 2), np.int64)
    entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    number = passages.numbers[entry]
    diagonal = np.repeat(at, count) - passages.places[entry]
    width = passages.budgets[number] + 1
    band = (diagonal + passages.lengths[number]) // width
    keys, where, shared = np.unique(number * (len(codes) + passages.codes.shape[1] + 2) + band, return_index=True,
                                    return_counts=True)
    shared[:-1] += np.where(np.diff(keys) == 1, shared[1:], 0)
    who = number[where]
    enough = shared >= passages.lengths[who] + 1 - passages.q * (passages.budgets[who] + 1)
    return np.c_[who, band[where] * width[where] - passages.lengths[who]][enough]


def align(codes: np.ndarray, found: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each candidate's passage into a part of its band, and where that part ends."""
    who, begin = found.T
    budget = passages.budgets[who]
    width = 4 * int(budget.max()) + 5
    slack = budget[:, None]
    text = np.r_[codes, np.zeros(1, np.uint32)]
    diagonals = begin[:, None] - slack + np.arange(width)[None]
    inside = np.arange(width)[None] <= 4 * slack + 3
    cost = np.where(inside, 0, 1000).astype(np.int32)
    steps = np.arange(width, dtype=np.int32)
    best, ends = np.full(len(who), 1000, np.int32), np.zeros(len(who), np.int64)
    lengths = passages.lengths[who]
    for i in range(int(lengths.max())):
        place = diagonals + i
        beyond = (place < 0) | (place >= len(codes))
        same = text[np.where(beyond, len(codes), place)] == passages.codes[who, i][:, None]
        new = cost + (~same | beyond)
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
        new = np.minimum.accumulate(new - steps, axis=1) + steps
        cost = np.where(inside, new, 1000)
        done = np.flatnonzero(lengths == i + 1)
        if len(done):
            last = cost[done].argmin(axis=1)
            best[done], ends[done] = cost[done, last], diagonals[done, last] + i + 1
    return best, np.clip(ends, 0, len(codes))


def find_passages(text: str, passages: Passages) -> list[tuple[int, int, int, int]]:
    """``(item_id, start, end, edits)`` of every benchmark passage in the text, overlapping ones of an item as
    one with the edits of its worst passage; places are code points."""
    codes, places = normalised(text)
    found = candidates(codes, passages)
    regions = [[item, int(places[start]), int(places[end - 1]) + 1, 0] for item, start, end in find_short(codes, passages.short)]
    for some in np.array_split(found, max(1, -(-len(found) // 2000))) if len(found) else []:
        edits, ends = align(codes, some, passages)
        good = edits <= passages.budgets[some[:, 0]]
        for who, end, k in zip(some[good, 0], ends[good], edits[good]):
            start = max(int(end) - int(passages.lengths[who]), 0)
            regions.append([int(passages.items[who]), int(places[start]), int(places[end - 1]) + 1, int(k)])
    merged: list[list[int]] = []
    for region in sorted(regions):
        if merged and merged[-1][0] == region[0] and region[1] < merged[-1][2]:
            merged[-1][2:] = [max(merged[-1][2], region[2]), max(merged[-1][3], region[3])]
        else:
            merged.append(region)
    return [tuple(m) for m in merged]


def passages_in(text: Column, shared: Broadcast) -> Column:
    """Array of the broadcast passages found in each text. Declared nondeterministic, or Spark would search every
    text a second time to filter the rows before it explodes the array."""
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([find_passages(text, shared.value) if text else []
                             for texts in slices(batch) for text in texts])

    return F.pandas_udf(find, HITS).asNondeterministic()(text)


def mark_passages(documents: DataFrame, benchmark: DataFrame, column: str = "leaks", size: int = 96,
                  edits: float = 0.08, q: int = 8, block: int = 2000) -> DataFrame:
    """The documents with an array column ``column`` of the benchmark passages found in each whole text:
    ``item_id, start, end, edits``.

    A passage is ``size`` characters of an item (the whole item, if shorter), compared without case and white
    space differences; up to ``edits`` of its characters may differ. Items are taken ``block`` at a time, so a
    large benchmark means more passes, not more memory. Items shorter than two q-grams are found only as whole words and
    without edits. Null and empty items and documents match nothing. Repeated documents each get their own array; a
    column that is already named ``column`` is replaced."""
    spark, found = documents.sparkSession, []
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    parts = max(1, -(-items.count() // block))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items
        passages = index(sorted((r["item_id"] or 0, r["text"]) for r in chosen.collect()), size, edits, q)
        if passages is not None:
            found.append(passages_in(F.col("text"), spark.sparkContext.broadcast(passages)))
    leaks = F.concat(*found) if found else F.array().cast(HITS)
    return documents.withColumn(column, leaks)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per benchmark item found in a document: ``doc_id``, ``item_id``, place in the text and edits."""
    marked = mark_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                           read_table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def drop_contaminated(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents without any benchmark passage, with the columns they came with."""
    rows = documents.select("text", F.struct(*documents.columns).alias("document"))
    return mark_passages(rows, read_table(spark, data_dir, "benchmark")).where(F.size("leaks") == 0).select("document.*")
