"""Best-fit-decreasing packing of tokenized documents into sequences of fixed length.

Only lengths matter for packing, and there are at most as many as a sequence has tokens. So the table is counted
by length, the packing is planned on those counts, and the plan is applied to the pieces in parallel. Planning
goes from the longest to the shortest length; all open sequences with equal room are one group, and a segment
tree over the amounts of room finds the tightest group that fits in logarithmic time. The plan's size depends on
the sequence length, not on the number of documents, and it equals packing the pieces one by one.
"""

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.texts import slices
from tessera.session import checkpoint_root
from tessera.tables import read_table

PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"


def folded(text: str) -> str:
    """The text in lower case, as the tokenizer reads it, where that is sure to change nothing else."""
    return text.lower() if text.isascii() and "<|" not in text else text


def chunks_of(text: str) -> list[str]:
    """The text cut where no token can reach across: at spaces and line feeds, and before a full stop or comma that
    follows a letter and ends a word. A letter whose lower case or normal form ends in a mark doesn't count, as the
    tokenizer joins that mark to the full stop."""
    text = folded(text).replace("\n", " ")
    for mark in ".,":
        *parts, last = text.split(f"{mark} ")
        apart = (normalize("NFC", p[-1:]).lower().isalpha() for p in parts)
        text = "".join([f"{p} {mark} " if a else f"{p}{mark} " for p, a in zip(parts, apart)] + [last])
    return text.split(" ")


class Encoder:
    """Token ids of texts. Spaces and line feeds separate tokens of the tokenizer, as does the border between a
    letter and punctuation, so the chunks between them are encoded once and remembered, up to about ``limit``."""

    def __init__(self, path: str, limit: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.mark = self.tokenizer.encode("\0", add_special_tokens=False).ids
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = defaultdict(count().__next__)  # chunks are numbered as they are first met
        self.ids, self.used = np.empty(1 << 16, "<u4"), 0
        self.begins = self.lengths = np.empty(0, np.int64)

    def ids_of(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_chunks``, for chunks of letters only. Such a chunk has at least one token that ends a word, so
        if there are as many of those as chunks, they tell the chunks apart."""
        if self.ends_word.any():
            ids = self.ids_of(" ".join(words))
            last = np.flatnonzero(self.ends_word[ids])
            if len(last) == len(words):
                return ids, np.diff(last, prepend=-1)
        return self.encode_chunks(words)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in a row, and the number of ids of each. Many chunks are encoded as one text with a
        mark between them that none of them holds."""
        if len(self.mark) != 1 or any("\0" in c for c in chunks):
            each = [self.tokenizer.encode(c, add_special_tokens=False).ids for c in chunks]
            return np.array([i for ids in each for i in ids], "<u4"), np.array([len(ids) for ids in each], np.int64)
        ids = self.ids_of(" \0 ".join(chunks))
        marks = np.flatnonzero(ids == self.mark[0])
        return np.delete(ids, marks), np.diff(np.r_[-1, marks, len(ids)]) - 1

    def learn(self) -> None:
        """Encode the chunks that have been numbered since the last call."""
        known = len(self.begins)
        new = list(islice(reversed(self.place), len(self.place) - known))[::-1]
        self.begins, self.lengths = (np.r_[a, np.zeros(len(new), np.int64)] for a in (self.begins, self.lengths))
        letters = np.fromiter(map(str.isalpha, new), bool, len(new))
        for encode, kind in ((self.encode_words, letters), (self.encode_chunks, ~letters)):
            group = np.flatnonzero(kind)
            for start in range(0, len(group), 250):
                some = group[start:start + 250]
                ids, lengths = encode([new[i] for i in some])
                if self.used + len(ids) > len(self.ids):
                    self.ids = np.concatenate([self.ids, np.empty(len(self.ids) // 2 + len(ids), "<u4")])
                self.ids[self.used:self.used + len(ids)] = ids
                self.begins[known + some] = self.used + np.cumsum(lengths) - lengths
                self.lengths[known + some] = lengths
                self.used += len(ids)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, followed by the end mark 0."""
        if len(self.place) > self.limit:
            self.forget()
        numbered = [np.fromiter(map(self.place.__getitem__, chunks), np.int64, len(chunks))
                    for chunks in map(chunks_of, texts)]
        self.learn()
        for at in numbered:
            n = self.lengths[at]
            ends = np.cumsum(n)
            ids = np.zeros(int(ends[-1]) + 1, "<u4")
            ids[:-1] = self.ids[np.repeat(self.begins[at] - ends + n, n) + np.arange(ends[-1])]
            yield ids


@lru_cache(maxsize=1)
def encoder_of(path: str, changed: int) -> Encoder:
    """The encoder of this process, so that the tasks it runs one after another share what has been learnt. A file
    ``changed`` at another time is read again."""
    return Encoder(path)


def pieces(text: Column, tokenizer: str, size: int) -> Column:
    """Array of a text's pieces: its ids and the end mark 0, cut every ``size`` tokens. Null counts as empty,
    whose only token is the end mark."""
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(tokenizer, os.stat(tokenizer).st_mtime_ns)
        for batch in batches:
            out = []
            for texts in slices(batch, 1_000_000):
                for ids in encoder.encode(texts):
                    cuts = range(0, len(ids), size)
                    out.append([(i, s, min(size, len(ids) - s), zlib.crc32(ids[s:s + size])) for i, s in enumerate(cuts)])
            yield pd.Series(out)

    return F.pandas_udf(cut, PIECES)(text)


class Room:
    """Segment tree over amounts of room 0 to ``size``: which amounts some open sequence has left."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The smallest amount of room that is at least ``length``."""
        node = length + self.leaves
        if self.count[node]:
            return length
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.count[2 * node])
                return node - self.leaves
            node >>= 1
        return None


def plan(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Where the pieces of each length go: pieces numbered from ``first`` on fill the sequences from ``sequence``
    on with ``each`` pieces apiece, from ``offset`` on in each."""
    tree, groups, runs, opened = Room(size), {}, [], 0
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                each = size // length
                number, begin, room = -(-left // each), opened, size
                opened += number
            else:
                begin, number = groups[room].pop()
                tree.add(room, -1)
                each = room // length
            full = min(number, left // each)
            runs.append((length, first, begin, each, size - room))
            taken = min(left, number * each)
            rest = taken - full * each
            for start, n, filled in ((begin, full, each), (begin + full, int(rest > 0), rest),
                                     (begin + full + (rest > 0), number - full - (rest > 0), 0)):
                remaining = room - filled * length
                if n > 0 and remaining:
                    groups.setdefault(remaining, []).append((start, n))
                    tree.add(remaining, 1)
            first, left = first + taken, left - taken
    return pd.DataFrame(runs, columns=["length", "first", "sequence", "each", "offset"], dtype="int64")


def pack(documents: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Every piece of every document with its place: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.

    A document is the ids of its text and an end mark 0; only documents of more than ``size`` tokens are cut.
    The sequences have no gaps. Null and empty texts are one end mark; repeated rows are packed each."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    cut = documents.select("doc_id", F.explode(pieces(F.col("text"), tokenizer, size)).alias("p"))
    cut = cut.select("doc_id", "p.*", F.spark_partition_id().alias("task")).checkpoint()
    by_task = cut.groupBy("task", "length").agg(F.count("*").alias("n")).checkpoint()
    counts = by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()
    runs = plan({r["length"]: r["n"] for r in counts}, size)
    shared = spark.sparkContext.broadcast({k: g.to_numpy()[:, 1:] for k, g in runs.groupby("length")})
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).checkpoint()
    in_task = Window.partitionBy("task", "length").orderBy("doc_id", "piece", "ids_crc32")
    numbered = cut.withColumn("number", F.row_number().over(in_task) - 1).join(starts, ["task", "length"])

    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        length, number = lengths.to_numpy(), numbers.to_numpy()
        out = np.empty((len(length), 2), np.int64)
        for each in np.unique(length):
            rows, at = shared.value[each], np.flatnonzero(length == each)
            run = rows[np.searchsorted(rows[:, 0], number[at], side="right") - 1]
            inside = number[at] - run[:, 0]
            out[at, 0] = run[:, 1] + inside // run[:, 2]
            out[at, 1] = run[:, 3] + inside % run[:, 2] * each
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = F.pandas_udf(place, "sequence_id long, offset long")("length", F.col("before") + F.col("number"))
    return numbered.withColumn("at", placed).select("doc_id", "piece", "start", "length", "ids_crc32", "at.*")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; ``tokenizer`` is the file of a word-level tokenizer and
    defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, data_dir, "documents"), path)


def pack_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The places of the given documents in packed sequences, as ``packed_documents`` has them for a table."""
    return pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
