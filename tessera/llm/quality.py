"""Quality scores from random-indexing word vectors, pooled per document, and a small network.

Random indexing gives every word a fixed sparse random vector; a word's meaning is the sum of the random vectors
of the words around it, over the whole collection. Words are folded into a fixed number of slots, so the vectors
are a small table whatever the collection's size, and each task adds up its share before anything is shuffled. A
document is the mean and the spread of its words' vectors. A network with one hidden layer learns the labels from a
bounded sample of documents; a temperature fitted on documents that it did not learn from makes its scores
probabilities.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import hashed_fold, labelled_sample, slices
from tessera.tables import read_table

SLOTS, WIDTH, ACTIVE, REACH = 4096, 32, 4, 2
TOKEN = re.compile(r"\w+|[^\w\s]+")


class Network(NamedTuple):
    """Shift and scale of the inputs, weights of both layers, and the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float


class Slots(dict):
    """Slot of each word, remembered; forgets everything when it grows large."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        slot = self[word] = zlib.crc32(word.encode("utf-8", "replace")) % SLOTS
        return slot


def slots_of(text: str, slots: Slots) -> np.ndarray:
    words = TOKEN.findall(text)
    return np.fromiter(map(slots.__getitem__, words), np.int64, len(words))


def random_vectors(seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few non-zero components of each slot's random vector."""
    rng = np.random.default_rng(seed)
    places = rng.permuted(np.tile(np.arange(WIDTH), (SLOTS, 1)), axis=1)[:, :ACTIVE]
    return places, np.tile([1.0, -1.0], ACTIVE // 2) * np.ones((SLOTS, 1))


def context_vectors(documents: DataFrame) -> np.ndarray:
    """The vector of each slot, from all texts: sums of the random vectors of its words' neighbours, without the
    part that all slots share, at unit length."""
    places, signs = random_vectors()

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, slots = np.zeros(SLOTS * WIDTH), Slots()
        for batch in batches:
            for texts in slices(batch["text"]):
                for text in texts:
                    at = slots_of(text, slots)
                    for step in range(1, min(REACH, len(at) - 1) + 1):
                        for a, b in ((at[:-step], at[step:]), (at[step:], at[:-step])):
                            for k in range(ACTIVE):
                                np.add.at(total, a * WIDTH + places[b, k], signs[b, k])
        table = total.reshape(SLOTS, WIDTH)
        some = np.flatnonzero(table.any(1))
        yield pd.DataFrame(table[some], columns=[f"v{i}" for i in range(WIDTH)]).assign(slot=some)

    names = [f"v{i}" for i in range(WIDTH)]
    sums = documents.select("text").mapInPandas(add_up, ", ".join(f"{n} double" for n in names) + ", slot long")
    rows = sums.groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    vectors = np.zeros((SLOTS, WIDTH))
    vectors[rows["slot"].to_numpy(int)] = rows[names].to_numpy()
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    vectors -= vectors.mean(0)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: list[str], vectors: np.ndarray, slots: Slots) -> np.ndarray:
    """Mean and standard deviation of each text's word vectors; zeros for a text without words."""
    out = np.zeros((len(texts), 2 * WIDTH), np.float32)
    for row, text in zip(out, texts):
        at = slots_of(text, slots)
        if len(at):
            counts = np.bincount(at, minlength=SLOTS) if len(at) > SLOTS else None
            used, weight = (np.arange(SLOTS), counts) if counts is not None else np.unique(at, return_counts=True)
            share, some = weight / len(at), vectors[used]
            mean = share @ some
            row[:WIDTH], row[WIDTH:] = mean, np.sqrt(np.maximum(share @ some ** 2 - mean ** 2, 0))
    return out


def logits(x: np.ndarray, net: Network) -> np.ndarray:
    hidden = np.maximum((x - net.mean) / net.scale @ net.first[:-1] + net.first[-1], 0)
    return hidden @ net.second[:-1] + net.second[-1]


def train(x: np.ndarray, y: np.ndarray, share: float, hidden: int = 24, epochs: int = 60, seed: int = 5) -> Network:
    """The network for features ``x`` and labels ``y`` (0 or 1), whose classes are weighted to the true ``share`` of
    ones. One fifth of the rows only set the temperature. Without both classes, all scores are ``share``."""
    rng = np.random.default_rng(seed)
    mean, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(2 * WIDTH), np.ones(2 * WIDTH))
    odds = float(np.log(max(share, 1e-3) / max(1 - share, 1e-3)))
    if len(np.unique(y)) < 2:
        return Network(mean, scale, np.zeros((len(mean) + 1, 1)), np.array([0.0, odds]), 1.0)
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    order = rng.permutation(len(y))
    held, used = order[:len(y) // 5], order[len(y) // 5:]
    first = np.r_[rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros((1, hidden))]
    second = np.r_[rng.normal(0, np.sqrt(1 / hidden), hidden), 0.0]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (first, second)]
    z, step = (x - mean) / scale, 0
    for epoch in range(epochs):
        for some in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
            step += 1
            pre = z[some] @ first[:-1] + first[-1]
            active = np.maximum(pre, 0)
            error = weight[some] * (1 / (1 + np.exp(-(active @ second[:-1] + second[-1]))) - y[some]) / len(some)
            back = error[:, None] * second[:-1] * (pre > 0)
            slopes = [np.r_[z[some].T @ back, back.sum(0, keepdims=True)] + 1e-4 * first, np.r_[active.T @ error, error.sum()]]
            for weights, slope, (m, v) in zip((first, second), slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope ** 2 - v)
                weights -= 0.01 * 0.95 ** epoch * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    net = Network(mean, scale, first, second, 1.0)
    raw, temperatures = logits(x[held], net), np.geomspace(0.3, 10, 60)
    losses = [(weight[held] * np.logaddexp(0, np.where(y[held] == 1, -raw, raw) / t)).sum() for t in temperatures]
    return net._replace(temperature=float(temperatures[int(np.argmin(losses))]) if len(held) else 1.0)


def score_texts(documents: DataFrame, vectors: np.ndarray, net: Network, column: str = "quality") -> DataFrame:
    """The documents with a column ``column``: the probability (0 to 1) that a text is good, from the whole text.
    Null and empty texts, which have no words, score as the network's zero vector does."""
    shared = documents.sparkSession.sparkContext.broadcast((vectors, net))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        (vectors, net), slots = shared.value, Slots()
        for batch in batches:
            raw = np.concatenate([np.empty(0)] + [logits(pooled(texts, vectors, slots), net) for texts in slices(batch)])
            yield pd.Series(1 / (1 + np.exp(-raw / net.temperature)))

    return documents.withColumn(column, F.pandas_udf(score, "double")(F.col("text")))


def sample_features(sample: DataFrame, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pooled vectors and labels of a sample of documents; their texts stay in the tasks."""
    shared = sample.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = Slots()
        for batch in batches:
            rows = [row for texts in slices(batch["text"]) for row in pooled(texts, shared.value, slots)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "x": rows})

    rows = sample.mapInPandas(pool, "doc_id long, label int, x array<float>").toPandas().sort_values("doc_id")
    x = np.stack(rows["x"]) if len(rows) else np.empty((0, 2 * WIDTH))
    return x.astype(np.float64), rows["label"].to_numpy(int)


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3, per_class: int = 4000) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out`` (never learnt from: fold 0 of 5), ``score`` and
    ``predicted`` (1 from ``threshold`` on). The network learns from about ``per_class`` documents of each label."""
    documents, fold = read_table(spark, data_dir, "documents").select("doc_id", "text"), hashed_fold(F.col("doc_id"), 5)
    vectors = context_vectors(documents)
    sample, share = labelled_sample(documents, read_table(spark, data_dir, "labels"), "quality", fold != 0, per_class)
    scored = score_texts(documents, vectors, train(*sample_features(sample, vectors), share), "score")
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
