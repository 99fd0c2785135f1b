"""Toxicity scores from a support vector machine over a gapped subsequence string kernel.

Two words are similar when they share subsequences of four characters; a subsequence may skip up to two
characters, each at a discount, so an insult with inserted characters (``id-iot``, ``moXron``) or spelled with
spaces (``l o s e r``) still resembles the plain one. The kernel is approximated with Nystroem landmarks: the
machine is linear in the similarities to a few hundred landmark words. Because those similarities are scalar
products, the trained machine folds into one weight per subsequence and scores words without the landmarks.

Only sentences of labelled documents are learnt from, and a sentence of a toxic document need not be toxic
itself. The most telling words of the toxic sentences start as positive examples; each training pass then adds
toxic-only words that the machine finds similar, and clean words that it mistakes. A document scores as its
two worst words, mapped to a probability on documents that the machine has not seen.
"""

import heapq
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import WordCache, hashed_fold, labelled_sample, slices
from tessera.tables import read_table

LENGTH = 4
SPAN = 6
DECAY = 0.6
BITS = 20
PIECE = 24
SPACED = re.compile(r"(?<!\S)\w(?:\s+\w){2,}(?!\S)")
NOT_WORD = re.compile(r"[\W_]+")
GAPS = [(a, b, c) for a, b, c in combinations(range(1, SPAN), LENGTH - 1)]
# Score from which a document counts as toxic, both in reports and when documents are dropped.
TOXIC_FROM = 0.3


class Model(NamedTuple):
    """Weight per subsequence, offset of the machine, and slopes (worst and second worst word) and offset of the
    document probability."""

    weights: np.ndarray
    bias: float
    slopes: np.ndarray
    shift: float


def pieces(word: str) -> list[str]:
    """The word without case and punctuation between end marks; overlapping pieces if it is very long."""
    word = f"\x02{NOT_WORD.sub('', word.lower())}\x03"
    if len(word) <= PIECE:
        return [word]
    return [word[i:i + PIECE] for i in range(0, len(word) - PIECE // 2, PIECE // 2)]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, hashed subsequence and normalised weight of every gapped subsequence of the words."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    scrambled = [codes * np.uint32(k) for k in (2654435761, 2246822519, 3266489917, 668265263)]
    owners, hashes, weights = [], [], []
    for gaps in GAPS:
        at = np.flatnonzero(left > gaps[-1])
        h = scrambled[0][at]
        for part, gap in zip(scrambled[1:], gaps):
            h = (h ^ (h >> np.uint32(15))) * np.uint32(2654435761) + part[at + gap]
        owners.append(owner[at])
        hashes.append((h ^ (h >> np.uint32(13))) * np.uint32(2246822519) >> np.uint32(32 - BITS))
        weights.append(np.full(len(at), DECAY ** (gaps[-1] - LENGTH + 1), np.float32))
    owners, hashes, weights = map(np.concatenate, (owners, hashes, weights))
    norm = np.sqrt(np.bincount(owners, weights.astype(np.float64) ** 2, len(words)))
    return owners, hashes, weights / np.maximum(norm, 1e-9)[owners].astype(np.float32)


def margins(words: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    """Signed distance of each word from the machine's boundary; of a very long word, that of its worst piece."""
    out = np.empty(len(words))
    for start in range(0, len(words), 10_000):
        split = [pieces(w) for w in words[start:start + 10_000]]
        flat = [p for ps in split for p in ps]
        owners, hashes, values = subsequences(flat)
        each = np.bincount(owners, weights[hashes] * values, len(flat)) + bias
        begins = np.cumsum([0, *map(len, split)])[:-1]
        out[start:start + len(split)] = np.maximum.reduceat(each, begins)
    return out


def worst_two(margins: Iterable[float]) -> list[float]:
    """The two highest different margins of a document's words: a clean text may hold one word that resembles an
    insult by chance, but hardly two. A single word counts twice; without words both are -3."""
    worst = heapq.nlargest(2, set(margins)) or [-3.0]
    return [worst[0], worst[-1]]


def words_of(text: str) -> set[str]:
    """Distinct words of a text, with runs of single characters joined to one word."""
    words = set(text.split())
    if sum(len(w) == 1 for w in words) > 2:
        words.update(NOT_WORD.sub("", run) for run in SPACED.findall(text))
    return words


def fit_machine(positive: list[str], negative: list[str], landmarks: list[str]) -> tuple[np.ndarray, float]:
    """Weights per subsequence and offset of a squared-hinge machine on the Nystroem features."""
    landmarks = [pieces(w)[0] for w in landmarks]
    owners, hashes, values = subsequences(landmarks)
    used, columns = np.unique(hashes, return_inverse=True)
    basis = np.zeros((len(landmarks), len(used)), np.float32)
    np.add.at(basis, (owners, columns), values)
    place = np.full(1 << BITS, -1, np.int32)
    place[used] = np.arange(len(used))

    def kernel(words: list[str]) -> np.ndarray:
        parts = []
        for start in range(0, len(words), 250):
            some = [pieces(w)[0] for w in words[start:start + 250]]
            owners, hashes, values = subsequences(some)
            keep = place[hashes] >= 0
            dense = np.zeros((len(some), len(used)), np.float32)
            np.add.at(dense, (owners[keep], place[hashes[keep]]), values[keep])
            parts.append(dense @ basis.T)
        return np.concatenate(parts).astype(np.float64)

    eigenvalues, vectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(eigenvalues, 1e-3)) @ vectors.T
    x = np.hstack([kernel(positive + negative) @ root, np.ones((len(positive) + len(negative), 1))])
    y = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
    cost = np.r_[np.full(len(positive), 0.5 / len(positive)), np.full(len(negative), 0.5 / len(negative))] * 2000
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(25):
        inside = y * (x @ w) < 1
        weighted = x[inside] * cost[inside, None]
        new = np.linalg.solve(weighted.T @ x[inside] + ridge, weighted.T @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = (root @ w[:-1]) @ basis
    return weights, float(w[-1])


def without_copies(docs: dict[int, set[str]], tries: int = 6) -> dict[int, set[str]]:
    """One document of each group of near copies: copies would make all their words look telling. Documents are
    taken for copies when the two smallest hashes of their words agree under one of ``tries`` hash functions."""
    seen, kept = set(), {}
    for doc, words in sorted(docs.items()):
        hashes = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), np.uint32, len(words))
        keys = set()
        for k in range(tries):
            mixed = (hashes ^ np.uint32(k * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(2654435761)
            mixed ^= mixed >> np.uint32(15)
            keys.add((k, *np.sort(mixed)[:2].tolist()))
        if not keys & seen:
            kept[doc] = words
        seen |= keys
    return kept


def telling_words(toxic: dict[int, set[str]], clean: dict[int, set[str]]) -> list[str]:
    """Words that occur in far more of the toxic than of the clean documents, most telling first."""
    t, c = Counter(w for ws in toxic.values() for w in ws), Counter(w for ws in clean.values() for w in ws)
    n, m = len(toxic), len(clean)
    found = {}
    for word, k in t.items():
        share, other = k / n, c[word] / m
        if k > 1 and share > 5 * other:
            pooled = (k + c[word]) / (n + m)
            z = (share - other) / math.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m) + 1e-12)
            if z > 4 or z > 3 and not c[word] and k > 0.2 * n:
                found[word] = z
    return sorted(found, key=lambda w: (-found[w], w))


def train(sentences: pd.DataFrame, share: float, landmarks: int = 320, passes: int = 4, seed: int = 7) -> Model:
    """A model from sentences (``doc_id``, ``label`` of the document, ``sentence``); ``share`` is the true share
    of toxic documents. Without toxic or without clean sentences, or without a telling word, every text scores
    ``share``."""
    all_words: tuple = (defaultdict(set), defaultdict(set))
    for doc, label, sentence in sentences[["doc_id", "label", "sentence"]].itertuples(index=False):
        all_words[int(label)][doc].update(NOT_WORD.sub("", w.lower()) for w in words_of(sentence))
    parts = []
    for held in (False, True):
        parts += [{d: ws for i, (d, ws) in enumerate(each.items()) if (i % 3 == 0) == held}
                  for each in map(without_copies, all_words)]
    clean, toxic, held_clean, held_toxic = parts
    constant = Model(np.zeros(1 << BITS, np.float32), 0.0, np.zeros(2), math.log(max(share, 1e-3) / max(1 - share, 1e-3)))
    if not toxic or not clean:
        return constant
    positive = telling_words(toxic, clean)[:2000]
    if not positive:
        return constant
    rng = np.random.default_rng(seed)
    fine = sorted(set().union(*clean.values()))
    suspects = sorted(set().union(*toxic.values()) - set(fine) - set(positive))
    negative = list(rng.choice(fine, min(len(fine), 6000), replace=False))
    hard: list[str] = []
    for step in range(passes):
        marks = positive[:landmarks // 2] + hard[:landmarks // 4]
        marks += list(rng.choice(negative, min(len(negative), landmarks - len(marks)), replace=False))
        weights, bias = fit_machine(positive, negative, list(dict.fromkeys(marks)))
        if step == passes - 1:
            break
        scored = margins(fine, weights, bias)
        hard = [fine[i] for i in np.argsort(-scored)[:1500] if fine[i] not in positive]
        negative = list(dict.fromkeys(negative + hard))
        if suspects:
            alike = margins(suspects, weights, bias)
            positive += [w for w, s in zip(suspects, alike) if s > 0.5]
            suspects = [w for w, s in zip(suspects, alike) if s <= 0.5]
    worst = [worst_two(margins(sorted(ws), weights, bias).tolist())
             for ws in (*held_clean.values(), *held_toxic.values())]
    slopes, shift = fit_probability(np.array(worst).reshape(-1, 2), len(held_clean), len(held_toxic), share)
    return Model(weights, bias, slopes, shift)


def fit_probability(worst: np.ndarray, clean: int, toxic: int, share: float) -> tuple[np.ndarray, float]:
    """Slopes and offset of the logistic curve from a document's two worst margins to its probability, weighted to
    the true share of toxic documents. With few held-out documents the curve stays near a prior one."""
    x = np.r_[np.clip(worst, -3, 3), np.repeat([1.0, -1.0] * 3, 2).reshape(-1, 2)]
    y = np.r_[np.zeros(clean), np.ones(toxic), [0.98, 0.02] * 3]
    weight = np.r_[np.full(clean, (1 - share) / max(clean, 1)), np.full(toxic, share / max(toxic, 1))] * (clean + toxic)
    weight = np.r_[weight, np.ones(6)]
    design, prior, hold = np.c_[x, np.ones(len(x))], np.array([2.0, 1.0, 0.0]), np.array([0.02, 0.02, 0.002])
    beta = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag(hold)
        beta += np.clip(np.linalg.solve(curvature, design.T @ (weight * (y - p)) - hold * (beta - prior)), -2, 2)
    return np.maximum(beta[:2], 0.05), float(beta[2])


def labelled_sentences(documents: DataFrame, labels: DataFrame, usable, per_class: int,
                       most: int = 600_000) -> tuple[pd.DataFrame, float]:
    """Sentences of a bounded sample of labelled documents: about ``per_class`` documents of each class and at
    most ``most`` distinct sentences, and the share of toxic labels."""
    sample, share = labelled_sample(documents, labels, "toxic", usable, per_class)
    sentences = F.explode(F.array_distinct(F.split(F.coalesce("text", F.lit("")), r"(?<=[.!?])\s+|\n")))
    return sample.select("doc_id", "label", sentences.alias("sentence")).limit(most).toPandas(), share


def score_texts(documents: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """The documents with a struct column ``column`` of ``score`` (0 to 1) and ``evidence`` (the worst word).

    Every whole text is read. Null and empty texts have no evidence and score lowest. Equal texts score
    alike; a column that is already called ``column`` is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        cache = WordCache(lambda words: margins(words, model.weights, model.bias).tolist())
        for batch in batches:
            worst, evidence = [], []
            for texts in slices(batch):
                each = [words_of(text) for text in texts]
                cache.learn(set().union(*each))
                for words in each:
                    levels = {cache[w] for w in words}
                    level = max(levels, default=None)
                    worst.append(worst_two(levels))
                    evidence.append(min((w for w in words if cache[w] == level), default=None))
            scores = 1 / (1 + np.exp(-(np.clip(worst, -3, 3).reshape(-1, 2) @ model.slopes + model.shift)))
            yield pd.DataFrame({"score": scores, "evidence": evidence})

    apply = F.pandas_udf(score, "score double, evidence string")
    return documents.withColumn(column, apply(F.col("text")))


def fit(spark: SparkSession, data_dir: str, per_class: int = 1500) -> Model:
    """A model from the labelled documents of the tables, leaving out fold 2 of 4 for measuring it."""
    usable = hashed_fold(F.col("doc_id"), 4) != 2
    sentences, share = labelled_sentences(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "labels"), usable, per_class)
    return train(sentences, share)


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = TOXIC_FROM) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out`` (never learnt from), ``score``, ``predicted``
    (1 from ``threshold`` on) and the worst word as ``evidence``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(documents, fit(spark, data_dir))
    return scored.select("doc_id", (hashed_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= threshold).cast("int").alias("predicted"), "toxicity.evidence")


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str,
               threshold: float = TOXIC_FROM) -> DataFrame:
    """The documents that score below ``threshold``, with the columns they came with."""
    rows = documents.select("text", F.struct(*documents.columns).alias("document"))
    return score_texts(rows, fit(spark, data_dir)).where(F.col("toxicity.score") < threshold).select("document.*")
