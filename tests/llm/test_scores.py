"""Toxicity and quality scores: accuracy on held-out rows, tolerance of disguised insults, and odd tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.llm import quality, toxicity

DOCS = "doc_id long, text string"
SYLLABLES = "an ber co del en fi gar hol is jun kel lor mi net os pal ques ri sen tu ur vel win yo zan".split()
# Insults made up for these tests.
RUDE = ["grumblefink", "snotwaddle", "muckbrain"]


@pytest.fixture(scope="module")
def model() -> toxicity.Model:
    rng = np.random.default_rng(3)
    rows = []
    for doc in range(600):
        toxic = doc % 3 == 0
        for place in range(4):
            words = ["".join(rng.choice(SYLLABLES, rng.integers(1, 4))) for _ in range(12)]
            if toxic and place == doc % 4:
                words[5] = rng.choice(RUDE)
            rows.append((doc, int(toxic), " ".join(words)))
    return toxicity.train(pd.DataFrame(rows, columns=["doc_id", "label", "sentence"]), share=0.3)


def test_plain_gapped_and_padded_insults_score_high(spark, model):
    texts = ["you muckbrain", "you muck-brain!", "such a grumXblefink", "oh s n o t w a d d l e",
             "people walk home from work", "", None, "the river " * 20_000, "the river " * 20_000 + "snotwaddle"]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("toxicity", F.lit("an old column"))
    found = {r.doc_id: r.toxicity.score for r in toxicity.score_texts(rows, model).collect()}
    assert all(found[i] > 0.5 for i in (0, 1, 2, 3, 8)), found
    assert all(found[i] < 0.3 for i in (4, 5, 6, 7)), found


def test_toxicity_without_labels_or_rows_is_constant(spark):
    empty = pd.DataFrame({"doc_id": [], "label": [], "sentence": []})
    constant = toxicity.train(empty, share=0.25)
    rows = spark.createDataFrame([(1, "any"), (2, None)], DOCS)
    assert {round(r.toxicity.score, 6) for r in toxicity.score_texts(rows, constant).collect()} == {0.25}
    assert toxicity.score_texts(rows.limit(0), constant).count() == 0


def test_held_out_accuracy(spark, small_dir, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    for scores, label in ((quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        rows = scores(spark, f"{data_root}/sf0.01").join(labels, "doc_id").where("held_out").select(
            F.col("predicted") == F.col(label), F.col("score").between(0, 1)).collect()
        assert np.mean([r[0] for r in rows]) > 0.85 and all(r[1] for r in rows)


def test_quality_of_odd_texts_is_a_probability(spark):
    rows = spark.createDataFrame([(1, "a b c d"), (2, ""), (3, None), (4, "x " * 50_000), (4, "x " * 50_000)], DOCS)
    vectors = quality.context_vectors(rows)
    net = quality.train(np.random.default_rng(1).normal(size=(50, 64)), np.arange(50) % 2, 0.5)
    scores = [r.quality for r in quality.score_texts(rows, vectors, net).orderBy("doc_id").collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert scores[1] == scores[2] and scores[3] == scores[4]
    assert quality.score_texts(rows.limit(0), quality.context_vectors(rows.limit(0)), net).count() == 0


def test_a_second_bad_word_counts_beside_the_worst():
    assert toxicity.worst_two([0.2, 0.9, 0.9, -1.0]) == [0.9, 0.2]
    assert toxicity.worst_two([0.5]) == [0.5, 0.5]
    assert toxicity.worst_two([]) == [-3.0, -3.0]


def test_documents_reported_as_toxic_are_the_ones_dropped(spark, scratch, monkeypatch):
    documents = spark.createDataFrame([(i, str(i / 10)) for i in range(10)], "doc_id long, text string")
    documents.write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(toxicity, "fit", lambda *_: None)
    monkeypatch.setattr(toxicity, "score_texts", lambda rows, model, column="toxicity": rows.withColumn(
        column, F.struct(F.col("text").cast("double").alias("score"), F.lit("word").alias("evidence"))))
    clean = {r.doc_id for r in toxicity.toxicity_scores(spark, scratch).where("predicted = 0").collect()}
    assert {r.doc_id for r in toxicity.drop_toxic(spark, documents, scratch).collect()} == clean
