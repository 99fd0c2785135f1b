"""Nothing is cut off: very long words and sentences and very short items count, and the whole pipeline keeps odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import decontamination, licences, urls

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_short_items_are_found_as_whole_words(spark):
    documents = [(1, "We asked: what  is IT? Twice: what is it"), (2, "somewhat is it"), (3, "what is its name"), (4, None), (5, "what is it")]
    rows = spark.createDataFrame(documents, "doc_id long, text string")
    for others in ([], [(8, "a much longer item that has many more letters than the short one has")]):
        items = spark.createDataFrame([(7, "What is it"), *others], "item_id long, text string")
        found = {r.doc_id: [(x.item_id, x.start, x.end) for x in r.leaks] for r in decontamination.mark_passages(rows, items).collect()}
        assert found == {1: [(7, 10, 21), (7, 30, 40)], 2: [], 3: [], 4: [], 5: [(7, 0, 10)]}


def test_a_licence_sentence_may_be_padded_to_any_length():
    notice = "Released under" + " " * 5000 + "the MIT\n" + "# " * 2000 + "License."
    assert [x[0] for x in licences.match_rules(licences.licence_sentences(notice))] == ["MIT"]


def test_long_words_of_host_names_are_known(spark):
    word = "donaudampfschifffahrtsgesellschaft"
    pages = [f"http://{word}.org/", f"http://{word}.net/", f"http://casino{word}.org/"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    assert {r.page_id: r.words for r in urls.judge(rows, urls.RULES).collect()}[2] == ["casino", word]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_all_stages_keep_odd_rows(spark, small_dir, scratch):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").limit(60)
    odd = documents.limit(3).withColumn("doc_id", F.lit(None).cast("long")).unionByName(documents.limit(5)).unionByName(
        documents.limit(1).withColumn("text", F.lit(None).cast("string")))
    names = ("kept_hash", "_row_hash", "_leaks", "_toxicity", "toxicity", "leaks", "fingerprint", "document", "row")
    documents = documents.unionByName(odd).withColumns({name: F.lit(name) for name in names})
    for table in (documents, documents.limit(0)):
        rows = table
        for name, stage in corpus_pipeline.STAGES:
            before, columns = rows.count(), rows.columns
            rows = stage(spark, rows, small_dir).checkpoint()
            if name != "packing":
                assert rows.columns == columns and rows.count() <= before
                assert {tuple(r) for r in rows.select(*names).distinct().collect()} <= {names}
        assert (rows.count() > 20) == (before > 0)
