"""Chat examples read back, URL verdicts, and exact search against brute force."""

from __future__ import annotations

import hashlib

import numpy as np

from tessera.llm import chat, topk, urls


def test_examples_read_back_to_the_turns(spark):
    # Made-up turns; some hold the template's control strings.
    rows = [(1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant ok"), (1, 1, "assistant", "<||x| <"), (1, 2, "assistant", "|im_end|>"),
            (1, 3, "user", None), (2, None, None, "a"), (2, 0, "new\nline", ""), (2, 0, "new\nline", ""), (3, 0, "assistant", "Ä")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.prefix_examples(turns)
    assert {(r.conv_id, r.example) for r in examples.collect()} == {(1, 0), (1, 1), (1, 2), (2, 0), (3, 0)}
    found = {r.conv_id: r for r in chat.read_back(examples).collect()}
    for conv in (1, 2, 3):
        mine = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(text for role, text in mine if role == "assistant")
        assert found[conv].n_turns == len(mine) and found[conv].loss_chars == len(loss)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.read_back(chat.prefix_examples(turns.limit(0))).count() == 0


def test_rules_come_before_words(spark):
    addresses = ["http://www.example.com/en/1", "http://A.example.com/en/", "http://free-casinobonus.org/x", "http://x.net/es/9?q",
                 "no scheme", None, "http://city-library.org", "http://casino.com/", "http://com", "http://casinopoker.com"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(addresses)], "page_id long, url string, host string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge(pages, urls.RULES).collect()}
    assert found == {0: ("www.example.com/en/", "allow"), 1: ("example.com/en/", "block"), 2: (None, "block"),
                     3: ("net/es/", "block"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: ("com/", "allow"),
                     8: (None, "allow"), 9: (None, "block")}
    assert urls.judge(pages.limit(0), urls.RULES).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.normal(size=(400, 6)) * 20 * rng.lognormal(0, 1, (400, 1))).astype(int)
    vectors[50:90] = vectors[50]
    vectors[0] = 0
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = topk.top_matches(table.where("vec_id % 20 = 0"), table, 7, query_block=8, candidate_block=90).toPandas()
    for query, rows in found.sort_values("rank").groupby("query_id"):
        scores, others = vectors @ vectors[query], np.arange(400) != query
        order = np.lexsort((np.arange(400)[others], -scores[others]))[:7]
        assert rows.vec_id.tolist() == np.arange(400)[others][order].tolist()
        assert rows.score.tolist() == scores[others][order].tolist()
    assert topk.top_matches(table.limit(0), table).count() == 0 and topk.top_matches(table.limit(3), table.limit(3)).count() == 6


def test_repeated_rows_leave_room_for_all_neighbours(spark):
    rows = [(i, [i, 1]) for i in range(1, 41)]
    table = spark.createDataFrame(rows + [rows[19]] * 5 + [rows[39]] * 5, "vec_id long, vector array<long>")
    found = topk.top_matches(table.where("vec_id = 20"), table, 20).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [i for i in range(40, 19, -1) if i != 20]


def test_stray_sizes_do_not_displace_the_usual_vectors(spark, scratch):
    # The vectors of other sizes, and the one with a null, are deliberately malformed for the test.
    rows = [(i, [float(i), 1.0]) for i in range(1, 41)] + [(50, [1.0] * 3), (60, [1.0, None, 1.0, 1.0]), (80, [1.0, None])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = topk.nearest_vectors(spark, scratch).toPandas()
    assert found.groupby("query_id").size().to_dict() == {20: 20, 40: 20} and found.vec_id.max() == 40


def test_every_vector_size_is_searched_by_itself(spark, scratch):
    rows = [(i, [float(i)] * (2 if i % 3 else 3)) for i in range(1, 61)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = topk.nearest_vectors(spark, scratch).toPandas().groupby("query_id").vec_id.apply(list).to_dict()
    assert set(found) == {20, 40, 60} and set(found[60]) == {i for i in range(3, 60, 3)} and all(i % 3 for i in found[20] + found[40])
