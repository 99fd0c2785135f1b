"""Main text of pages, the prefix trie and ranked lexical search, against brute force and on odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import lexical_search, main_text, prefix_trie

# Made-up pages: the article's texts are lines of TALE, everything else is furniture.
TALE = ["The ferry left the harbour at dawn with forty people and two goats on board.", "Nobody noticed the fog until noon.",
        "By then the captain had turned off the radio, because it only played one song, and the goats had eaten the map.",
        "They reached an island that no one could name & stayed for supper."]
SEMANTIC = ("<html><head><title>x</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a><li><a href='/n'>News</a></ul></nav>"
            "<article><h1>A short trip</h1><p>%s<p>%s</p><!-- <p>hidden</p> --><script>var a='<p>no</p>'</script><p>%s</p></article>"
            "<footer>&copy; 2024 Example Ltd.</footer></body></html>")
NAMED = ("<body><div class='cookie-banner'><p>We use cookies to improve your experience on our site.</p></div>"
         "<div id=mainMenu><a href='/'>Home</a> <a href='/n'>News</a></div><div class='post-content'><h1>A short trip</h1><p>%s</p><p>%s</p>"
         "<div class='ad-slot'>Buy now and save 50%%!</div><p>%s</p></div><div class='comments'><h3>2 comments</h3><div class='comment'>"
         "<p>Great article, thanks for sharing!</p></div></div><div class='site-footer'>All rights reserved.</div>")


@pytest.fixture(scope="module")
def net(spark) -> main_text.Network:
    rng = random.Random(1)
    pages = []
    for _ in range(60):
        lines = [" ".join(rng.choices(" ".join(TALE).split(), k=rng.randrange(4, 40))) + "." for _ in range(3)]
        pages.append((SEMANTIC % tuple(lines),))
    return main_text.learn_layouts(spark.createDataFrame(pages, "html string"))


def test_articles_come_out_without_furniture(spark, net):
    want = "\n\n".join(["A short trip", *TALE[:3]])
    rows = [(1, SEMANTIC % tuple(TALE[:3])), (2, NAMED % tuple(TALE[:3])), (3, None), (4, ""), (5, "<nav><a href=1>Home</a></nav>"),
            (6, "<article>" + f"<p>{TALE[3].replace('&', '&amp;')}</p>\n" * 3000), (7, "<p class='never closed"), (1, SEMANTIC % tuple(TALE[:3]))]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("an old column"))
    found = [(r.page_id, r.text) for r in main_text.extract_main_text(pages, net).collect()]
    texts = dict(found)
    assert len(found) == 8 and texts[1] == texts[2] == want and texts[3] == texts[4] == texts[5] == texts[7] == ""
    assert texts[6].split("\n\n").count(TALE[3]) >= 2990
    assert main_text.extract_main_text(pages.limit(0), net).count() == 0


def test_held_out_layouts_are_read_right(net):
    rng, words = random.Random(77), main_text.Slots(main_text.WORDS)
    right = {True: [], False: []}
    for _ in range(150):
        page = main_text.new_layout(TALE, rng)
        for block, odds in zip(page, main_text.judge(main_text.features(page, words), [len(page)], net)):
            right[block.main].append((odds > 0) == block.main)
    assert np.mean(right[True]) > 0.95 and np.mean(right[False]) > 0.95


def test_blocks_follow_the_markup():
    page = "a &lt;b&gt; <b>bold</b><br>next<div>in <a href='>'>link</a></div><li>one<li>two &amp three<p>x<table><tr><td>1<td>2</table> 1 < 2"
    assert [b.text for b in main_text.blocks(page)] == ["a <b> bold next", "in link", "one", "two & three", "x", "1", "2", "1 < 2"]
    assert main_text.blocks("<div>" * 50_000 + "deep" + "</div>" * 50_000)[0].text == "deep"


def trie_by_brute_force(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children.get(node, [])),
                   leaves[node], saved[node], min((c for c in ids if conversations[c] == node), default=-1))
                  for node, ids in members.items())


@pytest.mark.parametrize("shard_paths", [3, 1000])
def test_trie_equals_brute_force(spark, shard_paths):
    # Made-up turns from a tiny alphabet, so that many openings are shared; conversation 7 repeats a third of the rows.
    rng = random.Random(9)
    talks = {c: tuple((rng.choice("ua"), rng.choice(["", "hi", "Ärger", "x" * 30])) for _ in range(rng.randrange(1, 6))) for c in range(150)}
    talks |= {c: talks[7] for c in range(150, 220)} | {300: tuple(("u", "hi") for _ in range(90)), 301: tuple(("u", "hi") for _ in range(95)), 400: ()}
    rows = [(c, i if i else None, role, text or None, "extra") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "u", "lost", "extra")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks] + [(400,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(prefix_trie.conversation_paths(turns, ids), shard_paths).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == trie_by_brute_force(talks)
    assert prefix_trie.prefix_trie(prefix_trie.conversation_paths(turns.limit(0))).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranks_by_brute_force(documents: list, items: dict, k: int) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counted = [(i, Counter(w.translate(lower) for w in TERM.findall(t or ""))) for i, t in documents]
    n, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    frequency, found = Counter(w for _, c in counted for w in c), []
    for item, text in items.items():
        scores = []
        for doc, counts in counted:
            score = 0
            for word in {w.translate(lower) for w in TERM.findall(text or "")} & counts.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[word] + 1)))
                score += weight * (1_000_000_000 * counts[word] // (1000 * counts[word] + 8 * (10 + 90 * sum(counts.values()) * n // total)))
            scores += [(-score, doc)] if score > 0 and doc is not None else []
        found += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(found)


def test_ranks_equal_brute_force(spark):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdeÄß7", k=rng.randrange(1, 5))) for _ in range(150)]
    text = lambda n: " ".join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(150)], k=n))
    documents = [(i, text(rng.randrange(1, 60))) for i in range(700)] + [(i, "same, OLD\twords") for i in range(700, 760)]
    documents += [(800, None), (801, ""), (802, text(30_000)), (803, "..."), (None, text(20)), (699, documents[699][1])]
    items = {i: text(rng.randrange(1, 25)) for i in range(40)} | {50: "old words", 51: None, 52: "zzz", 53: ""}
    rows = spark.createDataFrame(documents, "doc_id long, text string").withColumn("n", F.lit("an old column"))
    wanted = spark.createDataFrame([*items.items(), (50, "old words")], "item_id long, text string")
    for block_chars in (2_000_000, 1500):
        found = lexical_search.rank_documents(rows, wanted, 7, block_chars).collect()
        assert sorted(tuple(r) for r in found) == ranks_by_brute_force(documents, items, 7)
    assert lexical_search.rank_documents(rows.limit(0), wanted).count() == lexical_search.rank_documents(rows, wanted.limit(0)).count() == 0
