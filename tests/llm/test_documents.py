"""Near duplicates, packing, decontamination, personal data and licences against brute force and round trips."""

from __future__ import annotations

import bisect
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from pyspark.sql import functions as F
from tessera.llm import decontamination, licences, packing, simhash
from tessera.llm.components import connected_components

DOCS = "doc_id long, text string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 199)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 160)}, 199: 199, 200: 199}


def test_fingerprint_is_the_bitwise_majority():
    text = "One two  THREE four\tÄ one two three"
    words = ["one", "two", "three", "four", "Ä", "one", "two", "three"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(6)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint_text(text, 3) % 2 ** 64 == expected
    assert simhash.fingerprint_text(" \n", 3) == 0
    assert simhash.fingerprint_text("a B", 3) % 2 ** 64 == xxhash.xxh64_intdigest(b"a b", 42)


def test_fingerprint_of_a_long_text_takes_little_memory():
    words = 300_000
    text = "some words here " * (words // 3)
    tracemalloc.start()
    try:
        simhash.fingerprint_text(text, 3)
        assert tracemalloc.get_traced_memory()[1] < 120 * words
    finally:
        tracemalloc.stop()


def test_near_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2 ** 63, 300, dtype=np.uint64)
    near = base[:150] ^ (np.uint64(1) << rng.integers(0, 63, 150, dtype=np.uint64))
    values = np.unique(np.r_[base, near, near[:50] ^ np.uint64(7), np.uint64(0)])
    links = simhash.near_links(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long"), tile=40)
    found = {r.node: r.component for r in connected_components(links).collect()}
    groups = {int(v): {int(v)} for v in values.view(np.int64)}
    for i, v in enumerate(values):
        for w in values[i + 1:][np.bitwise_count(values[i + 1:] ^ v) <= 3]:
            a, b = groups[int(v.view(np.int64))], groups[int(w.view(np.int64))]
            if a is not b:
                a |= b
                groups.update({x: a for x in b})
    assert found == {v: min(g) for v, g in groups.items() if len(g) > 1}


def test_few_fingerprints_are_compared_and_no_pair_is_lost():
    rng = np.random.default_rng(7)
    bits = np.argsort(rng.random((20_000, 64)), axis=1) < 32
    values = np.unique(np.packbits(bits, axis=1).view(np.uint64))
    assert sum(len(a) * len(b) for a, b in simhash.meeting_blocks(values, values, 3)) < 0.1 * len(values) ** 2

    some = values[:700]
    for radius in (0, 1, 3, 5):
        flips = [rng.choice(64, radius, replace=False) for _ in some]
        near = some ^ np.array([sum(1 << int(b) for b in f) for f in flips], np.uint64)
        met = {(x, y) for a, b in simhash.meeting_blocks(some, near, radius) for x in a.tolist() for y in b.tolist() if x == y}
        assert len(met) == len(some)


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long), (3, long + " end"), (9, None), (8, ""), (7, "alone in the world"), (7, "alone in the world")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("component_id", F.lit("an old column"))
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(50)) for name in "abcde")
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (1, c), (1, d), (2, d), (0, d), (3, e), (None, e)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(None, a), (None, b), (1, c), (0, d), (3, e)]
    assert simhash.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_packing_plan_is_best_fit_decreasing():
    rng = random.Random(2)
    for size in (10, 64):
        lengths = [rng.randint(1, size) for _ in range(800)]
        rooms: list[int] = []
        for length in sorted(lengths, reverse=True):
            i = bisect.bisect_left(rooms, length)
            bisect.insort(rooms, (rooms.pop(i) if i < len(rooms) else size) - length)
        plan, filled = packing.plan({n: lengths.count(n) for n in set(lengths)}, size), {}
        for length in set(lengths):
            runs = plan[plan.length == length]
            for number in range(lengths.count(length)):
                run = runs[runs["first"] <= number].iloc[-1]
                sequence = run.sequence + (number - run["first"]) // run.each
                filled.setdefault(sequence, []).append(length)
        assert sorted(size - sum(x) for x in filled.values()) == rooms


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_packed_sequences_hold_every_token_once(spark):
    texts = ["Hello there, world.", None, "", "long words " * 3000, "it's <|endoftext|>, ok... yes!,", "aİb c\x00d"] * 2
    rows = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], DOCS)
    packed = packing.pack(rows, TOKENIZER, 256).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = []
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected += [(i // 2, s // 256, s, len(ids[s:s + 256]), zlib.crc32(ids[s:s + 256].tobytes())) for s in range(0, len(ids), 256)]
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(packed[columns].itertuples(index=False, name=None)) == sorted(expected)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 256
    assert packing.pack(rows.limit(0), TOKENIZER).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_remembered_words_have_the_tokenizers_ids(monkeypatch):
    encoder, encoded = packing.Encoder(TOKENIZER, limit=100), []
    monkeypatch.setattr(packing.Encoder, "ids_of", lambda self, text, real=packing.Encoder.ids_of: encoded.append(text) or real(self, text))
    rng = random.Random(4)
    # Made-up words: letters whose lower case or normal form ends in a mark, other scripts, digits and punctuation.
    parts = ["a", "Be", "\u0130", "\u0958", "e\u0301", "\u00df", "\u4e2d", "\u0661", "'s", "_", ". ", ", ", " ", " ", "\n", "\0", "<|"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(2000)] + ["A\u0130. b\u0958, c"]
    for start in range(0, len(texts), 300):
        some = texts[start:start + 300]
        for text, ids in zip(some, encoder.encode(some), strict=True):
            assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [0]
    encoded.clear()
    list(packing.Encoder(TOKENIZER).encode(["several plain words, several times. Several"]))
    assert encoded[0] == "several plain words times"  # each once, without marks between them


def test_exact_and_edited_passages_are_found_and_others_are_not(spark):
    rng = random.Random(4)
    item = " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8))) for _ in range(40))
    other = " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8))) for _ in range(4000))
    edited = item[:60] + "x" + item[61:150] + item[151:]
    rows = [(1, f"{other} {item.upper()}\n{other}"), (2, f"before {edited} after"), (3, other), (4, None), (5, ""), (6, item[:40])]
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "short"), (10, item)], "item_id long, text string")
    found = decontamination.mark_passages(spark.createDataFrame(rows, DOCS), benchmark).collect()
    leaks = {r.doc_id: r.leaks for r in found}
    assert [len(leaks[i]) for i in range(1, 7)] == [1, 1, 0, 0, 0, 0]
    assert rows[0][1][leaks[1][0].start:leaks[1][0].end].lower() == item and leaks[1][0].edits == 0
    assert leaks[2][0].edits > 0
    none = decontamination.mark_passages(spark.createDataFrame(rows, DOCS), benchmark.limit(0)).collect()
    assert all(r.leaks == [] for r in none)


def test_edited_passages_are_found_on_every_diagonal():
    rng = random.Random(8)
    for size in (60, 96):
        item = "".join(rng.choice("abcdefghijklmnop") for _ in range(size))
        passages = decontamination.index([(1, item)], 96, 0.08, 8)
        budget = int(passages.budgets[0])
        places = [size * (i + 1) // (budget + 1) for i in range(budget)]
        longer = "".join("z" * (i in places) + c for i, c in enumerate(item))
        shorter = "".join(c for i, c in enumerate(item) if i not in places)
        for offset in range(3 * (budget + 1)):
            for edited in (longer, shorter):
                found = decontamination.find_passages("." * offset + edited + "." * 50, passages)
                assert [(f[0], f[3]) for f in found] == [(1, budget)]


def test_licence_rules_take_the_most_specific_match(spark):
    text = ("Some code.\nReleased under the MIT License.\n\nLicensed under the Apache License, Version 2.0 (the \"License\");\n"
            "you may not use this file except in compliance with the License.\nA license to thrill.")
    rows = spark.createDataFrame([(1, text), (2, None), (3, "no terms")], DOCS)
    found = {r.doc_id: r.l for r in rows.select("doc_id", licences.licences(F.col("text")).alias("l")).collect()}
    assert [x.licence for x in found[1]] == ["MIT", "Apache-2.0"] and found[2] == found[3] == []


NOTICES = {
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.""",
    "GPL-3.0-only": "This work is licensed under the\nGNU General Public License, version 3.",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.""",
    "CC-BY-4.0": "This work is licensed under a Creative Commons\nAttribution 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
}
NOTICES |= {
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "LGPL-3.0-or-later": "Distributed under the GNU LGPL v3 or later.",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "GPL-2.0-only": "The driver is distributed under the terms of the\nGNU General Public License v. 2.0 only.",
    "LGPL-2.1-only": "SPDX-License-Identifier: LGPL-2.1-only",
    "LGPL-3.0-only": "It is available under the LGPLv3.",
    "AGPL-3.0-only": "This server is published under the GNU Affero General Public License, version 3.",
    "EPL-2.0": "This content is made for you. It is provided under the terms and conditions of the Eclipse Public License 2.0.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0. (See accompanying file.)",
    "Zlib": "The library is released under the zlib license, see README.",
    "CC0-1.0": "The data are available under CC0 1.0 Universal.",
    "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-NC-SA-4.0": "All texts are licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
}
NOTICES["BSD-3-Clause"] = NOTICES["BSD-2-Clause"] + """

3. Neither the name of Example Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


@pytest.mark.parametrize("licence", sorted({licence for licence, _ in licences.RULES}))
def test_standard_notices_are_recognised(licence):
    notice = NOTICES[licence]
    commented = "\n".join(f" * {line}" for line in notice.splitlines())
    for text in (notice, f"Some code.\n\n{notice}\n\nMore code.", f"/*\n{commented}\n */", f"# {notice}".replace("\n", "\n# ")):
        found = licences.match_rules(licences.licence_sentences(text))
        assert [x[0] for x in found] == [licence], text


@pytest.mark.parametrize("text, want", {
    "This software is released under the MIT License.": ["MIT"],
    "// SPDX-License-Identifier: MIT\nimport x": ["MIT"],
    "/* SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR BSD-3-Clause */": ["GPL-2.0-or-later", "BSD-3-Clause"],
    "It is dual-licensed under either the MIT license or the Apache License, Version 2.0 (at your option).": ["MIT", "Apache-2.0"],
    "The tool is available under the GPLv3+. Enjoy.": ["GPL-3.0-or-later"],
    "Licensed under the New BSD License (see LICENSE).": ["BSD-3-Clause"],
    "SPDX-License-Identifier: MIT\n\n" + NOTICES["MIT"]: ["MIT"],
    "This software is not released under the MIT License.": [],
    "This software is released under the MIT License Agreement of Example Inc.": [],
    "It is released under the Apache License.": [],
    "The ship was built under the MIT License.": [],
    "SPDX-License-Identifier: LicenseRef-Own": [],
    "The results are available under 2 conditions. MIT is a university.": [],
}.items())
def test_licences_are_named_in_many_ways(text, want):
    assert [x[0] for x in licences.match_rules(licences.licence_sentences(text))] == want


def test_licence_search_stands_long_runs():
    for text in ("is released under " * 20_000, "(" * 200_000 + " is released under (", "licensed under\n* " * 20_000, "SPDX-License-Identifier: " * 20_000):
        assert licences.match_rules(licences.licence_sentences(text)) == []
