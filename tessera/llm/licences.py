"""Licences in texts, recognised sentence by sentence.

A text's sentences are brought to a plain form and looked up among known licence sentences. A known sentence may
span several parts of a text, since colons, abbreviations and line breaks before capitals also end a part. The
identifiers found, in order, are then matched against rules: a licence is present where its rule's identifiers follow each other with
no other licence sentence between them. Rules are tried in their listed order, and a sentence counts for one rule.

Sentences that only name licences ("The code is released under the MIT License, see LICENSE.") are worded in many ways. Of
these the name is brought to a short form and looked up instead of the sentence. SPDX tags are read in the same way.
"""

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import slices
from tessera.tables import read_table

FOUND = "array<struct<licence: string, start: int, end: int>>"
# A part also begins at "nor the names of", which follows a holder's name in the third BSD clause.
BREAKS = re.compile(r"(?<=[.;:!?])\s+|\n\s*\n|\n(?=[A-Z(*])|\s(?=nor\s[\s#*/]*the\s[\s#*/]*names\s)")

# Licence sentences in plain form (lower case, words and numbers only) and their identifiers.
SENTENCES = {
    "released under the mit license": "mit-name",
    "licensed under the mit license": "mit-name",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "licensed under the apache license version 2 0": "apache-name",
    "licensed under the apache license version 2 0 the license": "apache-name",
    "you may not use this file except in compliance with the license": "apache-use",
    "you may obtain a copy of the license at": "apache-copy",
    "this work is licensed under the gnu general public license version 3": "gpl3-name",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl3-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl2-later",
    "this program is distributed in the hope that it will be useful but without any warranty": "gpl-warranty",
    "licensed under cc by nc 4 0": "cc-by-nc-name",
    "licensed under cc by 4 0": "cc-by-name",
    "licensed under cc by sa 4 0": "cc-by-sa-name",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-name",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-name",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-name",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-name",
}
FREE = ("this {} is free software you can redistribute it and or modify it under the terms of the gnu {} public license as published by "
        "the free software foundation either version {} of the license or at your option any later version")
SENTENCES |= {
    FREE.format("library", "lesser general", "2 1"): "LGPL-2.1-or-later",
    FREE.format("library", "lesser general", "3"): "LGPL-3.0-or-later",
    FREE.format("program", "lesser general", "3"): "LGPL-3.0-or-later",
    FREE.format("program", "affero general", "3"): "AGPL-3.0-or-later",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "ISC",
    "this is free and unencumbered software released into the public domain": "Unlicense",
}

# Names of licences in short form and the identifiers of sentences that state them.
NAMES = {
    "mit": "mit-name", "expat": "mit-name", "apache 2": "apache-name", "mpl 2": "mpl-name", "gpl 2": "GPL-2.0-only", "gpl 3": "gpl3-name",
    "gpl 2 or later": "gpl2-later", "gpl 3 or later": "gpl3-later", "lgpl 2 1": "LGPL-2.1-only", "lgpl 2 1 or later": "LGPL-2.1-or-later",
    "lgpl 3": "LGPL-3.0-only", "lgpl 3 or later": "LGPL-3.0-or-later", "agpl 3": "AGPL-3.0-only", "agpl 3 or later": "AGPL-3.0-or-later",
    "bsd 2 clause": "BSD-2-Clause", "2 clause bsd": "BSD-2-Clause", "simplified bsd": "BSD-2-Clause", "bsd 3 clause": "BSD-3-Clause",
    "3 clause bsd": "BSD-3-Clause", "new bsd": "BSD-3-Clause", "modified bsd": "BSD-3-Clause", "isc": "ISC", "unlicense": "Unlicense",
    "epl 2": "EPL-2.0", "bsl 1": "BSL-1.0", "zlib": "Zlib", "cc0 1": "CC0-1.0", "cc by 4": "cc-by-name", "cc by sa 4": "cc-by-sa-name",
    "cc by nc 4": "cc-by-nc-name", "cc by nd 4": "CC-BY-ND-4.0", "cc by nc sa 4": "CC-BY-NC-SA-4.0", "cc by nc nd 4": "CC-BY-NC-ND-4.0",
}
# How names are shortened, in this order.
SHORTER = [(re.compile(rf"\b(?:{long})\b"), short) for long, short in {
    "lesser general public": "lgpl", "affero general public": "agpl", "general public": "gpl", "mozilla public": "mpl", "eclipse public": "epl",
    "boost": "bsl", "creative commons": "cc", "attribution": "by", "non ?commercial": "nc", "share ?alike": "sa", "no ?deriv(?:ative)?s": "nd",
    r"(l?gpl|agpl)v(\d)": r"\1 \2", r"v(\d)": r"\1", "terms and conditions": "", "at your option": "", "any later": "later",
    "either|the|an?|of|terms|licen[sc]es?|version|v|gnu|software|international|universal|only": "", r"(\d) +0": r"\1",
}.items()]
GAP = r"[\s#*/]+"
STATED = re.compile(rf"(?:\A[\W_]*|\b(?:is|are|also){GAP}(?:dual[- ])?)(licen[sc]ed|released|distributed|available|published|provided|offered){GAP}under\b", re.I)
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(?[\w.+-]+\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[\w.+-]+\)?)*)")
#: No sentence that names licences needs more words.
NAME_WORDS = 40

# Rules in the order in which they are tried: licence and the identifiers that make it up.
RULES = [
    ("MIT", ("mit-name", "mit-grant", "mit-notice")), ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-name", "apache-use", "apache-copy")), ("Apache-2.0", ("apache-name", "apache-use")),
    ("GPL-3.0-or-later", ("gpl3-later", "gpl-warranty")), ("GPL-2.0-or-later", ("gpl2-later", "gpl-warranty")),
    ("GPL-3.0-or-later", ("gpl3-later",)), ("GPL-2.0-or-later", ("gpl2-later",)),
    ("MIT", ("mit-name",)), ("MIT", ("mit-grant",)), ("Apache-2.0", ("apache-name",)), ("GPL-3.0-only", ("gpl3-name",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-name",)), ("CC-BY-SA-4.0", ("cc-by-sa-name",)), ("CC-BY-4.0", ("cc-by-name",)),
    ("MPL-2.0", ("mpl-name",)),
]
# Some identifiers are those of the licence itself.
RULES += [(x, (x,)) for x in sorted({*SENTENCES.values(), *NAMES.values()} - {x for _, rule in RULES for x in rule})]
MARK = re.compile(r"licen[sc]|permi|redistribut|copyright|warrant|creative|public domain|(?:released|distributed|available|published|provided|offered)\s+under", re.I)
BEGINNINGS = {s[:m.end()] for s in SENTENCES for m in re.finditer(r"\w+", s)}
FIRST = re.compile(rf"[^a-z0-9]*(?:{'|'.join(sorted({s.split()[0] for s in SENTENCES}))})(?![a-z0-9])", re.I)


def plain(sentence: str) -> str:
    """Lower-case words and numbers with single spaces; bullets and comment signs go with the punctuation."""
    return " ".join(re.findall(r"[a-z0-9]+", sentence.lower()))


def named(words: str) -> list[str]:
    """Identifiers for the licences that ``words`` (in plain form) name and nothing else; empty if one is unknown."""
    words = re.split(r" (?:see|which|as found|as described) ", f"{words} ")[0]
    for long, short in SHORTER:
        words = long.sub(short, words)
    found = [NAMES.get(name) for name in re.split(r" (?:and or|and|or) (?!later)", " ".join(words.split()))]
    return found if all(found) else []


def stated(text: str, parts: list[tuple[int, int]], i: int) -> tuple[list[tuple[str, int, int]], int]:
    """The licences named by a sentence that begins in part ``i``, and the part after it. A sentence goes on where a part
    ends without a full stop or with that of "v.", unless a new statement begins."""
    start, end = parts[i]
    statement = STATED.search(text[start:end])
    found, following, words = [], i + 1, ""
    if statement:
        begin = start + statement.end()
        for j in range(i, len(parts)):
            end = parts[j][1]
            if j > i and STATED.search(text[slice(*parts[j])]):
                break
            more = re.sub(r"\([^()]*\)", " ", text[begin:end]).replace("+", " or later ")
            words, begin = f"{words} {plain(more)}".strip(), end
            if words.count(" ") >= NAME_WORDS:
                break
            names = named(words)
            if names:
                found, following = [(name, start + statement.start(1), end) for name in names], j + 1
            if text[end - 1:end] in (".", "!", "?") and not re.search(r"\bv\.\Z", text[max(end - 3, 0):end], re.I):
                break
    return found, following


def tags(text: str) -> list[tuple[str, int, int]]:
    """The licences of SPDX tags. Of a tag with an exception ("WITH") the licence counts."""
    found = []
    for tag in TAG.finditer(text):
        for name in re.split(r"[ \t]+(?:AND|OR)[ \t]+", tag[1]):
            short = plain(name.split()[0].replace("+", " or later "))
            found += [(identifier, tag.start(), tag.end()) for identifier in named(short)]
    return found


def licence_sentences(text: str) -> list[tuple[str, int, int]]:
    """``(identifier, start, end)`` of the known sentences and tags of a text, in order."""
    if not MARK.search(text):
        return []
    parts, start = [], 0
    for end, after in [*((m.start(), m.end()) for m in BREAKS.finditer(text)), (len(text), len(text))]:
        parts.append((start, end))
        start = after
    found, i = [], 0
    while i < len(parts):
        start, following = parts[i][0], i + 1
        if FIRST.match(text, *parts[i]):
            words, known = "", None
            for j in range(i, len(parts)):
                more = plain(text[slice(*parts[j])])
                if not more:
                    continue
                words = f"{words} {more}".lstrip()
                if words not in BEGINNINGS:
                    break
                if words in SENTENCES:
                    known, following = (SENTENCES[words], start, parts[j][1]), j + 1
            if known:
                found.append(known)
        if following == i + 1 and (not found or found[-1][1] < start):
            names, following = stated(text, parts, i)
            found += names
        i = following
    return sorted(found + tags(text), key=lambda x: x[1])


def match_rules(found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """``(licence, start, end)`` by place, from the identifiers of a text."""
    names, out = [x[0] for x in found], []
    for licence, rule in RULES:
        for i in range(len(names) - len(rule) + 1):
            if tuple(names[i:i + len(rule)]) == rule:
                out.append((licence, found[i][1], found[i + len(rule) - 1][2]))
                names[i:i + len(rule)] = [None] * len(rule)
    return sorted(out, key=lambda x: x[1:])


def licences(text: Column) -> Column:
    """Array of the licences in a whole text: ``licence, start, end`` (code points, end exclusive). Null and empty
    texts have none; a licence that is stated twice is there twice."""
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([match_rules(licence_sentences(t)) for texts in slices(batch) for t in texts], dtype=object)

    return F.pandas_udf(find, FOUND)(text)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence stated in a document: ``doc_id, licence, start, end``."""
    found = read_table(spark, data_dir, "documents").select("doc_id", F.explode(licences(F.col("text"))).alias("l"))
    return found.select("doc_id", "l.*")
