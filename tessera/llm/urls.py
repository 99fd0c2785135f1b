"""URL verdicts: listed rules first, then the words in the host name and path.

Host names run words together (``freecasinobonus``). A unigram model splits them: of all ways to cut a name into
words, the one whose words are likeliest together, found by dynamic programming. Word counts come from a word list
and from the table itself, where a word counts for the hosts that use it by itself. A multinomial naive Bayes
model over example words of wanted and unwanted sites then scores the words of host and path.
"""

import math
import re
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import materialized_small
from tessera.tables import read_table

# Listed sites: host and start of the path, and their verdict.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
         "net/fr/": "block"}

# Words of unwanted and of wanted sites, to learn from.
UNWANTED = """casino casino casino poker poker slots slots jackpot roulette blackjack betting bets bet gambling
 lottery win win winner bonus bonus spins xxx xxx porn porn sex sex adult adult nude cams escort dating viagra viagra
 cialis pills pharmacy cheap replica payday loans loan crypto forex torrent warez crack keygen hack free free download
 prize hot girls spam malware"""
WANTED = """news news school school university library library museum science history health city town travel music
 books book recipes cooking garden sports weather maps forum wiki docs blog shop market bank art design photo family
 kids learn teacher research journal medical hospital law government energy nature water world local daily times post
 online best home hotel food green data open source code software tech mobile web mail help support about contact
 article archive"""
#: No part of a host name has more letters.
LONGEST = 63


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; empty without."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``length, rule, verdict``) that fits the host or a domain above it and the start of the
    path; null if none does. ``rules`` is a short list that becomes part of the plan."""
    fits = []
    for rule, verdict in rules.items():
        site, _, rest = rule.partition("/")
        fit = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{rest}")
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array_compact(F.array(*fits)))


@lru_cache(maxsize=1)
def word_list() -> Counter:
    """Counts of the example words, weighted so that a listed word beats a rare name."""
    return Counter({w: 200 * n for w, n in Counter(f"{UNWANTED} {WANTED}".split()).items()})


def best_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words that make up ``name``. An unknown word of n letters is taken to be 10^n times rarer than
    one seen once."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST), end):
            word = name[start:end]
            seen = counts.get(word, 0)
            cost = math.log(seen / total) if seen else -math.log(total) - math.log(10) * len(word)
            options.append((best[start][0] + cost, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


@lru_cache(maxsize=1)
def evidence() -> dict[str, float]:
    """Log odds of each known word between unwanted and wanted sites; a word counts 0.2 times more than it was seen."""
    bad, good, extra = Counter(UNWANTED.split()), Counter(WANTED.split()), 0.2
    size = extra * len(bad | good)
    n, m = sum(bad.values()) + size, sum(good.values()) + size
    return {w: math.log((bad[w] + extra) / n) - math.log((good[w] + extra) / m) for w in bad | good}


def split_names(pages: DataFrame) -> DataFrame:
    """``host, words`` for each distinct host of ``pages(host)``: the words of its names, top-level domain left out.

    Every part of a host is cut into all its substrings, which look up how many hosts use them
    as a name of their own; each part is then split by itself."""
    hosts = pages.select("host").where("host <> ''").distinct()
    names = F.filter(F.split(F.regexp_replace("host", r"\.[^.]*$", ""), r"[^a-z]+"), lambda x: x != "")
    parts = hosts.select("host", F.posexplode(names).alias("place", "name"))
    seen = parts.groupBy("name").agg(F.count_distinct("host").alias("n")).where("n > 1")
    total = seen.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + sum(word_list().values())
    starts = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
    cuts = parts.select("name").distinct().select("name", starts)
    cuts = cuts.select("name", F.explode(F.sequence(F.lit(1), F.least(F.length("name") - F.col("start") + 1, F.lit(LONGEST)))).alias("size"), "start")
    cuts = cuts.select("name", F.substring("name", F.col("start"), F.col("size")).alias("word"))
    known = cuts.join(seen.withColumnRenamed("name", "word"), "word").where("word <> name")
    known = known.groupBy("name").agg(F.map_from_entries(F.collect_set(F.struct("word", "n"))).alias("known"))

    def split(names: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([best_split(n, word_list() + Counter(dict(k or {})), total) for n, k in zip(names, known)])

    words = F.pandas_udf(split, "array<string>")
    named = parts.select("name").distinct().join(known, "name", "left").select("name", words("name", "known").alias("words"))
    gathered = parts.join(named, "name").groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "words"))).alias("w"))
    return gathered.select("host", F.flatten("w.words").alias("words"))


def judge(pages: DataFrame, rules: dict[str, str], prior: float = 0.1) -> DataFrame:
    """The pages with ``host, path, rule, verdict, score`` and the ``words`` of the host.

    The longest fitting rule decides; without one, a page is blocked if its words make it more likely unwanted than
    not. Null addresses and those without ``://`` have an empty host and path and are allowed. Columns that already
    have one of these names are replaced."""
    added = ("host", "path", "rule", "verdict", "score", "words")
    pages = pages.drop(*[c for c in added if c != "url"]).withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    # A common host's pages stay where they are if the table of hosts is small; if not, skewed joins are split.
    hosts, small = materialized_small(split_names(pages), 100_000)
    pages = pages.join(F.broadcast(hosts) if small else hosts, "host", "left")

    def score(words: pd.Series, path: pd.Series) -> pd.Series:
        weights, start = evidence(), math.log(prior / (1 - prior))
        odds = [start + sum(weights.get(w, 0.0) for w in [*(ws if ws is not None else ()), *re.findall("[a-z]+", p.lower())])
                for ws, p in zip(words, path)]
        return pd.Series([1 / (1 + math.exp(-min(max(x, -500), 500))) for x in odds], dtype=float)

    pages = pages.withColumn("score", F.pandas_udf(score, "double")("words", "path"))
    fit = longest_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(fit["verdict"], F.when(F.col("score") > 0.5, "block").otherwise("allow"))
    return pages.withColumns({"rule": fit["rule"], "verdict": verdict})


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    judged = judge(read_table(spark, data_dir, "pages").select("page_id", "url"), RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score", "words")
