"""The prefix trie of many conversations: which openings they share, and what computing each shared turn once saves.

A conversation is a *path*: 20 bytes per turn, of which 16 are a digest of role and text and 4 the text's length.
Equal openings are equal beginnings of paths, and sorted paths walk the trie depth first. The sorted paths are cut
into shards at splitter paths. A node whose conversations lie in several shards is always a beginning of a splitter, so
the splitters' own trie, the *skeleton*, is small and goes to every task. A task walks its shard with only the open
nodes in memory and finishes every node outside the skeleton by itself. Of a skeleton node it returns what hangs
directly below it; these parts are added up over the shards and then along the skeleton.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

TURN = 20
#: A splitter needs no more turns than these, which bounds the skeleton by the number of shards.
SPLITTER_TURNS = 64
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, ends long"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path`` for each conversation of ``turns(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, nulls first, then by role; repeated rows are repeated turns. A null role or text is
    empty. Turns without a ``conv_id`` belong to no conversation. Ids in ``conversations(conv_id)`` that have no turns
    get an empty path. A conversation's digests, not its texts, must fit one row."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    record = F.concat(digest, F.lpad(F.hex(F.length(text).cast("long")), 2 * (TURN - 16), "0"))
    placed = turns.where("conv_id is not null").select("conv_id", F.struct("turn", role.alias("role"), record.alias("record")).alias("t"))
    paths = placed.groupBy("conv_id").agg(F.unhex(F.array_join(F.sort_array(F.collect_list("t"))["record"], "")).alias("path"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select("conv_id").distinct()
        paths = ids.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))
    return paths


class Node:
    """An open node: the length of its last text, and what is known of the conversations below it."""

    __slots__ = ("chars", "shared", "n", "first", "ends", "children", "leaves", "saved", "waiting")

    def __init__(self, chars: int, shared: bool):
        self.chars, self.shared, self.waiting = chars, shared, []
        self.n = self.children = self.leaves = self.saved = 0
        self.first = self.ends = None

    def add(self, n: int, first: int | None) -> None:
        self.n += n
        if first is not None and (self.first is None or first < self.first):
            self.first = first

    def finish(self) -> None:
        """To be called once everything below is known."""
        self.leaves += self.children == 0
        self.saved += (self.n - 1) * self.chars

    def add_child(self, child: Node) -> None:
        self.add(child.n, child.first)
        self.children += 1
        self.leaves += child.leaves
        self.saved += child.saved


def prefixes(path: bytes) -> Iterator[bytes]:
    return (path[:end] for end in range(0, len(path) + 1, TURN))


def last_chars(path: bytes) -> int:
    return int.from_bytes(path[-(TURN - 16):], "big") if path else 0


def walk(rows: Iterator[tuple[int, bytes, int, int]], skeleton: set[bytes]) -> Iterator[tuple]:
    """The trie of sorted ``(shard, path, copies, smallest id)``: nodes as tuples of the columns of ``NODE``, then
    ``above`` (path of a parent in the skeleton) and ``path`` (of a part of a skeleton node), else null.

    A finished node waits at its parent until that one's smallest conversation is known."""
    stack, last, last_shard = [], b"", None

    def close(depth: int) -> Iterator[tuple]:
        while len(stack) > depth:
            node, place = stack.pop(), len(stack)
            if node.shared:
                path = last[:place * TURN]
                yield (node.first, place, None, node.n, node.children, node.leaves, node.saved, node.ends, None, path)
                continue
            node.finish()
            for child in node.waiting:
                yield (*child[:2], node.first, *child[2:], None, None)
            parent = stack[-1]
            parent.add_child(node)
            found = (node.first, place, node.n, node.children, node.leaves, node.saved, node.ends)
            if parent.shared:
                yield (*found[:2], None, *found[2:], last[:(place - 1) * TURN], None)
            else:
                parent.waiting.append(found)

    for shard, path, copies, first in rows:
        same = 0
        if shard == last_shard:
            while same < min(len(path), len(last)) and path[same:same + TURN] == last[same:same + TURN]:
                same += TURN
            yield from close(same // TURN + 1)
        else:
            yield from close(0)
            stack.append(Node(0, True))
        for end in range(same + TURN, len(path) + 1, TURN):
            stack.append(Node(last_chars(path[:end]), stack[-1].shared and path[:end] in skeleton))
        stack[-1].add(copies, first)
        stack[-1].ends, last, last_shard = first, path, shard
    yield from close(0)


def join_skeleton(parts: dict[bytes, Node]) -> list[tuple]:
    """The skeleton's nodes with their paths, from what hangs directly below each of them."""
    for path in sorted(parts, key=len, reverse=True):
        parts[path].finish()
        if path:
            parts[path[:-TURN]].add_child(parts[path])
    return [(x.first, len(path) // TURN, parts[path[:-TURN]].first if path else None, x.n, x.children, x.leaves, x.saved,
             x.ends, path) for path, x in parts.items()]


def splitter_paths(distinct: DataFrame, shards: int) -> list[bytes]:
    """About ``shards - 1`` paths that cut the sorted paths into parts with equally many turns, from a sample of about
    30 paths for each."""
    turns = F.octet_length("path") / TURN + 1
    total = distinct.agg(F.sum(turns)).first()[0] or 0
    share = F.pmod(F.xxhash64("path"), F.lit(1_000_000_007)) / 1_000_000_007
    chosen = distinct.where(share < turns * 30 * shards / max(total, 1))
    sample = sorted(bytes(r[0]) for r in chosen.select(F.substring("path", 1, TURN * SPLITTER_TURNS)).collect())
    return sorted({sample[len(sample) * i // shards] for i in range(1, shards)}) if sample else []


def prefix_trie(paths: DataFrame, shard_paths: int = 100_000) -> DataFrame:
    """One row per node of the trie of ``paths(conv_id, path)``; nothing without paths.

    ``conv_id`` is the smallest conversation below the node, which with ``depth`` names the node; ``parent_conv_id`` is
    that of its parent (null at the root, the only node without a turn). ``n_convs`` counts the conversations at or
    below it, ``n_children`` its children and ``n_leaves`` the childless nodes of its subtree, itself included.
    ``saved_chars`` adds up, over the subtree, the characters of each node's last text for every conversation but one.
    ``ends`` is the smallest conversation that is complete at the node, null if none is.

    Equal paths travel as one row, however many there are. A shard has about ``shard_paths`` different paths."""
    spark = paths.sparkSession
    checkpoint_root(spark)
    distinct = paths.groupBy("path").agg(F.count("*").alias("copies"), F.min("conv_id").alias("first")).checkpoint()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-distinct.count() // shard_paths))
    splitters = splitter_paths(distinct, shards)
    shared = spark.sparkContext.broadcast(splitters)

    def shard_of(path: pd.Series) -> pd.Series:
        return pd.Series([bisect.bisect_right(shared.value, bytes(p)) for p in path], dtype="int64")

    def finish_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        skeleton = {p for s in shared.value for p in prefixes(s)}
        rows = ((r[0], bytes(r[1]), r[2], r[3]) for b in batches for r in b.itertuples(index=False, name=None))
        names, found = [c.split()[0] for c in NODE.split(", ")] + ["above", "path"], []
        for node in walk(rows, skeleton):
            found.append(node)
            if len(found) == 50_000:
                yield frame(found, names)
                found = []
        yield frame(found, names)

    placed = distinct.select(F.pandas_udf(shard_of, "long")("path").alias("shard"), "path", "copies", "first")
    placed = placed.repartition(shards, "shard").sortWithinPartitions("shard", "path")
    nodes = placed.mapInPandas(finish_shards, f"{NODE}, above binary, path binary").checkpoint()

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    parts = nodes.where("path is not null").groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.min("ends").alias("ends"), *sums)
    tree = {}
    for row in parts.toLocalIterator():
        path = bytes(row["path"])
        tree[path] = node = Node(last_chars(path), True)
        node.add(row["n_convs"], row["conv_id"])
        node.ends, node.children, node.leaves, node.saved = (row[c] for c in ("ends", "n_children", "n_leaves", "saved_chars"))
    skeleton = spark.createDataFrame(join_skeleton(tree), f"{NODE}, above binary")
    columns = [c.split()[0] for c in NODE.split(", ")]
    parents = F.broadcast(skeleton.select("above", F.col("conv_id").alias("skeleton_id")))
    finished = nodes.where("path is null").join(parents, "above", "left")
    finished = finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "skeleton_id"))
    return finished.select(columns).unionByName(skeleton.select(columns))


def frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    """Rows as a table whose numbers may be null."""
    table = pd.DataFrame(rows, columns=names, dtype=object)
    return table.astype({name: "Int64" for name in names[:-2]})
