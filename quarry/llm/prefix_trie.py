"""Which openings conversations share, and how many words a cache of them saves.

Every distinct opening, the first d turns of a conversation, is a node of one trie. A turn is
known by the digest of its role and text, so equal turns are equal everywhere.

* Conversations are range-partitioned by their turns, then by key. A shard holds neighbours, and one
  opening or one whole conversation that a third of the table shares is spread over many shards.
* Each shard numbers its own turns and builds a ternary search tree over the numbers. The middle one of its sorted
  conversations goes in first, then the middles of both halves, and so on, which keeps the tree
  balanced. Nodes come after their parents, so a walk from the last node to the first adds up members, leaves and savings.
* Only openings of a shard's first and last conversation can go on in a neighbour. These few nodes
  (at most two conversations a shard) are merged in one small task; all others are final at once.

Null roles and texts count as empty. Turns are taken by ``turn``, null first, then by role and text; rows that
repeat are turns of their own. Rows without a key are left out, and an empty table has no nodes. A
conversation is one row of digests, 16 bytes a turn, however long its texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

TURNS_PER_SHARD = 500_000
WIDTH = 16                                       # bytes of a digest
ROOT = bytes(WIDTH)
WORD = r"[^\x20\x09-\x0D]+"

NODE = ("shard int, open boolean, node binary, parent binary, depth bigint, words bigint, conv_id bigint, parent_conv_id bigint, "
        "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint")
MERGED = ("shard int, node binary, leads boolean, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved_tokens bigint")


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation, (conv_id, turns), from a table of turns (conv_id, turn, role, text)."""
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = F.sort_array(F.collect_list(turn))
    return (turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def _digest(turn: Column) -> Column:
    return F.md5(F.concat_ws(":", F.length(turn["role"]).cast("string"), turn["role"], turn["text"]))


def _paths(convs: DataFrame) -> DataFrame:
    """(conv_id, path, words): the joined digests of a conversation's turns, and the words of each turn."""
    return convs.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.unhex(F.array_join(F.transform("turns", _digest), "")).alias("path"),
                        F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(WORD))).alias("words"))


def _turn_digests(path: bytes) -> list[bytes]:
    return [path[i:i + WIDTH] for i in range(0, len(path), WIDTH)]


def _name(parent: bytes, turn: bytes) -> bytes:
    """Name of the opening that adds ``turn`` to ``parent``; the same in every shard."""
    return hashlib.md5(parent + turn).digest()


def _middles(n: int) -> Iterator[int]:
    """0 .. n - 1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            yield (mid := (a + b) // 2)
            ranges += [(mid + 1, b), (a, mid)]


class SearchTree:
    """A ternary search tree over sequences of numbers; node 0 is the empty sequence, and 0 as a link means none."""

    def __init__(self) -> None:
        self.number, self.below, self.above, self.inside = [-1], [0], [0], [0]
        self.parent, self.words, self.members, self.smallest = [-1], [0], [0], [None]

    def _add(self, number: int, parent: int, words: int) -> int:
        for column, value in ((self.number, number), (self.below, 0), (self.above, 0), (self.inside, 0), (self.parent, parent),
                              (self.words, words), (self.members, 0), (self.smallest, None)):
            column.append(value)
        return len(self.number) - 1

    def insert(self, sequence: list[int], words: list[int]) -> list[int]:
        """The nodes of all openings of ``sequence``, new ones included."""
        path = [0]
        for number, n_words in zip(sequence, words, strict=True):
            links, at = self.inside, path[-1]
            while (node := links[at]) and self.number[node] != number:
                links, at = (self.below if number < self.number[node] else self.above), node
            if not node:
                node = links[at] = self._add(number, path[-1], n_words)
            path.append(node)
        return path


def _shard_nodes(shard: int, rows: pd.DataFrame) -> pd.DataFrame:
    """All nodes of a shard, whose rows are sorted; those that a neighbour may hold too are open and only partly added up."""
    same = rows.groupby("path", sort=False).agg(words=("words", "first"), n=("conv_id", "size"), first=("conv_id", "min")).reset_index()
    turns = [_turn_digests(p) for p in same["path"]]
    known = sorted({t for sequence in turns for t in sequence})
    numbers = {t: i for i, t in enumerate(known)}
    tree, is_open = SearchTree(), set()
    for i in _middles(len(same)):
        path = tree.insert([numbers[t] for t in turns[i]], same["words"][i])
        end = path[-1]
        tree.members[end], tree.smallest[end] = int(same["n"][i]), int(same["first"][i])
        if i in (0, len(same) - 1):
            is_open.update(path)
    size = len(tree.number)
    members, smallest = tree.members, tree.smallest
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for v in range(size - 1, 0, -1):
        p = tree.parent[v]
        members[p] += members[v]
        smallest[p] = smallest[v] if smallest[p] is None else min(smallest[p], smallest[v])
        if v not in is_open:
            leaves[v] = leaves[v] or 1
            saved[v] += (members[v] - 1) * tree.words[v]
            children[p] += 1
            leaves[p] += leaves[v]
            saved[p] += saved[v]
    names, depth = [ROOT], [0]
    for v in range(1, size):
        names.append(_name(names[tree.parent[v]], known[tree.number[v]]))
        depth.append(depth[tree.parent[v]] + 1)
    return pd.DataFrame({
        "shard": shard, "open": [v in is_open for v in range(size)], "node": names,
        "parent": [None] + [names[p] for p in tree.parent[1:]], "depth": depth, "words": tree.words, "conv_id": smallest,
        "parent_conv_id": pd.array([None if p < 0 or p in is_open else smallest[p] for p in tree.parent], "Int64"),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = [b for b in batches if len(b)]
    if parts:
        rows = pd.concat(parts, ignore_index=True)
        yield _shard_nodes(int(rows["shard"][0]), rows)


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """Open nodes of all shards, added up over shards and then from the deepest to the root."""
    total = rows.groupby("node").agg(
        parent=("parent", "first"), depth=("depth", "first"), words=("words", "first"), conv_id=("conv_id", "min"), n_convs=("n_convs", "sum"),
        n_children=("n_children", "sum"), n_leaves=("n_leaves", "sum"), saved_tokens=("saved_tokens", "sum")).sort_values("depth", ascending=False)
    nodes = {name: row for name, row in zip(total.index, total.to_dict("records"), strict=True)}
    for row in nodes.values():
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        row["parent_conv_id"] = None
        if row["depth"]:
            up = nodes[row["parent"]]
            up["n_children"] += 1
            up["n_leaves"] += row["n_leaves"]
            up["saved_tokens"] += row["saved_tokens"]
            row["parent_conv_id"] = up["conv_id"]
    out = pd.DataFrame([nodes[n] for n in rows["node"]]).drop(columns="words").assign(shard=rows["shard"].to_numpy(), node=rows["node"].to_numpy())
    return out.assign(leads=~out["node"].duplicated(), parent_conv_id=out["parent_conv_id"].astype("Int64"))


def openings(convs: DataFrame) -> DataFrame:
    """One row per distinct opening of ``convs`` (conv_id, turns).

    node and parent name openings; conv_id is the smallest conversation that starts with it and parent_conv_id that of its parent;
    then depth, n_convs, n_children, n_leaves, and saved_tokens: words that needn't be read again anywhere below.
    """
    return _openings(_stored_paths(convs))


def _stored_paths(convs: DataFrame) -> DataFrame:
    checkpoint_root(convs.sparkSession)
    return _paths(convs).checkpoint()


def _openings(paths: DataFrame) -> DataFrame:
    spark = paths.sparkSession
    turns = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // TURNS_PER_SHARD))
    found = (paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
             .withColumn("shard", F.spark_partition_id()).mapInPandas(_build, NODE).checkpoint())
    merged = found.where("open").groupBy().applyInPandas(_merge, MERGED).checkpoint()
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    # Keyed by shard too, so an opening with very many children meets its parent in many tasks.
    above = merged.select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    final = (found.where("NOT open").join(above, ["shard", "parent"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")))
    return final.select(*columns).union(merged.where("leads").select(*columns))


def _digest_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's sorted keys, joined by commas; a list of any length passes by in batches."""
    node = state = None
    for batch in batches:
        done = []
        for name, keys in batch.groupby("node", sort=False)["conv_id"]:
            text = ",".join(map(str, keys)).encode()
            if name == node:
                state.update(b"," + text)
                continue
            if node is not None:
                done.append((node, state.hexdigest()))
            node, state = name, hashlib.sha256(text)
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])


def _ends(paths: DataFrame) -> DataFrame:
    """(node, conv_id): the opening that is all of a conversation."""
    turn = lambda i: F.substring("path", i * WIDTH + 1, F.lit(WIDTH))
    full = F.aggregate(F.transform("words", lambda _, i: turn(i)), F.lit(ROOT), lambda name, digest: F.unhex(F.md5(F.concat(name, digest))))
    return paths.select(full.alias("node"), "conv_id")


def openings_with_ends(convs: DataFrame) -> DataFrame:
    """``openings`` with ends_sha256, a digest of the conversations that end there: their keys in order, joined by commas."""
    paths = _stored_paths(convs)            # texts are read and hashed once for both
    digests = _ends(paths).repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(_digest_lists, "node binary, ends_sha256 string")
    return (_openings(paths).join(digests, "node", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
