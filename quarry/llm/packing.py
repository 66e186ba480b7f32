"""Packing of documents into training sequences of fixed length, keeping look-alikes apart.

Best fit with conflicts: pieces are placed from the longest to the shortest, each in the open bin
with the least room that still holds it. A bin carries a bitmap of the sources and of the duplicate
clusters in it; if the tightest bin conflicts with a piece, the search goes on to the next
tighter one, and only without any compatible bin is a new one opened. A bin holds at most
``per_source`` pieces of one source and one piece of a duplicate cluster.

Texts longer than a bin are cut into pieces that fill bins alone, and a rest. Documents are dealt into
tasks of bounded size by a hash of their key, whatever their source, and each task packs its
own bins. Documents without words take no room and aren't packed. A null source conflicts
with nothing. Rows that repeat are packed each on its own, and apart from each other.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import SPACES, words


class Packer:
    """Open bins ordered by the room left in them."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.bins: list[list[tuple]] = []
        self.bitmaps: list[int] = []
        self.room: list[tuple[int, int]] = []               # (room, bin), sorted
        self.bits: dict[object, int] = {}

    def _conflict(self, held: int, source: object, cluster: object) -> tuple[bool, int]:
        """Whether a bitmap rules a piece out, and the bits that the piece would add."""
        bit = 1 << self.bits.setdefault(("cluster", cluster), len(self.bits) * self.per_source)
        if held & bit:
            return True, 0
        if source is None:
            return False, bit
        first = self.bits.setdefault(("source", source), len(self.bits) * self.per_source)
        for k in range(self.per_source):
            if not held >> (first + k) & 1:
                return False, bit | 1 << (first + k)
        return True, 0

    def place(self, piece: tuple, size: int, source: object, cluster: object) -> None:
        for i in range(bisect_left(self.room, (size, -1)), len(self.room)):
            left, k = self.room[i]
            conflict, bits = self._conflict(self.bitmaps[k], source, cluster)
            if not conflict:
                del self.room[i]
                break
        else:
            left, k, bits = self.capacity, len(self.bins), self._conflict(0, source, cluster)[1]
            self.bins.append([])
            self.bitmaps.append(0)
        self.bins[k].append(piece)
        self.bitmaps[k] |= bits
        if left > size:
            insort(self.room, (left - size, k))


def pack(docs: DataFrame, capacity: int = 2048, per_source: int = 4, rows_per_task: int = 10_000, key: str = "doc_id",
         text: str = "text", source: str = "source", cluster: str | None = None, clusters: DataFrame | None = None) -> DataFrame:
    """One row per bin: bin_id, n_words, and pieces (key, the first word, the number of words).

    Column ``cluster`` names the duplicate cluster of a document; without it, or where it is null, that is the text
    without regard to case and white space. If a table ``clusters`` with one row per key is given, the column is
    looked up there, after the words are counted, so no text is moved. A key without a cluster in it is a cluster of
    its own, and rows without a key go by their text.
    """
    kind = dict(docs.dtypes)[key]
    parts = max(1, -(-docs.count() // rows_per_task))
    plain = F.lower(F.regexp_replace(F.btrim(F.col(text), F.lit(SPACES)), "[ \\t-\\r]+", " "))
    group = F.xxhash64(plain)
    if clusters is not None:
        group = F.when(F.col(key).isNull(), group).otherwise(F.xxhash64(key))
    elif cluster:
        group = F.when(F.col(cluster).isNotNull(), F.xxhash64(cluster)).otherwise(group)
    rows = docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), group.alias("cluster"),
                       F.size(words(F.col(text))).alias("size"))
    if clusters is not None:
        named = clusters.where(F.col(cluster).isNotNull()).select(F.col(key).alias("key"), F.xxhash64(cluster).alias("named"))
        rows = rows.join(named, "key", "left").select("key", "source", F.coalesce("named", "cluster").alias("cluster"), "size")
    rows = rows.repartition(parts, F.xxhash64("key", "cluster")).withColumn("task", F.spark_partition_id())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A filter on the size before the shuffle would split every text twice.
        items = [row for batch in batches for row in batch[batch["size"] > 0].itertuples(index=False, name=None)]
        if not items:
            return
        packer, pieces = Packer(capacity, per_source), []
        for k, origin, cluster, size, _ in items:
            pieces += [(min(capacity, size - at), k, at, origin, cluster) for at in range(0, size, capacity)]
        pieces.sort(key=lambda p: (-p[0], p[4], p[2]))
        for size, k, at, origin, cluster in pieces:
            packer.place((k, at, size), size, origin, (cluster, at) if size == capacity else cluster)
        task = items[0][4]
        yield pd.DataFrame({"bin_id": [(task << 32) + i for i in range(len(packer.bins))],
                            "n_words": [sum(p[2] for p in b) for b in packer.bins],
                            "pieces": [[{key: None if pd.isna(p[0]) else p[0], "first": p[1], "size": p[2]} for p in b] for b in packer.bins]})

    return rows.mapInPandas(run, f"bin_id bigint, n_words bigint, pieces array<struct<`{key}`:{kind},first:bigint,size:bigint>>")
