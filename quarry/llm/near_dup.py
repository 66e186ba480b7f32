"""Near-duplicate documents: MinHash bands for candidates, sequential Bayesian pruning, exact confirmation.

Two documents are linked when the Jaccard similarity of their sets of word shingles
reaches a threshold; linked documents form components.

1. Each text becomes a set of shingle hashes and a MinHash signature. Texts with equal
   sets collapse into one representative, the smallest key, so copies cost nothing later.
2. Signatures are cut into bands; representatives that agree in a band share a bucket.
3. In each bucket, members are compared with one pivot rather than with each other. What
   this links is contracted, and further pivots are tried in buckets that still hold several
   components. At last all pairs of such a bucket whose members are in
   different components are compared, so every pair that shares a bucket is linked or refuted.
4. A comparison reads the signatures batch by batch and stops as soon as the posterior
   probability that the pair reaches the threshold falls below ``miss``; survivors are
   confirmed on their full shingle sets.

Null, empty and word-free texts have an empty set and are linked with nothing. A text with fewer
words than a shingle has its whole word sequence as its one shingle. Rows that share a
key count as one document, which has the links of all its texts. A null key is linked
with nothing and stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.shingles import hash_runs, hash_words, mix
from quarry.llm.text import slices
from quarry.operators.graph import components
from quarry.session import new_run_dir

BANDS, ROWS = 24, 6            # a pair of similarity 0.85 shares no band with probability 1e-5, one of 0.8 with 6e-4
STEP = 24                      # signature values compared at a time
BLOCK = 1024                   # about as many members of a bucket are compared in one go


def _functions() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    return (rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1),
            rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for the short runs of one text, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z count as a-z."""
    words, counts = hash_words([(t or "").encode().lower() for t in texts])
    runs, ends = hash_runs(words, size), np.cumsum(counts)
    out = []
    for end, n in zip(ends, counts, strict=True):
        if n >= size:
            out.append(distinct(runs[end - n:end - size + 1]))
        else:
            out.append(mix(hash_runs(words[end - n:end], int(n)) + np.uint64(n)) if n else np.empty(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray], functions: tuple[np.ndarray, np.ndarray]) -> list[bytes | None]:
    """The smallest value of each hash function over each set, 32 bits each; none for an empty set.

    Each function goes over the shingles of all sets in one pass, so the values of one function are all that is held.
    """
    full = [s for s in sets if len(s)]
    low = np.empty((len(full), BANDS * ROWS), np.uint32)
    if full:
        shingles, sizes = np.concatenate(full), np.array([len(s) for s in full])
        starts, values = np.cumsum(sizes) - sizes, np.empty_like(shingles)
        for k, (a, b) in enumerate(zip(*functions, strict=True)):
            np.multiply(shingles, a, out=values)
            np.add(values, b, out=values)
            low[:, k] = np.minimum.reduceat(values, starts) >> np.uint64(32)
    found = iter(low)
    return [next(found).tobytes() if len(s) else None for s in sets]


def least_matches(threshold: float, miss: float) -> list[tuple[int, int]]:
    """(values seen, matches needed to go on) for each batch.

    With a uniform prior, a pair with k matches among m values reaches the threshold with
    the probability that at most k of m + 1 trials succeed at the threshold's odds.
    """
    out = []
    for m in range(STEP, BANDS * ROWS + 1, STEP):
        total, k = 0.0, -1
        while total < miss:
            k += 1
            total += comb(m + 1, k) * threshold ** k * (1 - threshold) ** (m + 1 - k)
        out.append((m, k))
    return out


def may_reach(one: np.ndarray, other: np.ndarray, needed: list[tuple[int, int]]) -> np.ndarray:
    """Which rows of two signature matrices survive all batches."""
    alive, matches = np.arange(len(one)), np.zeros(len(one), int)
    for m, k in needed:
        matches[alive] += (one[alive, m - STEP:m] == other[alive, m - STEP:m]).sum(axis=1)
        alive = alive[matches[alive] >= k]
    return alive


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows that are sorted by ``keys``, also where a group spans batches."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = rows[keys].to_numpy()
        starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1)]
        for a, b in zip(starts, starts[1:], strict=False):
            yield rows.iloc[a:b]
        rest = rows.iloc[starts[-1]:]
    if rest is not None and len(rest):
        yield rest


def differing_pairs(group: pd.DataFrame, needed: list[tuple[int, int]], percent: int) -> Iterator[pd.DataFrame]:
    """Pairs of one or two blocks in different components that may be similar enough.

    After the signatures, the sets' 32-bit hashes are compared. Shortened hashes can only agree more often
    than full ones, so no link is lost, and few pairs are left for the full sets.
    """
    sets = [np.frombuffer(x, np.uint32) for x in group["short"]]
    sizes = np.array([len(x) for x in sets])
    signatures = np.frombuffer(b"".join(group["signature"]), np.uint32).reshape(len(group), -1)
    rep, comp, own = (group[c].to_numpy() for c in ("rep", "comp", "own"))
    crossed = group["lo"].iloc[0] != group["hi"].iloc[0]
    seen, least = needed[0]
    for i in range(0, len(group), 32):
        rows = slice(i, i + 32)
        open_ = (comp[rows, None] != comp) & (rep[rows, None] < rep) & ((own[rows, None] != own) | (not crossed))
        a, b = np.nonzero(open_)
        if len(a) > 32:                     # first batch for all of them at once
            a, b = np.nonzero(open_ & ((signatures[rows, None, :seen] == signatures[None, :, :seen]).sum(axis=2) >= least))
        kept = may_reach(signatures[a + i], signatures[b], needed)
        a, b = a[kept] + i, b[kept]
        for x in np.unique(a):
            others = b[a == x]
            both = np.concatenate([sets[y] for y in others])
            found = sets[x][np.minimum(np.searchsorted(sets[x], both), sizes[x] - 1)] == both
            common = np.add.reduceat(found.astype(int), np.cumsum(sizes[others]) - sizes[others])
            near = others[100 * common >= percent * (sizes[x] + sizes[others] - common)]
            if len(near):
                yield pd.DataFrame({"a": rep[x], "b": rep[near]})


class Links:
    """Confirmed links between representatives, gathered over rounds of candidate pairs."""

    def __init__(self, members: DataFrame, sketches: DataFrame, percent: int, miss: float):
        self.members, self.sketches = members, sketches                            # (bucket, rep), (rep, signature, shingles, short)
        self.percent, self.needed = percent, least_matches(percent / 100, miss)
        self.labels: DataFrame | None = None                                       # (node, comp)

    def _labelled(self, rows: DataFrame) -> DataFrame:
        if self.labels is None:
            return rows.withColumn("comp", F.col("rep"))
        return (rows.join(self.labels.withColumnRenamed("node", "rep"), "rep", "left")
                .withColumn("comp", F.coalesce("comp", "rep")))

    def _mixed(self) -> DataFrame:
        """Members of the buckets that hold more than one component, as (bucket, rep, comp)."""
        rows = self._labelled(self.members)
        mixed = rows.groupBy("bucket").agg(F.min("comp").alias("lo"), F.max("comp").alias("hi")).where("lo <> hi").select("bucket")
        return rows.join(mixed, "bucket")

    def with_pivots(self, order: Column) -> None:
        """Compare the members of each mixed bucket with its first member in the given order."""
        rows = self._mixed().checkpoint()
        pivots = rows.groupBy("bucket").agg(F.min(F.struct(order.alias("o"), F.col("rep").alias("p"), F.col("comp").alias("pc"))).alias("v"))
        pairs = rows.join(pivots, "bucket").where(F.col("comp") != F.col("v.pc"))
        self._confirm(pairs.select(F.least("rep", "v.p").alias("a"), F.greatest("rep", "v.p").alias("b")).distinct())

    def exhaustively(self) -> None:
        """Compare all members of each mixed bucket that are in different components.

        Signatures and shortened sets travel once per member, not once per pair. A large bucket is cut into blocks, and
        each pair of blocks is a group of its own, so no task holds a whole bucket.
        """
        rows = self._mixed().checkpoint()
        blocks = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
        placed = (rows.join(blocks, "bucket").withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
                  .join(self.sketches.select("rep", "signature", "short"), "rep")
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .select("bucket", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "own",
                          "rep", "comp", "signature", "short"))
        needed, percent = self.needed, self.percent

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for group in whole_groups(batches, ["bucket", "lo", "hi"]):
                yield from differing_pairs(group, needed, percent)

        self._verify(placed.repartition("bucket", "lo", "hi").sortWithinPartitions("bucket", "lo", "hi")
                     .mapInPandas(compare, "a bigint, b bigint").distinct())

    def _confirm(self, pairs: DataFrame) -> None:
        needed = self.needed

        def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                one, other = (np.frombuffer(b"".join(batch[c]), np.uint32).reshape(len(batch), -1) for c in ("sa", "sb"))
                yield batch[["a", "b"]].iloc[may_reach(one, other, needed)]

        self._verify(self._attach(pairs, "signature", ("sa", "sb")).select("a", "b", "sa", "sb").mapInPandas(prune, "a bigint, b bigint"))

    def _attach(self, rows: DataFrame, value: str, names: tuple[str, str]) -> DataFrame:
        for end, name in zip("ab", names, strict=True):
            rows = rows.join(self.sketches.select(F.col("rep").alias(end), F.col(value).alias(name)), end)
        return rows

    def _verify(self, pairs: DataFrame) -> None:
        """Link the pairs whose full shingle sets are similar enough."""
        percent = self.percent

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                keep = []
                for x, y in zip(batch["xa"], batch["xb"], strict=True):
                    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield batch.loc[np.array(keep, dtype=bool), ["a", "b"]]

        edges = (self._attach(pairs.checkpoint(), "shingles", ("xa", "xb")).select("a", "b", "xa", "xb")
                 .mapInPandas(compare, "a bigint, b bigint"))
        if self.labels is not None:
            edges = edges.union(self.labels.select("node", "comp").where("node <> comp"))
        self.labels = components(edges)


def link(docs: DataFrame, size: int = 5, percent: int = 80, miss: float = 1e-6, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shingle count, component and verdict of every document: key, n_shingles, component_id, kept.

    ``size`` is the number of words in a shingle, ``percent`` the least similarity of a link.
    """
    spark = docs.sparkSession
    root = new_run_dir(spark, "near-dup")

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        functions = _functions()
        for batch in batches:
            for a, b in slices([len(t or "") for t in batch["text"]], 1_000_000):
                sets = shingle_sets(list(batch["text"].iloc[a:b]), size)
                yield pd.DataFrame({"key": batch["key"].iloc[a:b].array, "n_shingles": [len(s) for s in sets],
                                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                                    "signature": signatures(sets, functions)})

    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch["signature"]), np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
            total = np.zeros(rows.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for r in range(ROWS):
                total = mix(total * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, r])
            yield pd.DataFrame({"bucket": total.view(np.int64).ravel(), "rep": np.repeat(batch["rep"].to_numpy(), BANDS)})

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        functions = _functions()
        for batch in batches:
            for a, b in slices([len(t or "") for t in batch["text"]], 1_000_000):
                sets = shingle_sets(list(batch["text"].iloc[a:b]), size)
                yield pd.DataFrame({"rep": batch["rep"].iloc[a:b], "shingles": [s.tobytes() for s in sets],
                                    "short": [(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets],
                                    "signature": signatures(sets, functions),
                                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]})

    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    # Keys travel as text: pandas turns integers into floats where one is null.
    (source.withColumn("key", F.col("key").cast("string"))
     .mapInPandas(sketch, "key string, n_shingles bigint, digest binary, signature binary")
     .withColumn("key", F.col("key").cast("long")).write.parquet(f"{root}/sketches"))
    sketches = spark.read.parquet(f"{root}/sketches")
    linked = sketches.where("n_shingles > 0 AND key IS NOT NULL")
    (linked.groupBy("digest").agg(F.min(F.struct("key", "signature")).alias("r"))
     .select("digest", F.col("r.key").alias("rep"), "r.signature").write.parquet(f"{root}/representatives"))
    reps = spark.read.parquet(f"{root}/representatives")

    found = reps.select("rep", "signature").mapInPandas(bands, "bucket bigint, rep bigint")
    shared = found.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    found.join(shared, "bucket").write.parquet(f"{root}/members")
    members = spark.read.parquet(f"{root}/members")
    (source.join(members.select("rep").distinct(), F.col("key") == F.col("rep")).select("rep", "text")
     .mapInPandas(full_sets, "rep bigint, shingles binary, short binary, signature binary, digest binary")
     .join(reps.select("rep", "digest"), ["rep", "digest"], "left_semi").dropDuplicates(["rep", "digest"])
     .write.parquet(f"{root}/sets"))

    links = Links(members, spark.read.parquet(f"{root}/sets"), percent, miss)
    links.with_pivots(F.col("rep"))
    links.with_pivots(F.xxhash64("bucket", "rep"))
    links.exhaustively()
    labels = links.labels.select(F.col("node").alias("rep"), "comp")
    classes = reps.select("digest", "rep").join(labels, "rep", "left").select("digest", F.coalesce("comp", "rep").alias("comp"))
    alone = sketches.where("n_shingles = 0 OR key IS NULL").select("key", "n_shingles", F.col("key").alias("component_id"))
    return (linked.select("key", "n_shingles", "digest").join(classes, "digest")
            .select("key", "n_shingles", F.col("comp").alias("component_id")).union(alone)
            .withColumn("kept", F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)))
            .withColumnRenamed("key", key))


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each component, the one with the smallest key; columns unchanged."""
    dropped = link(docs, size, percent, key=key, text=text).where("NOT kept").select(key).distinct()
    return docs.join(dropped, key, "left_anti").select(*docs.columns)
