"""Removal of word passages that a document with a smaller key holds too, by recompression.

A window is ``length`` consecutive words; every word of a window whose words also follow each
other in a document with a smaller key is removed. Hashing all windows would shuffle as
many rows as the corpus has words, so windows are first narrowed down:

* Recompression gives equal passages equal symbols. Words are named by their hash. Each
  round lets every symbol be a left or a right one by a bit of its name, and merges a left symbol with
  a right one after it into a new symbol named by the pair. Runs of one repeated word stay as they
  are, as boundaries. Names depend on nothing but the words below, so they agree across
  all tasks, and away from its ends an equal passage is cut at the same places everywhere.
* After r rounds symbols span at most 2^r words, and whether one starts at a word depends on
  2^r words before and 2^(r-1) after it. So each window of 2.5 * 2^r words or more has a
  cut that only its own words decide, with its surroundings inside the window. The hash of those
  surroundings is an anchor; equal windows share an anchor.
* Anchors found in two documents reveal candidates, and only their windows are compared by 64-bit
  hashes; a window is repeated if the smallest key that holds it is smaller than the own one.

Both steps send packed arrays, dealt by hash. Within a slice of documents, what several of
them share is settled at once and sent on for one of them only, so a passage in a third of all
documents gives each task one entry per slice. What is found goes back packed by groups of keys, then by key.

Null and empty texts have no words. Texts that lose nothing stay as they are, white space included.
Rows with equal keys never remove words from each other. Rows with a null key are left as they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shingles import hash_runs, hash_words, mix
from quarry.llm.text import slices

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PAIR = np.uint64(0xD6E8FEB86659FD93)
CHARS_PER_PART = 20_000_000


def rounds_for(length: int) -> int:
    """The most rounds after which every window of ``length`` words still has a cut of its own."""
    return max(int(np.log2(length / 2.5)), 0)


def cuts(words: np.ndarray, document: np.ndarray, rounds: int) -> np.ndarray:
    """Places where a symbol starts after ``rounds`` of pair merging; documents never merge with each other."""
    start, name = np.arange(len(words)), words
    same = (words[1:] == words[:-1]) & (document[1:] == document[:-1])
    fixed = np.append(False, same) | np.append(same, False)
    for r in range(rounds):
        right = (mix(name + np.uint64(r)) >> np.uint64(63)).astype(bool)
        joined = ~right[:-1] & right[1:] & ~fixed[:-1] & ~fixed[1:] & (document[start[1:]] == document[start[:-1]])
        name = name.copy()
        name[:-1][joined] = mix(name[:-1][joined] * _PAIR + name[1:][joined])
        left = np.append(True, ~joined)
        start, name, fixed = start[left], name[left], fixed[left]
    return start


def anchors(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(document, place, hash) of each anchor, where place is its first word, and how many words it spans."""
    rounds = rounds_for(length)
    before = 2 ** rounds
    span = length - before + 1                  # a cut at place before .. 2 * before - 1 of a window fits with its surroundings
    document, ends = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts)
    first = cuts(words, document, rounds) - before
    first = first[first >= 0]
    owner = document[first + before]
    first, owner = (x[(first >= (ends - counts)[owner]) & (first + span <= ends[owner])] for x in (first, owner))
    return owner, first, hash_runs(words, span)[first], span


def _packed(keys: np.ndarray, hashes: np.ndarray, settled: np.ndarray, parts: int, kind: type, seed: int) -> pd.DataFrame:
    """Rows of packed (key, hash) arrays: open ones dealt by hash, settled ones anywhere."""
    rows = []
    part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part[~settled], kind="stable")
    own, at = part[~settled][order], np.flatnonzero(~settled)[order]
    for ids in np.split(at, np.flatnonzero(np.diff(own)) + 1) if len(at) else []:
        rows.append((int(part[ids[0]]), False, keys[ids].tobytes(), hashes[ids].astype(kind).tobytes()))
    if settled.any():
        rows.append((seed % parts, True, keys[settled].tobytes(), hashes[settled].astype(kind).tobytes()))
    return pd.DataFrame(rows, columns=["part", "settled", "keys", "hashes"])


def _first_of_equal(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (hash, key) pairs in order; which come first for their hash; which have another key beside them."""
    order = np.lexsort((keys, hashes))
    keys, hashes = keys[order], hashes[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (hashes[1:] != hashes[:-1]))[:len(keys)]
    keys, hashes = keys[new], hashes[new]
    first = np.append(True, hashes[1:] != hashes[:-1])[:len(keys)]
    return keys, hashes, first, ~first | np.append(~first[1:], False)[:len(keys)]


def _gather(kind: type, later_only: bool, groups: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Per part: the hashes that each key shares with another key, or with a smaller one only, in one row for each group of keys."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        done = rows["settled"].to_numpy(dtype=bool)
        keys, hashes = ([np.frombuffer(b"".join(rows[c][m]), t) for m in (done, ~done)] for c, t in (("keys", np.int64), ("hashes", kind)))
        k, h, first, shared = _first_of_equal(keys[1], hashes[1])
        pick = ~first if later_only else shared
        k, h = np.concatenate([keys[0], k[pick]]), np.concatenate([hashes[0], h[pick]])
        group = (mix(k.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
        return pd.DataFrame([(g, k[i].tobytes(), h[i].tobytes()) for g, i in _by_value(group)], columns=["group", "keys", "hashes"])
    return run


def _by_value(values: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each distinct value with the places where it stands."""
    order = np.argsort(values, kind="stable")
    at = np.flatnonzero(np.append(True, np.diff(values[order]) != 0)[:len(order)])
    return [(int(values[i[0]]), i) for i in np.split(order, at[1:])] if len(at) else []


def _per_key(kind: type) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Per group of keys: one row for each key, with all its hashes."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        keys, hashes = np.frombuffer(b"".join(rows["keys"]), np.int64), np.frombuffer(b"".join(rows["hashes"]), kind)
        return pd.DataFrame([(k, hashes[i].tobytes()) for k, i in _by_value(keys)], columns=["key", "known"])
    return run


def _strip(text: str, removed: np.ndarray) -> str:
    """The text without its removed words and the white space after each of them."""
    out, at = [], 0
    spans = [m.span() for m in _WORD.finditer(text)]
    for i, gone in enumerate(removed):
        if gone:
            out.append(text[at:spans[i][0]])
            at = spans[i + 1][0] if i + 1 < len(spans) else len(text)
    return "".join([*out, text[at:]])


def drop_repeated_passages(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace ``text`` by what is left of it, and add ``n_words`` (before) and ``n_removed``."""
    rows, chars = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length(text)), F.lit(0))).first()
    # A part is held whole by a task, so parts grow in number, not in size. With as many groups of keys as this leaves,
    # parts send no more rows than there are documents, however many parts there are.
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), chars // CHARS_PER_PART)
    groups = max(rows // parts, 1)
    packed, grouped = "part int, settled boolean, keys binary, hashes binary", "group bigint, keys binary, hashes binary"
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def read(batch: pd.DataFrame, columns: tuple[str, ...]) -> Iterator[tuple]:
        """Slices of a batch: the wanted columns, then word hashes and counts."""
        for a, b in slices([len(t or "") for t in batch["text"]], 1_000_000):
            part = batch.iloc[a:b]
            yield *(part[c].to_numpy() for c in columns), *hash_words([(t or "").encode() for t in part["text"]])

    def send_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, words, counts in read(batch, ("key",)):
                owner, _, hashes, _ = anchors(words, counts, length)
                k, h, first, shared = _first_of_equal(keys[owner], hashes)
                yield _packed(k, h, shared, parts, np.uint32, int(keys[0]))
                if (shared & first).any():
                    yield _packed(k[shared & first], h[shared & first], np.zeros((shared & first).sum(), bool), parts, np.uint32, 0)

    def send_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, known, words, counts in read(batch[batch["known"].notna()], ("key", "known")):
                owner, place, hashes, span = anchors(words, counts, length)
                short = hashes.astype(np.uint32)
                edges, ends = np.searchsorted(owner, np.arange(len(keys) + 1)), np.cumsum(counts)
                hit = np.concatenate([np.isin(short[a:b], np.frombuffer(k, np.uint32))
                                      for a, b, k in zip(edges, edges[1:], known, strict=False)])
                # All windows around an anchor that was found elsewhere too.
                starts = (place[hit, None] - np.arange(length - span + 1)).ravel()
                own = np.repeat(owner[hit], length - span + 1)
                fits = (starts >= (ends - counts)[own]) & (starts + length <= ends[own])
                k, h, first, _ = _first_of_equal(keys[own[fits]], hash_runs(words, length)[starts[fits]])
                if len(k):
                    yield _packed(k, h, ~first, parts, np.uint64, int(keys[0]))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, removed, left = [], [], []
            for texts, known, words, counts in read(batch, ("text", "known")):
                windows, ends = hash_runs(words, length), np.cumsum(counts)
                for t, k, end, n in zip(texts, known, ends, counts, strict=True):
                    gone = np.zeros(n, bool)
                    if k is not None and n >= length:
                        again = np.isin(windows[end - n:end - length + 1], np.frombuffer(k, np.uint64))
                        depth = np.zeros(n + 1, int)
                        depth[:len(again)] += again
                        depth[length:length + len(again)] -= again
                        gone = np.cumsum(depth)[:n] > 0
                    sizes.append(n)
                    removed.append(gone.sum())
                    left.append(_strip(t, gone) if gone.any() else t)
            yield batch.drop(columns=["known", "text"]).assign(text=left, n_words=sizes, n_removed=removed)

    def shared(rows: DataFrame, kind: type, later_only: bool) -> DataFrame:
        return (rows.groupBy("part").applyInPandas(_gather(kind, later_only, groups), grouped)
                .groupBy("group").applyInPandas(_per_key(kind), "key bigint, known binary"))

    anchored = source.where("key IS NOT NULL").mapInPandas(send_anchors, packed)
    # A left join without a filter, as the last one: both then use one shuffle of the texts.
    candidates = (source.join(shared(anchored, np.uint32, False), "key", "left")
                  .withColumn("key", F.coalesce("key", F.lit(0))))
    repeated = shared(candidates.mapInPandas(send_windows, packed), np.uint64, True)
    out = source.join(repeated, "key", "left")
    rest = [c for c in docs.columns if c not in (key, text, "n_words", "n_removed")]
    if rest:
        out = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.struct(*rest).alias("rest"))
               .join(repeated, "key", "left"))
    # Keys travel as text: pandas turns integers into floats where one is null.
    out = out.withColumn("key", F.col("key").cast("string"))
    kept = out.mapInPandas(remove, ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in out.schema if f.name not in ("known", "text")]
                                             + ["text string", "n_words bigint", "n_removed bigint"]))
    own = {key: F.col("key").cast(dict(docs.dtypes)[key]), text: F.col("text")}
    return kept.select(*[(own[c] if c in own else F.col(f"rest.`{c}`")).alias(c)
                         for c in docs.columns if c in own or c in rest], "n_words", "n_removed")
