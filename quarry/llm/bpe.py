"""Byte-pair encoding and decoding with numpy, for vocabularies with word ends.

``WordBPE`` reads a tokenizer file whose text is brought to NFC and lower case, split
into words, digits and marks, and encoded by merges over byte symbols, the
last symbol of a word carrying ``</w>``. Encoding and decoding give what the
tokenizer file's own library gives.

New words are encoded together: the symbols of all of them lie in one flat
array; each round finds the lowest rank of each word, merges those pairs at once, and
looks up the pairs that this made by binary search in the sorted pair keys.
Recently used words, and stretches between white space, are remembered up to a fixed number.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import slices

END = "</w>"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Unicode white space without the four ASCII separators that str.split() would also cut at.
SPACE = regex.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = regex.compile("[\x1c-\x1f]")
REMEMBERED = 300_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if visible in Latin-1, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class Recent:
    """What was found for recently used strings; forgotten once ``REMEMBERED`` others have come since their last use."""

    def __init__(self):
        self.known: dict[str, tuple[str, str, int]] = {}
        self.before: dict[str, tuple[str, str, int]] = {}

    def new(self, strings: Iterable[str]) -> list[str]:
        """Those of ``strings`` that ``known`` must still get, each once; it holds all others until the next call."""
        if len(self.known) > REMEMBERED:
            self.known, self.before = {}, self.known
        fresh = set(filterfalse(self.known.__contains__, strings))
        again = fresh & self.before.keys()
        self.known.update((s, self.before[s]) for s in again)
        return list(fresh - again)


class WordBPE:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model = parts["model"]
        vocab = model["vocab"]
        self.size = max(vocab.values()) + 1
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        self.decimals = {i: str(i) for i in self.tokens}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], dtype=np.int64)
        self.last = np.array([vocab[s + END] for s in symbols], dtype=np.int64)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.units, self.words = Recent(), Recent()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; the number of merges where there is none."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], len(self.merged))

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in order, merged side by side, and where each word's end."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        ids, word = self.inner[raw], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        ids[ends] = self.last[raw[ends]]
        done_ids, done_word, none = [], [], len(self.merged)
        # The rank at each place is that of the pair which starts there; no pair reaches into the next word.
        rank = np.append(self._ranks(ids[:-1], ids[1:]), none)
        rank[ends] = none
        while len(ids):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.append(starts, len(ids)))
            active = np.repeat(best < none, lengths)
            done_ids.append(ids[~active])
            done_word.append(word[~active])
            # Of overlapping pairs (a a a) take every second one, from the left.
            places = np.flatnonzero((rank == np.repeat(best, lengths)) & active)
            run = np.flatnonzero(np.append(True, np.diff(places) != 1)) if len(places) else places
            offset = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places)))) if len(places) else places
            places = places[offset % 2 == 0]
            ids[places] = self.merged[rank[places]]
            active[places + 1] = False
            # Only pairs with a merged symbol have another rank now.
            merged = np.zeros(len(ids), dtype=bool)
            merged[places] = True
            ids, word, rank, merged = ids[active], word[active], rank[active], merged[active]
            renewed = np.flatnonzero(merged | np.append(merged[1:], False))
            following = np.minimum(renewed + 1, len(ids) - 1)
            rank[renewed] = np.where((following > renewed) & (word[following] == word[renewed]), self._ranks(ids[renewed], ids[following]), none)
        ids, word = np.concatenate(done_ids or [ids]), np.concatenate(done_word or [word])
        # A finished word's symbols were put aside together and in order.
        return ids[np.argsort(word, kind="stable")], np.cumsum(np.bincount(word, minlength=len(words)))

    def decode(self, ids: Sequence[int]) -> str:
        """The tokens of ``ids``, special ones included, joined by spaces."""
        return " ".join([self.tokens[i] for i in ids])

    def _units(self, text: str) -> list[str]:
        """Stretches without white space, and special tokens; no token reaches beyond one."""
        parts = self.split_special.split(text) if self.split_special and "<|" in text else [text]
        out: list[str] = []
        for part in parts:
            if part in self.special:
                out.append(part)
            elif SEPARATORS.search(part):
                out += [u for u in SPACE.split(part) if u]
            else:
                out += part.split()
        return out

    def _learn_words(self, words: list[str]) -> None:
        """Encode and decode words that aren't remembered yet."""
        if not words:
            return
        ids, ends = self.encode_words([w.encode() for w in words])
        ids, start = ids.tolist(), 0
        decimals, tokens = [self.decimals[i] for i in ids], [self.tokens[i] for i in ids]
        for w, end in zip(words, ends.tolist(), strict=True):
            self.words.known[w] = (" ".join(decimals[start:end]), " ".join(tokens[start:end]), end - start)
            start = end

    def _learn(self, units: list[str]) -> None:
        """Encode and decode units that aren't remembered yet."""
        plain = [u for u in units if u not in self.special]
        # Units hold no line feed, and no character composes with one, so all are normalized in one text.
        lower = unicodedata.normalize("NFC", "\n".join(plain)).replace("Σ", "σ").lower().split("\n") if plain else []
        pieces = [[t] if t.isascii() and t.isalpha() else PIECES.findall(t) for t in lower]
        self._learn_words(self.words.new(chain.from_iterable(pieces)))
        known = self.words.known
        for u, ps in zip(plain, pieces, strict=True):
            self.units.known[u] = known[ps[0]] if len(ps) == 1 else _joined([known[p] for p in ps])
        for u in set(units) & self.special.keys():
            self.units.known[u] = (self.decimals[self.special[u]], self.decode([self.special[u]]), 1)

    def round_trip(self, texts: Sequence[str]) -> Iterator[tuple[str, str, int]]:
        """Per text: its ids as text joined by spaces, the decoded text, and the number of ids."""
        split = [self._units(t) for t in texts]
        self._learn(self.units.new(chain.from_iterable(split)))
        for units in split:
            yield _joined([x for x in map(self.units.known.__getitem__, units) if x[2]])


def _joined(found: list[tuple[str, str, int]]) -> tuple[str, str, int]:
    return " ".join([x[0] for x in found]), " ".join([x[1] for x in found]), sum([x[2] for x in found])


@lru_cache(maxsize=1)
def model_for(spec: str) -> WordBPE:
    """The model of this Python worker, which keeps what it remembers from task to task."""
    return WordBPE(spec)


def encode_and_decode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                      digests: bool = False) -> DataFrame:
    """Token ids and decoded text of every document: key, n_tokens, ids, decoded.

    ``tokenizer`` is the path of the tokenizer file, read on the driver. With
    ``digests`` the last two columns hold SHA-256 digests (of the decimal ids joined by
    spaces, and of the decoded text), which keeps wide results out of the output.
    A null or empty text has no tokens and decodes to an empty text.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = dict(docs.dtypes)[key]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib
        model = model_for(spec.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for a, b in slices([len(t) for t in texts], 1_000_000):
                rows = []
                for ids, decoded, n in model.round_trip(texts[a:b]):
                    if digests:
                        rows.append((n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
                    else:
                        rows.append((n, [int(i) for i in ids.split()], decoded))
                yield pd.DataFrame({"key": batch["key"].iloc[a:b].array, "n_tokens": [r[0] for r in rows],
                                    "ids": [r[1] for r in rows], "decoded": [r[2] for r in rows]})

    ids = "string" if digests else "array<int>"
    # Keys travel as text: pandas turns integers into floats where one is null.
    out = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text")).mapInPandas(
        run, f"key string, n_tokens bigint, ids {ids}, decoded string")
    return out.select(F.col("key").cast(kind).alias(key), "n_tokens", "ids", "decoded")
