"""Hashes of words and word runs in numpy, for whole batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in a row, and how many words each text has.

    ``bytes.split`` cuts at exactly the six ASCII white-space characters.
    """
    split = [t.split() for t in texts]
    counts = np.array([len(w) for w in split], dtype=np.int64)
    words = np.empty(int(counts.sum()), dtype=object)
    words[:] = [w for ws in split for w in ws]
    return pd.util.hash_array(words, categorize=False) if len(words) else np.empty(0, np.uint64), counts


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on, as far as a full run fits."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _STEP + words[k:k + n]
    return mix(total)
