"""Language identification with a small convolutional network over bytes.

A text in lower case is cut into windows of a fixed number of UTF-8 bytes that
cover all of it. Filters of several widths slide over each window, the
strongest response of each filter goes to a softmax layer, and the text's language is
the one with the highest mean probability over its windows. As input is one byte
at a time, a filter is a table of weights per byte and place, and sliding it is a sum of table
look-ups.

The network is trained in numpy on a bounded sample of labelled rows. Null texts and
texts without a letter are ``und`` with score 0. Rows are predicted one by one from the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"


def windows(text: str) -> np.ndarray:
    """The bytes of a text in rows of WINDOW; the last row ends with the text, a short text is padded with zeros."""
    raw = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    if len(raw) <= WINDOW:
        return np.pad(raw, (0, WINDOW - len(raw)))[None]
    full = raw[:len(raw) // WINDOW * WINDOW].reshape(-1, WINDOW)
    return full if len(raw) % WINDOW == 0 else np.vstack([full, raw[-WINDOW:]])


class ByteCNN:
    """Multi-width filters, max pooling and softmax; ``fit`` and ``predict`` take rows of bytes."""

    def __init__(self, labels: list[str], seed: int = 3):
        self.labels = labels
        rng = np.random.default_rng(seed)
        self.params = {f"t{w}": rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.params |= {"bias": np.zeros(FILTERS * len(WIDTHS), np.float32), "out_bias": np.zeros(len(labels), np.float32),
                        "out": rng.normal(0, 0.3, (FILTERS * len(WIDTHS), len(labels))).astype(np.float32)}

    def _responses(self, rows: np.ndarray, width: int) -> np.ndarray:
        table, n = self.params[f"t{width}"], rows.shape[1] - width + 1
        total = table[0].take(rows[:, :n], axis=0)
        for j in range(1, width):
            total += table[j].take(rows[:, j:j + n], axis=0)
        return total

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.params["out"] + self.params["out_bias"]
        odds = np.exp(scores - scores.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def predict(self, rows: np.ndarray, batch: int = 64) -> np.ndarray:
        """Probability of each label for each row, batch by batch."""
        out = []
        for i in range(0, len(rows), batch):
            part = rows[i:i + batch]
            pooled = np.concatenate([self._responses(part, w).max(1) for w in WIDTHS], axis=1) + self.params["bias"]
            out.append(self._softmax(pooled))
        return np.concatenate(out)

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> None:
        """Minimise cross-entropy with Adam."""
        rng = np.random.default_rng(5)
        first = {k: np.zeros_like(v) for k, v in self.params.items()}
        second = {k: np.zeros_like(v) for k, v in self.params.items()}
        step = 0
        for _ in range(epochs):
            for ids in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
                step += 1
                for k, g in self._gradients(rows[ids], labels[ids]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.params[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def _gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        n, columns = len(rows), np.arange(FILTERS)
        best, pooled = {}, []
        for w in WIDTHS:
            responses = self._responses(rows, w)
            best[w] = responses.argmax(1)
            pooled.append(np.take_along_axis(responses, best[w][:, None], 1)[:, 0])
        raw = np.concatenate(pooled, axis=1) + self.params["bias"]
        off = self._softmax(raw)
        off[np.arange(n), labels] -= 1
        off /= n
        back = (off @ self.params["out"].T) * (raw > 0)
        grads = {"out": np.maximum(raw, 0).T @ off, "out_bias": off.sum(0), "bias": back.sum(0)}
        for k, w in enumerate(WIDTHS):
            g = np.zeros_like(self.params[f"t{w}"])
            for j in range(w):
                np.add.at(g[j], (np.take_along_axis(rows, best[w] + j, 1), columns[None]), back[:, k * FILTERS:(k + 1) * FILTERS])
            grads[f"t{w}"] = g
        return grads


def train(labelled: DataFrame, text: str = "text", label: str = "lang", per_label: int = 800) -> ByteCNN:
    """Fit a network on about ``per_label`` rows of each label, one window of bytes from each.

    Rows are chosen by a hash of the text, and windows start at a place that depends on it
    too, so repeated runs see the same sample; only the windows reach the Spark driver.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull() & (F.length(text) > 0))
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return ByteCNN([UNKNOWN])
    share = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, per_label / n)))])
    pick = F.pmod(F.xxhash64(F.lit(11), text), F.lit(1_000_000)) < share[F.col(label)] * 1_000_000
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - WINDOW, F.lit(1))).cast("int") + 1
    sample = rows.where(pick).select(label, F.substring(F.col(text), start, F.lit(WINDOW))).orderBy(label, F.xxhash64(text)).collect()
    model = ByteCNN(sorted(counts))
    if sample:
        place = {k: i for i, k in enumerate(model.labels)}
        model.fit(np.vstack([windows(r[1])[:1] for r in sample]), np.array([place[r[0]] for r in sample]))
    return model


def identify(docs: DataFrame, model: ByteCNN, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every whole text: key, lang_pred, score (mean probability over the text's windows)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)[key]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = shared.value
        for batch in batches:
            texts = [t if t and any(map(str.isalpha, t)) else "" for t in batch["text"]]
            for a, b in slices([len(t) for t in texts], 500_000):
                rows = [windows(t) for t in texts[a:b]]
                starts = np.cumsum([0, *map(len, rows)])[:-1]
                mean = np.add.reduceat(net.predict(np.vstack(rows)), starts, axis=0) / np.array([[len(r)] for r in rows])
                known = np.array([bool(t) for t in texts[a:b]])
                yield pd.DataFrame({"key": batch["key"].iloc[a:b].array,
                                    "lang_pred": np.where(known, np.array(net.labels, dtype=object)[mean.argmax(1)], UNKNOWN),
                                    "score": np.where(known, np.minimum(mean.max(1), 1.0), 0.0)})

    # Keys travel as text: pandas turns integers into floats where one is null.
    return (docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
            .mapInPandas(run, "key string, lang_pred string, score double")
            .select(F.col("key").cast(kind).alias(key), "lang_pred", "score"))


def held_out(key: str = "doc_id"):
    """True for the third of all documents that training never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))
