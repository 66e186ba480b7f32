"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Components are rounded down to whole multiples of 1/scale, so every score is an exact integer inner product and all
tasks agree on it.

* Anchors and rows are dealt into blocks of bounded size, and each pair of blocks is one group. So the work is spread evenly
  whatever the labels are, and no task holds more than two blocks.
* Inside a group, scores come from packed products. The components of several rows, shifted so that none
  is negative, stand in separate fields of one wide integer. Multiplying it by an anchor's component multiplies all of
  them at once, and the sums over all components are unpacked into exact scores. Fields are as wide as the largest possible sum. Wide integers
  are held in doubles, which are exact up to 2^53 and multiply fastest; sums beyond that use Python's integers.
* The first pass finds positives, the second one negatives below each positive's score. Blocks send only their best rows.

Rows with a null key, label or vector, or with a null or non-finite component, take no part. Neither do vectors whose rounded
components or length pass 2^31, as scores might not fit 64 bits. Of rows with equal keys the smallest by label, then
vector, counts. Shorter vectors count as filled up with zeros. Equal scores go by the smaller key. An anchor without a positive, or with none in range,
gives no rows, and so does an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

EXACT = 53                      # bits of an integer that a double holds exactly
ROWS_PER_BLOCK = 65_536
ANCHORS_PER_BLOCK = 16_384
SCORES_AT_ONCE = 1 << 22


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all rows, both integer matrices with a vector per line."""
    size = rows.shape[1]
    low_a, low_r = (min(int(x.min(initial=0)), 0) for x in (anchors, rows))
    high_a, high_r = (max(int(x.max(initial=0)), 0) for x in (anchors, rows))
    most = (high_a - low_a) * (high_r - low_r) * size          # also bounds every term of the correction below
    width = max(most.bit_length(), 1)
    fields = max(EXACT // width, 1)
    kind = np.float64 if width <= EXACT else object
    a = (anchors - low_a).astype(kind)
    r = np.vstack([rows - low_r, np.zeros((-len(rows) % fields, size), np.int64)]).astype(kind).reshape(fields, -1, size)
    sums = a @ sum(r[f] * 2 ** (width * f) for f in range(fields)).T
    unpacked = []
    for f in range(fields - 1, 0, -1):
        unpacked.append(np.floor(sums * 0.5 ** (width * f)))
        sums = sums - unpacked[-1] * 2.0 ** (width * f)
    scores = np.concatenate([sums, *unpacked[::-1]], axis=1)[:, :len(rows)]
    # The sum over (a - low_a)(r - low_r) is that over a r, less the shifts' share.
    scores += low_a * (rows - low_r).astype(kind).sum(axis=1) + low_r * anchors.astype(kind).sum(axis=1)[:, None]
    return scores.astype(np.int64)


def _vectors(table: pa.Table, size: int) -> np.ndarray:
    column = table["vector"].combine_chunks()
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _scored(anchors: pa.Table, rows: pa.Table, pick: Callable, schema: pa.Schema) -> pa.Table:
    """``pick``'s finds for every slice of anchors against all rows of a block, which are sorted by key."""
    if not len(anchors) or not len(rows):
        return schema.empty_table()
    rows = rows.sort_by("key")
    size = max(int(t["vector"].combine_chunks().value_lengths().to_numpy().max()) for t in (anchors, rows))
    a, r = _vectors(anchors, size), _vectors(rows, size)
    keys, labels = (rows[c].to_numpy() for c in ("key", "label"))
    step, found = max(SCORES_AT_ONCE // len(rows), 1), []
    for i in range(0, len(anchors), step):
        part = anchors.slice(i, step)
        same = part["label"].to_numpy()[:, None] == labels
        found.append(pick(part, keys, same, packed_scores(a[i:i + step], r)))
    return pa.Table.from_arrays([np.concatenate(c) for c in zip(*found, strict=True)], schema=schema)


def _best(scores: np.ndarray, usable: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, column) of the ``count`` greatest usable scores of each line; equal ones from the left."""
    if scores.shape[1] > 8 * count:                # a cheap bound first: the count-th greatest score of the line
        held = np.where(usable, scores, np.iinfo(np.int64).min)
        usable = usable & (scores >= np.partition(held, -count, axis=1)[:, -count, None])
    line, column = np.nonzero(usable)
    order = np.lexsort((column, -scores[line, column], line))
    line, column = line[order], column[order]
    place = np.arange(len(line)) - np.searchsorted(line, line)
    return line[place < count], column[place < count]


def _top_rows(table: DataFrame, by: list[str], score: str, key: str, count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), key)
    return table.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def rounded(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """(key, label, vector) of the rows that take part, each key once, components as integers."""
    plain = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < 2.0 ** 31 / scale))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return (vectors.where(plain & F.col(key).isNotNull() & F.col(label).isNotNull())
            .select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), whole.alias("vector"))
            .where(length < 2.0 ** 62).groupBy("key").agg(F.min(F.struct("label", "vector")).alias("row")).select("key", "row.label", "row.vector"))


def mine(vectors: DataFrame, anchor: Callable[[Column], Column], key: str = "vec_id", vector: str = "embedding", label: str = "label",
         scale: int = 256, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives that score ``percent`` to 100 percent of it.

    ``anchor`` tells from the key which rows are anchors. Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = rounded(vectors, key, vector, label, scale).checkpoint()
    anchors = rows.where(anchor(F.col("key")))
    # At least as many blocks as there are tasks, so that small tables are spread too.
    row_blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_PER_BLOCK))
    anchor_blocks = max(-(-anchors.count() // ANCHORS_PER_BLOCK), 1)
    hashed = lambda blocks, salt: F.pmod(F.xxhash64("key", F.lit(salt)), F.lit(blocks).cast("long"))
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    dealt = rows.withColumns({"i": each(anchor_blocks), "j": hashed(row_blocks, 1)}).groupBy("i", "j")

    def meet(some: DataFrame, pick: Callable, columns: list[str]) -> DataFrame:
        """What ``pick`` finds for every block of ``some`` anchors in every block of rows."""
        schema = pa.schema([(c, pa.int64()) for c in columns])
        # No value is null. Yet dropna() needs every column: where a later step needs fewer, Spark also leaves out columns that ``pick`` reads.
        return (some.withColumns({"i": hashed(anchor_blocks, 2), "j": each(row_blocks)}).groupBy("i", "j").cogroup(dealt)
                .applyInArrow(lambda a, r: _scored(a, r, pick, schema), ", ".join(f"{c} bigint" for c in columns)).dropna())

    def pick_positives(part: pa.Table, keys: np.ndarray, same: np.ndarray, scores: np.ndarray) -> tuple:
        own = part["key"].to_numpy()
        line, column = _best(scores, same & (own[:, None] != keys), positives)
        return own[line], keys[column], scores[line, column]

    def pick_negatives(part: pa.Table, keys: np.ndarray, same: np.ndarray, scores: np.ndarray) -> tuple:
        own, wanted = part["key"].to_numpy(), part["positives"].combine_chunks()
        sizes = wanted.value_lengths().to_numpy()
        ids, highs = (wanted.flatten().field(c).to_numpy() for c in ("id", "score"))
        lows = np.array([-(-percent * int(h) // 100) for h in highs])
        out = []
        for n in range(int(sizes.max(initial=0))):             # the n-th positive of every anchor that has one
            line = np.flatnonzero(sizes > n)
            at = (np.cumsum(sizes) - sizes + n)[line]
            score = scores[line]
            k, column = _best(score, ~same[line] & (score <= highs[at, None]) & (score >= lows[at, None]), negatives)
            out.append((own[line[k]], ids[at[k]], highs[at[k]], keys[column], score[k, column]))
        return tuple(np.concatenate(c) for c in zip(*out, strict=True))

    pair, more = ["anchor_id", "positive_id", "positive_score"], ["negative_id", "negative_score"]
    near = _top_rows(meet(anchors, pick_positives, pair), ["anchor_id"], "positive_score", "positive_id", positives)
    lists = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    known = anchors.join(lists, F.col("key") == F.col("anchor_id")).drop("anchor_id").checkpoint()
    found = _top_rows(meet(known, pick_negatives, pair + more), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
