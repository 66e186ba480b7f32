"""Homomorphic document fingerprints: sums of wide vectors hashed from paragraphs.

A paragraph (a line of the text) is hashed into a vector of counters; the
fingerprint of a text is the sum of its paragraphs' vectors, counter by
counter, modulo a power of two. So the order of paragraphs doesn't matter, and a
paragraph is inserted or deleted by adding or subtracting its vector
(``combine``), without reading the rest of the text.

The vector has two parts. Four counters modulo 2^62 sum hashes of the whole
paragraph and decide equality. 256 further counters hold how many runs of words hash
to each: from every word of a paragraph, one run goes on for eight words or to the
paragraph's end, so a changed word changes only the runs that hold it. Two texts
that share runs have correlated counters, which gives their ``likeness``: an
estimate of the cosine between their collections of runs (standard error about
0.06), cut to 0..1 and exactly 1 for equal fingerprints.

Null texts count as empty: one empty paragraph and no runs. An empty text is
like only texts with an equal fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text import let

SEEDS = 4                      # hashes per paragraph
WIDE = (1 << 62) - 1
COUNTERS = 256
WORD = "[^\\x20\\x09-\\x0D]+"


def _hashes(piece: Column) -> Column:
    return F.array(*[F.xxhash64(F.lit(s), piece) for s in range(SEEDS)])


def _runs(paragraph: Column) -> Column:
    """For the run of up to eight words from every word on, twice the number of its counter."""
    return let(F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0)), lambda words: F.transform(
        words, lambda _, i: F.xxhash64(F.slice(words, i + 1, F.lit(8))).bitwiseAND(F.lit(2 * COUNTERS - 2))))


def _count(doubled: Column) -> Column:
    """How many runs fall to each counter.

    They are sorted with a mark (an odd number) after each counter's runs; the distances between marks are the counts.
    """
    marks = F.sequence(F.lit(1).cast("long"), F.lit(2 * COUNTERS - 1).cast("long"), F.lit(2).cast("long"))
    places = F.filter(F.transform(F.sort_array(F.concat(doubled, marks)), lambda x, i: F.when(x.bitwiseAND(F.lit(1)) == 1, i)),
                      lambda i: i.isNotNull())
    return let(places, lambda p: F.zip_with(p, F.slice(F.concat(F.array(F.lit(-1)), p), 1, COUNTERS), lambda x, before: x - before - 1))


def fingerprint(text: Column) -> Column:
    """struct(whole: 4 longs, runs: 256 counts) of a text."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    whole = F.aggregate(F.transform(paragraphs, _hashes), F.array(*[F.lit(0).cast("long")] * SEEDS),
                        lambda acc, h: F.array(*[(acc[s] + h[s].bitwiseAND(F.lit(WIDE))).bitwiseAND(F.lit(WIDE))
                                                 for s in range(SEEDS)]))
    return F.struct(whole.alias("whole"), _count(F.flatten(F.transform(paragraphs, _runs))).alias("runs"))


def combine(one: Column, other: Column, sign: int = 1) -> Column:
    """Fingerprint of the paragraphs of ``one`` with those of ``other`` inserted (sign 1) or deleted (sign -1).

    Deleting from ``whole`` adds the complement: WIDE - x + 1 in every counter.
    """
    def whole(x: Column, y: Column) -> Column:
        return (x + (y if sign > 0 else (F.lit(WIDE) - y + 1).bitwiseAND(F.lit(WIDE)))).bitwiseAND(F.lit(WIDE))
    return F.struct(F.zip_with(one["whole"], other["whole"], whole).alias("whole"),
                    F.zip_with(one["runs"], other["runs"], lambda x, y: x + sign * y).alias("runs"))


def likeness(one: Column, other: Column) -> Column:
    """Estimated cosine of two texts' runs, from their fingerprints alone; 0 to 1.

    Different runs meet in a counter by chance, as often as their numbers lead to expect; taking the mean off every
    counter takes these meetings off the products.
    """
    def dot(a: Column, b: Column) -> Column:
        """Product of two texts' counters, each less its mean, times COUNTERS."""
        products = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda t, x: t + x)
        return COUNTERS * products - total(a) * total(b)

    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0.0), lambda t, x: t + x)

    def cosine(a: Column, b: Column) -> Column:
        norm = F.sqrt(dot(a, a) * dot(b, b))
        return F.when(norm > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(a, b) / norm))).otherwise(0.0)

    return F.when(digest(one) == digest(other), F.lit(1.0)).otherwise(
        let(F.array(one["runs"], other["runs"]), lambda runs: cosine(runs[0], runs[1])))


def digest(print_: Column) -> Column:
    """A fingerprint as short text, equal for equal fingerprints."""
    return F.sha2(F.concat_ws(",", F.transform(F.concat(print_["whole"], print_["runs"]), lambda x: x.cast("string"))), 256)


def with_next(docs: DataFrame, key: str, columns: list[str], tie: str, parts: int | None = None) -> DataFrame:
    """Add ``next``: a struct of ``columns`` from the row that follows in ascending ``key``; the last row gets the first.

    Rows are dealt into ranges of ``key`` cut at its quantiles, one shuffle in
    all, and each range also receives a copy of the row that follows its end.
    Rows with equal keys follow each other in the order of the hash of ``tie``;
    null keys come first.
    """
    parts = parts or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile(key, [i / parts for i in range(1, parts)], 0.2 / parts)
    cuts = sorted({int(c) for c in cuts})
    group = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>"), lambda c: c <= F.col(key)))
    rows = docs.withColumns({"_range": F.when(F.col(key).isNull(), F.lit(0)).otherwise(group) if cuts else F.lit(0),
                             "_tie": F.xxhash64(tie)})
    # The first row of each range, at most one per cut: it follows the last row of the range before it.
    firsts = sorted(rows.groupBy("_range").agg(F.min(F.struct(key, "_tie")).alias("f")).collect(), key=lambda r: r["_range"])
    if not firsts:
        return docs.withColumn("next", F.lit(None).cast(docs.select(F.struct(*columns)).schema[0].dataType))
    goes = [(r["_range"], firsts[i - 1]["_range"], r["f"][key], r["f"]["_tie"]) for i, r in enumerate(firsts)]
    goes = docs.sparkSession.createDataFrame(goes, "_from int, _to int, _key bigint, _first bigint")
    copies = (rows.join(F.broadcast(goes), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_tie") == F.col("_first")))
              .dropDuplicates(["_from"]).withColumn("_range", F.col("_to")).select(*rows.columns, F.lit(True).alias("_copy")))
    order = Window.partitionBy("_range").orderBy("_copy", F.col(key).asc_nulls_first(), "_tie")
    return (rows.withColumn("_copy", F.lit(False)).unionByName(copies)
            .withColumn("next", F.lead(F.struct(*columns)).over(order))
            .where(~F.col("_copy")).drop("_range", "_tie", "_copy"))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and an edited text, whose second half comes from the next document.

    The last floor(n / 2) code points are replaced by the first as many of the
    next document (all of it if it is shorter). Returns the key, ``n_chars``, ``edited``
    (the text), both fingerprints, ``near_edited`` and ``near_next``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    own = docs.select(F.col(key).cast("long").alias("key"), body.alias("text")).withColumn("print", fingerprint(F.col("text")))
    n = F.length("text")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - F.floor(n / 2).cast("int")),
                      F.substring(F.col("next.text"), F.lit(1), F.floor(n / 2).cast("int")))
    return (with_next(own, "key", ["text", "print"], tie="text")
            .select("key", n.cast("long").alias("n_chars"), "print", F.col("next.print").alias("_next"), edited.alias("edited"))
            # The condition always holds; a bare struct would be taken apart and computed again at each use.
            .withColumn("edited_print", F.when(F.col("edited").isNotNull(), fingerprint(F.col("edited"))))
            .select(F.col("key").alias(key), "n_chars", "edited", "print", "edited_print",
                    likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                    likeness(F.col("print"), F.col("_next")).alias("near_next")))
