"""Mixes the sources of a corpus to given weights, as output shards made of fixed-length blocks.

* Each source's documents follow each other as one stream of words, cut into blocks of equal length.
* Each output shard draws how many of its slots each source fills: a multinomial draw by the sources'
  shares. Slots that a source drew beyond its target go to sources that drew too few, so totals are met exactly.
* A source's slots are numbered, and pseudorandom permutations turn the numbers into block numbers: all blocks are
  taken once before any is taken again. Slots and blocks are then joined by (source, block).

A source's target is its weight's part of the mix, but never more than ``most`` times its size; what is cut off is shared
among the others by weight. So no document is taken more than ``most`` times (a whole number).

Null texts and texts without words have size 0 and are never taken. A null source is a source of its own, the last.
Order, draws and permutations rest on hashes of keys and numbers, so a rerun gives the same mix. Rows with equal keys are
documents of their own. An empty table gives an empty mix. Other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text import let
from quarry.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
DOCS_PER_GROUP = 50_000        # documents whose places in a stream are added up together
ROUNDS = 16                    # of a permutation; each parts half of the neighbours that are left


@dataclass(frozen=True)
class Recipe:
    """Weights go to the sources in order of name and repeat; the mix has ``share`` times the words of the corpus."""

    weights: Sequence[float] = (5, 2, 1)
    share: float = 1.5
    most: int = 2
    block: int = 128           # words
    shard: int = 16_384        # blocks
    seed: int = 7


def round_keys(size: Column, *name: Column) -> Column:
    """What chooses a permutation of 0 .. size - 1: a number below ``size`` per round, from hashes of the permutation's name."""
    return F.transform(F.sequence(F.lit(1), F.lit(ROUNDS)), lambda r: F.pmod(F.xxhash64(*name, r), size))


def permuted(number: Column, size: Column, keys: Column) -> Column:
    """Where the permutation of 0 .. size - 1 given by its round keys takes ``number``.

    Each round pairs every number with another one, and a hash of the pair says whether the two change places.
    """
    def swap(x: Column, k: Column) -> Column:
        other = F.pmod(k - x, size)
        return F.when(F.xxhash64(k, F.greatest(x, other)) % 2 == 0, x).otherwise(other)
    return F.aggregate(keys, number, swap)


def streams(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(key, source, size, start): the words of every document and the place of its first one in its source's stream."""
    checkpoint_root(docs.sparkSession)
    size = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")
    sized = docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), size.alias("size")).checkpoint()
    groups = -(-sized.count() // DOCS_PER_GROUP) or 1
    sized = sized.withColumn("_group", F.pmod(F.xxhash64("key", "size"), F.lit(groups)))
    # Places within a group, then those of the groups: no task sorts a whole source.
    inside = Window.partitionBy("source", "_group").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    across = Window.partitionBy("source").orderBy("_group")
    before = (sized.groupBy("source", "_group").agg(F.sum("size").alias("_n"))
              .select(F.col("source").alias("_source"), F.col("_group").alias("_g"), (F.sum("_n").over(across) - F.col("_n")).alias("_before")))
    return (sized.withColumn("_upto", F.sum("size").over(inside))
            .join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_g")))
            .select("key", "source", "size", (F.col("_before") + F.col("_upto") - F.col("size")).alias("start")))


def targets(placed: DataFrame, recipe: Recipe) -> DataFrame:
    """One row per source: its number, words, target in words, blocks, and target in blocks."""
    by_name, by_room = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy(F.col("room") / F.col("weight"), "no")
    weights = F.array(*[F.lit(float(w)) for w in recipe.weights])
    rows = (placed.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("no", F.row_number().over(by_name) - 1)
            .withColumns({"weight": F.get(weights, F.col("no") % len(recipe.weights)), "room": F.col("source_size") * recipe.most}))
    # With the sources that run out first filled up, the rest share evenly; the level at which all fits is the greatest.
    wanted = F.sum("source_size").over(Window.partitionBy()) * recipe.share
    filled = F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("room")
    sharing = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.max("_level").over(Window.partitionBy())
    blocks = F.ceil(F.col("source_size") / recipe.block)
    return (rows.withColumn("_level", (wanted - filled) / sharing)
            .withColumn("target", F.least(F.col("room").cast("double"), F.col("weight") * level))
            .select("source", "no", "source_size", "target", blocks.alias("blocks"),
                    F.coalesce(F.round(F.try_divide("target", "source_size") * blocks), F.lit(0)).cast("long").alias("slots")))


def _in_order(rows: DataFrame, *columns: str) -> Column:
    """The few rows of a table as one array, ordered by the first column, for use in another query."""
    return rows.agg(F.sort_array(F.collect_list(F.struct(*columns)))).scalar()


def _first(items: Column, test) -> Column:
    return F.get(F.filter(items, test), F.lit(0))


def _part(k: Column, source: Column) -> Column:
    """How many of a source's first ``k`` drawn slots are given away."""
    return F.call_function("div", k * source["over"], source["drew"])


def slots(plan: DataFrame, recipe: Recipe) -> DataFrame:
    """(shard, slot, no, block): which block of which source fills each slot of the mix."""
    spark = plan.sparkSession
    total = plan.agg(F.sum("slots")).first()[0] or 0
    upto = F.sum("slots").over(Window.orderBy("no"))
    ends = _in_order(plan.select("no", upto.alias("upto")), "no", "upto")
    dice = F.pmod(F.xxhash64(F.lit(recipe.seed), "id"), F.lit(max(total, 1)))
    drawn = (spark.range(total).select((F.col("id") / recipe.shard).cast("long").alias("shard"), F.col("id").alias("slot"), dice.alias("dice"))
             .withColumn("_ends", ends)
             .select("shard", "slot", _first(F.col("_ends"), lambda e: e["upto"] > F.col("dice"))["no"].alias("no")))
    # The multinomial counts of every shard, and each source's slots in the shards before.
    counts = drawn.groupBy("shard", "no").agg(F.count(F.lit(1)).alias("_n"))
    earlier = counts.select("shard", "no", (F.sum("_n").over(Window.partitionBy("no").orderBy("shard")) - F.col("_n")).alias("_earlier"))
    numbered = (drawn.withColumn("_k", F.row_number().over(Window.partitionBy("shard", "no").orderBy("slot")) - 1)
                .join(earlier, ["shard", "no"]).select("shard", "slot", "no", (F.col("_earlier") + F.col("_k")).alias("k")))
    # What each source drew too much, and which of the slots given away each other one takes.
    drew = counts.groupBy("no").agg(F.sum("_n").alias("drew"))
    by_no = Window.orderBy("no")
    over, under = F.greatest(F.col("drew") - F.col("slots"), F.lit(0)), F.greatest(F.col("slots") - F.col("drew"), F.lit(0))
    table = _in_order(plan.join(drew, "no", "left").withColumn("drew", F.coalesce("drew", F.lit(0))).select(
        "no", "drew", "blocks", over.alias("over"), (F.sum(over).over(by_no) - over).alias("gives_from"),
        (F.sum(under).over(by_no) - under).alias("takes_from"), F.sum(under).over(by_no).alias("takes_upto"),
        F.when(F.col("blocks") > 0, round_keys(F.col("blocks"), F.lit(recipe.seed), F.col("no"))).alias("keys")),
        "no", "drew", "blocks", "over", "gives_from", "takes_from", "takes_upto", "keys")

    def place(source: Column, k: Column) -> Column:
        return F.struct(source["no"].alias("no"), permuted(k % source["blocks"], source["blocks"], source["keys"]).alias("block"))

    def fill(own: Column) -> Column:
        """The slots given away lie evenly among all that the source drew."""
        k = F.col("k")
        given = _part(k, own)
        moved = own["gives_from"] + given
        return F.when(_part(k + 1, own) == given, place(own, k - given)).otherwise(
            let(_first(F.col("_sources"), lambda m: m["takes_upto"] > moved), lambda m: place(m, m["drew"] + moved - m["takes_from"])))

    return (numbered.withColumn("_sources", table).select("shard", "slot", let(F.get("_sources", F.col("no").cast("int")), fill).alias("_b"))
            .select("shard", "slot", "_b.no", "_b.block"))


def pieces(placed: DataFrame, plan: DataFrame, recipe: Recipe) -> DataFrame:
    """(no, block, key, start, first_word, n_words): the part of each document that lies in each block."""
    b = recipe.block
    last = F.floor((F.col("start") + F.col("size") - 1) / b)
    names = plan.select(F.col("source").alias("_source"), "no")
    cut = (placed.where("size > 0").join(names, F.col("source").eqNullSafe(F.col("_source")))
           .select("no", "key", "start", "size", F.explode(F.sequence(F.floor(F.col("start") / b), last)).alias("block")))
    begin = F.greatest(F.col("block") * b, F.col("start"))
    return cut.select("no", "block", "key", "start", (begin - F.col("start")).alias("first_word"),
                      (F.least((F.col("block") + 1) * b, F.col("start") + F.col("size")) - begin).alias("n_words"))


def mix(docs: DataFrame, recipe: Recipe = Recipe(), key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: for each output shard and slot, which words of which documents stand there.

    Columns: shard, slot, source, ``key``, first_word (from 0) and n_words. A slot holds one block, with parts of one or more documents.
    """
    placed = streams(docs, key, text, source).checkpoint()
    plan = targets(placed, recipe).checkpoint()
    return (slots(plan, recipe).join(pieces(placed, plan, recipe), ["no", "block"]).join(plan.select("no", "source"), "no")
            .select("shard", "slot", "source", F.col("key").alias(key), "first_word", "n_words"))


def taken(docs: DataFrame, recipe: Recipe = Recipe(), key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Every document with its size, its source's size and target, and how many of its words the mix takes, repeats counted."""
    placed = streams(docs, key, text, source).checkpoint()
    plan = targets(placed, recipe).checkpoint()
    uses = slots(plan, recipe).groupBy("no", "block").agg(F.count(F.lit(1)).alias("uses"))
    # Number and start tell the documents of a source apart, even where keys repeat.
    found = (pieces(placed, plan, recipe).join(uses, ["no", "block"]).groupBy("no", "start").agg(F.sum(F.col("uses") * F.col("n_words")).alias("taken"))
             .select(F.col("no").alias("_no"), F.col("start").alias("_start"), "taken"))
    named = plan.select(F.col("source").alias("_source"), "no", "source_size", "target")
    return (placed.join(named, F.col("source").eqNullSafe(F.col("_source")))
            .join(found, (F.col("no") == F.col("_no")) & (F.col("start") == F.col("_start")) & (F.col("size") > 0), "left")
            .select(F.col("key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
