"""Quality rules applied as a short-circuit cascade.

A document is rejected when any rule rejects it, so the order of the rules
changes only the work, never the verdict. ``order_rules`` runs each rule over a
sample, takes its running time and its share of rejections, and puts the rules
with the most rejections per second first; ``first_failure`` evaluates them in
that order and stops at the first one that rejects.

Null texts count as empty. Empty texts have no words and are rejected as too
short. Rows are judged one by one, so repeated rows get the same verdict, and
all other columns pass through unchanged.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import SPACES, count_spaces, let, words
from quarry.session import checkpoint_root

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class Rule:
    """``rejects(text, n_words)`` is true for a document that the rule turns away."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _run_hashes(hashes: Column, window: int, body: Callable[[Column], Column], done: int = 1) -> Column:
    """``body`` of the hashes of all runs of ``window`` items, joined from the hashes of runs half as long."""
    if done == window:
        return let(F.slice(hashes, 1, F.size(hashes) - (window - 1)), body)
    step = min(done, window - done)
    longer = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))
    return let(longer, lambda h: _run_hashes(h, window, body, done + step))


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the text holds at least twice (first occurrence included).

    Windows are compared by the 64-bit hash of their words' hashes. Most texts
    repeat none, which a distinct count shows; for the others the windows are
    sorted by hash, those with an equal neighbour are kept, and the union of
    their word ranges is measured in text order.
    """
    def covered(starts: Column) -> Column:
        ahead = F.transform(starts, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - p, F.lit(window))))
        return F.aggregate(ahead, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda s: let(F.array_sort(F.transform(F.filter(
            s, lambda x, k: F.coalesce((x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]),
                                       x["h"] == F.get(s, k - 1)["h"], x["h"] == F.get(s, k + 1)["h"], F.lit(False))),
            lambda x: x["i"])), covered))

    def count(words_hashed: Column) -> Column:
        return _run_hashes(words_hashed, window, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                           .otherwise(repeated(h)))

    return F.when(F.size(tokens) < window, F.lit(0).cast("long")).otherwise(
        let(F.transform(tokens, lambda w: F.xxhash64(w)), count))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules rest on: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    body = F.coalesce(F.col(text), F.lit(""))
    counts = let(words(body), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                 repeated_words(w).alias("n_repeat_words")))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    both = max(docs.columns, key=len) + "_"        # no column has this name
    return (docs.drop(*names).withColumn(both, counts)
            .withColumns({"n_words": F.col(both)["n_words"],
                          "word_chars": (F.length(body) - count_spaces(body)).cast("long"),
                          "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
                          "n_dup_lines": repeated_lines(body),
                          "n_repeat_words": F.col(both)["n_repeat_words"]}).drop(both))


def too_repetitive(n_words: Column, n_repeat_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


#: Marks that stand in more than a tenth of the words, text mostly in capitals, shouting, and word lengths of no language.
STYLE_RULES = (
    Rule("symbols", lambda text, n: 10 * F.regexp_count(text, F.lit(SYMBOLS)) > n),
    Rule("capitals", lambda text, n: 2 * F.regexp_count(text, F.lit("\\p{Lu}")) > F.length(F.regexp_replace(text, "\\P{L}+", ""))),
    Rule("exclamations", lambda text, n: 10 * F.regexp_count(text, F.lit("!")) > 3 * n),
    Rule("word_length", lambda text, n: ~(F.length(text) - count_spaces(text)).between(2 * n, 15 * n)),
)

#: For use without measured counts: too few words, and too many words in repeated runs.
BASE_RULES = (
    Rule("few_words", lambda text, n: n < MIN_WORDS),
    Rule("repetition", lambda text, n: too_repetitive(n, repeated_words(words(text)))),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 2000) -> list[Rule]:
    """The rules by estimated rejections per second, best first.

    The estimates come from a random sample of about ``sample_rows`` documents,
    which is stored once; each rule then runs alone over it.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    total = docs.count()
    if not total:
        return list(rules)
    body = F.coalesce(F.col(text), F.lit(""))
    sample = (docs.select(body.alias("text")).sample(min(1.0, sample_rows / total), seed=7)
              .select("text", F.size(words(F.col("text"))).alias("n")).checkpoint())
    def run(rule: Rule) -> tuple[int, float]:
        began = time.perf_counter()
        return sample.where(rule.rejects(F.col("text"), F.col("n"))).count(), time.perf_counter() - began

    # A rule that reads the text and rejects nothing takes the time that any job takes.
    idle, gains = run(Rule("none", lambda text, n: F.length(text) < 0))[1], []
    for k, rule in enumerate(rules):
        rejected, took = run(rule)
        gains.append((-rejected / max(took - idle, 0.001), k))
    return [rules[k] for _, k in sorted(gains)]


def first_failure(rules: Sequence[Rule], text: Column, n_words: Column) -> Column:
    """Name of the first rule that rejects the text, null if none does; later rules are then not evaluated."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(rule.rejects(text, n_words), F.lit(rule.name)).otherwise(out)
    return out


def assess(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measured counts, ``base_failed`` (too short or too repetitive) and ``kept``."""
    rules = order_rules(docs, STYLE_RULES, text)
    body = F.coalesce(F.col(text), F.lit(""))
    failed = (F.col("n_words") < MIN_WORDS) | too_repetitive(F.col("n_words"), F.col("n_repeat_words"))
    return (measure(docs, text).withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), F.lit(False))
                        .otherwise(first_failure(rules, body, F.col("n_words")).isNull())))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """Only the documents that no rule rejects, with their columns unchanged."""
    rules = order_rules(docs, (*BASE_RULES, *STYLE_RULES), text)
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.where(let(F.size(words(body)), lambda n: first_failure(rules, body, n)).isNull())
