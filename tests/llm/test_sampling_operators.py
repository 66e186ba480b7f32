"""Hard negatives, source mixing and shared openings against brute-force versions on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import hard_negatives, mixing, prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VECTORS = "vec_id bigint, embedding array<double>, label int, key string, i int"


# ---------------------------------------------------------------- hard negatives

def vectors(n=230, size=6):
    r = np.random.default_rng(3)
    rows = [(i, [float(x) for x in r.normal(0, 1, size)], int(r.integers(0, 3))) for i in range(n)]
    rows += [(n + i, rows[i % 5][1], i % 3) for i in range(60)]                       # many exact copies, so many ties
    rows += [(900, None, 1), (901, [1.0] * size, None), (902, [1.0, None] * 3, 1), (903, [float("nan")] * size, 1),
             (904, [float("inf")] * size, 1), (905, [1e12] * size, 1), (None, [1.0] * size, 1), (906, [2.0, 1.0], 1), (907, [], 2), rows[3]]
    return rows


def mined(rows, is_anchor, scale=256):
    usable = {i: (label, [int(np.floor(scale * x)) for x in v]) for i, v, label in rows
              if None not in (i, v, label) and not any(x is None or not abs(x) < 1e9 for x in v)}
    out = set()
    for a, (label, v) in usable.items():
        if is_anchor(a):
            scores = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, (m, w) in usable.items() if i != a)
            for score, p, _ in [s for s in scores if s[2] == label][:5]:
                fits = [(s, i) for s, i, m in scores if m != label and 80 * -score <= 100 * -s <= 100 * -score][:5]
                out |= {(a, p, rank, i, -score, -s) for rank, (s, i) in enumerate(fits, 1)}
    return out


def test_hard_negatives(spark):
    rows = vectors()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS).repartition(3)
    got = hard_negatives.mine(table, anchor=lambda key: key % 10 == 0).collect()
    want = mined(rows, lambda i: i % 10 == 0)
    assert len(want) > 100 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_hard_negatives_when_few_columns_are_wanted(spark):
    table = spark.createDataFrame([(*r, "x", 1) for r in vectors()], VECTORS)
    got = hard_negatives.mine(table, anchor=lambda key: key % 10 == 0)
    want = mined(vectors(), lambda i: i % 10 == 0)
    assert got.count() == len(want)
    assert {r[0] for r in got.select("negative_id").collect()} == {w[3] for w in want}


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives.mine(spark.createDataFrame([], VECTORS), anchor=lambda key: key % 10 == 0).count() == 0


@pytest.mark.parametrize("high", [1, 300, 2 ** 20, 2 ** 29])
@pytest.mark.parametrize("low", [0, -300, -2 ** 29])
def test_packed_scores_are_exact(high, low):
    r = np.random.default_rng(5)
    for lines in (1, 7, 8):
        a, b = r.integers(low, high, (3, 5)), r.integers(low, high, (lines, 5))
        assert (hard_negatives.packed_scores(a, b).astype(object) == a.astype(object) @ b.astype(object).T).all()
    assert (hard_negatives.packed_scores(np.full((2, 4), -7), np.full((3, 4), -9)) == 252).all()


# ---------------------------------------------------------------- mixing

DOCS = "doc_id bigint, text string, source string, no int, size string"


def corpus():
    r = random.Random(4)
    rows = [(i, " ".join(["word"] * r.randint(0, 90)), r.choice("aaaaabcdeéf") if i % 9 else None) for i in range(600)]
    return [*rows, (7000, None, "a"), (7001, " \n", "empty"), (7002, "one " * 9000, "d"), rows[5], rows[5]]


def shared_out(sizes, recipe):
    """Targets by the plain rule: cut off what is above the limit and share it among the others, until none is above."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: recipe.weights[i % len(recipe.weights)] for i, s in enumerate(names)}
    full, left = {}, sum(sizes.values()) * recipe.share
    while True:
        rest = [s for s in names if s not in full]
        part = {s: (left - sum(full.values())) * weight[s] / sum(weight[x] for x in rest) for s in rest}
        above = {s: float(recipe.most * sizes[s]) for s in rest if part[s] > recipe.most * sizes[s]}
        if not above:
            return full | part
        full |= above


def test_mix_meets_the_targets(spark):
    rows, recipe = corpus(), mixing.Recipe(block=8, shard=100)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)
    got = mixing.taken(docs.repartition(5), recipe).collect()
    source, sizes = {}, Counter()
    for i, text, name in rows:
        source[i] = name
        sizes[name] += len(WORD.findall(text or ""))
    want, taken = shared_out(sizes, recipe), Counter()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    for r in got:
        taken[source[r.doc_id]] += r.taken
        assert r.source_size == sizes[source[r.doc_id]] and 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(want[source[r.doc_id]])
    for name, target in want.items():
        assert abs(taken[name] - target) <= 2 * recipe.block
    assert sorted(got) == sorted(mixing.taken(docs.repartition(2), recipe).collect())


def test_mix_holds_whole_blocks_and_the_same_words(spark):
    rows, recipe = corpus(), mixing.Recipe(block=8, shard=100)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)
    parts, words, shards = mixing.mix(docs, recipe).collect(), Counter(), defaultdict(Counter)
    for p in parts:
        words[p.slot] += p.n_words
        shards[p.shard][p.source] += p.n_words
    slots = max(words) + 1
    assert len(words) == slots and max(words.values()) == 8 and sum(n == 8 for n in words.values()) > 0.98 * slots
    assert sum(words.values()) == sum(r.taken for r in mixing.taken(docs, recipe).collect())
    # Shards are draws from the same shares, so they are alike but not equal.
    shares = [s["d"] / sum(s.values()) for k, s in shards.items() if k < max(shards)]
    assert 0 < np.std(shares) < 0.1


def test_permutations_hit_every_number_once(spark):
    from pyspark.sql import functions as F
    for n in (1, 2, 97, 4096):
        place = mixing.permuted(F.col("id"), F.lit(n).cast("long"), mixing.round_keys(F.lit(n).cast("long"), F.lit("a")))
        got = [r[0] for r in spark.range(n).select(place).collect()]
        assert sorted(got) == list(range(n))
    assert sum(abs(a - b) == 1 for a, b in zip(got, got[1:])) < 40


def test_mix_of_nothing(spark):
    none = spark.createDataFrame([], DOCS)
    assert mixing.mix(none).count() == 0 and mixing.taken(none).count() == 0
    silent = mixing.taken(spark.createDataFrame([(1, None, "a", 1, "x")], DOCS)).collect()
    assert [tuple(r) for r in silent] == [(1, 0, 0, 0.0, 0)]


# ---------------------------------------------------------------- shared openings

TURNS = "conv_id bigint, turn int, role string, text string, node string"


def talks():
    """Made-up chats: branching openings, a large group of equal ones, a very long one, and odd turns."""
    r = random.Random(6)
    rows = [(c, t, ["user", "assistant"][t % 2], f"say {r.choice(['a', 'b b', 'c'])} {c // 40}") for c in range(200) for t in range(r.randint(1, 5))]
    rows += [(300 + c, t, "user", f"same {t}") for c in range(150) for t in range(3)]
    rows += [(500, t, "user", "long talk") for t in range(700)]
    return rows + [(600, None, None, None), (600, 1, "user", None), (600, 1, "user", ""), (601, 2, "us", "er:x"), (602, 2, "user", ":x"), (None, 1, "user", "a"), rows[0]]


def counted(rows):
    turns = defaultdict(list)
    for c, t, role, text in rows:
        if c is not None:
            turns[c].append((t is not None, t or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        said = tuple(x[2:] for x in sorted(turns[c]))
        ends[said].append(str(c))
        for d in range(len(said) + 1):
            members[said[:d]].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(WORD.findall(p[-1][1])) if p else 0
    return Counter((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
                    hashlib.sha256(",".join(ends[p]).encode()).hexdigest()) for p, m in members.items())


def test_shared_openings(spark):
    rows = talks()
    convs = prefix_trie.conversations(spark.createDataFrame([(*r, "x") for r in rows], TURNS).repartition(4))
    got = prefix_trie.openings_with_ends(convs).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert Counter(map(tuple, got.collect())) == counted(rows)


def test_openings_of_silence_and_of_nothing(spark):
    empty = spark.createDataFrame([(5, []), (4, [])], "conv_id bigint, turns array<struct<role:string,text:string>>")
    assert [tuple(r)[2:] for r in prefix_trie.openings(empty).collect()] == [(0, 4, None, 2, 0, 1, 0)]
    assert prefix_trie.openings_with_ends(empty.where("false")).count() == 0
