"""Operators on small tables built here, with nulls, ties, copies and repeated keys."""


import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.dedupe import latest_per_key, smallest_per_key
from quarry.operators.ranking import number_rows, rank_rows, second_highest, top_ties
from quarry.operators.upsert import merge_upsert, src, tgt

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def rows(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t)) if order is None else out


def test_latest_per_key_orders_nulls_lowest_and_drops_null_keys(spark):
    df = spark.createDataFrame([
        (1, 1, "a", None), (1, 1, "a", "x"),   # same order, payload null loses to 'x'
        (2, 3, "b", "old"), (2, 5, "a", "new"),
        (2, 5, "a", "new"),                   # exact copy counts once
        (None, 9, "z", "nullkey"),
        (3, None, "c", "no-order"), (3, 0, "c", "zero"),
    ], "k int, v int, f string, p string")
    got = rows(latest_per_key(df, "k", ["v", "f"], ["p"]))
    assert got == [(1, 1, "a", "x"), (2, 5, "a", "new"), (3, 0, "c", "zero")]


def test_smallest_per_key_is_repeatable(spark):
    df = spark.createDataFrame([(1, None, "b"), (1, 5, "a"), (2, 1, "z"), (2, 1, "a")], "k int, a int, b string")
    assert rows(smallest_per_key(df, "k", ["a", "b"])) == [(1, None, "b"), (2, 1, "a")]
    assert rows(smallest_per_key(df.repartition(3), "k", ["a", "b"])) == [(1, None, "b"), (2, 1, "a")]


def test_merge_upsert_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a", 10.0), (2, "b", 20.0), (None, "n", 0.0)], "id int, name string, v double")
    source = spark.createDataFrame([(2, "B", None), (3, "c", 30.0), (None, "m", 1.0)], "id int, name string, v double")
    got = rows(merge_upsert(target, source, "id", action_col="action"))
    assert got == [(1, "a", 10.0, "kept"), (2, "B", None, "updated"), (3, "c", 30.0, "inserted"),
                   (None, "m", 1.0, "inserted"), (None, "n", 0.0, "kept")]


def test_merge_upsert_only_newer_rows_win(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "b", 5)], "id int, name string, ver int")
    source = spark.createDataFrame([(1, "old", 4), (2, "new", 6)], "id int, name string, ver int")
    got = rows(merge_upsert(target, source, "id", when_newer=src("ver") > tgt("ver")))
    assert got == [(1, "a", 5), (2, "new", 6)]


@SLOW
@given(st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", None])), max_size=12),
       st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["x", None])), max_size=6, unique_by=lambda t: t[0]))
def test_merge_upsert_twice_changes_nothing(spark, tgt_rows, src_rows):
    target = spark.createDataFrame(tgt_rows, "id int, name string")
    source = spark.createDataFrame(src_rows, "id int, name string")
    once = merge_upsert(target, source, "id")
    twice = merge_upsert(once, source, "id")
    assert rows(once) == rows(twice)


def _brute_rank(pdf, groups, value, tiebreak):
    out = []
    for _, g in (pdf.groupby(groups, dropna=False) if groups else [(None, pdf)]):
        g = g.sort_values([value, tiebreak], ascending=[False, True])
        vals = list(g[value])
        for i, (_, r) in enumerate(g.iterrows()):
            rank = vals.index(r[value]) + 1
            dense = len(sorted(set(vals), reverse=True)[: sorted(set(vals), reverse=True).index(r[value]) + 1])
            out.append((*[r[c] for c in groups], int(r[tiebreak]), int(r[value]), i + 1, rank, dense))
    return sorted(out)


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 4)), min_size=1, max_size=40))
def test_rank_rows_matches_brute_force(spark, data):
    pdf = pd.DataFrame([(g, i, w) for i, (g, w) in enumerate(data)], columns=["g", "id", "w"])
    df = spark.createDataFrame(pdf)
    got = sorted(tuple(r) for r in rank_rows(df, "w", "id", parts=3).select("id", "w", "row_number", "rank", "dense_rank").collect())
    assert got == _brute_rank(pdf, [], "w", "id")
    got_g = sorted(tuple(r) for r in rank_rows(df, "w", "id", groups=["g"], parts=3)
                   .select("g", "id", "w", "row_number", "rank", "dense_rank").collect())
    assert got_g == _brute_rank(pdf, ["g"], "w", "id")


def test_rank_rows_spreads_a_hot_value_over_partitions(spark):
    # One weight holds most rows: numbering still runs in several range partitions.
    data = [(i, 100) for i in range(200)] + [(1000 + i, i) for i in range(20)]
    df = spark.createDataFrame(data, "id int, w int")
    out = rank_rows(df, "w", "id", parts=4)
    assert out.where("w = 100").agg(F.min("row_number"), F.max("row_number"), F.min("rank"), F.max("rank")).first() == (1, 200, 1, 1)
    assert out.where("w = 19").first()["rank"] == 201
    assert out.where("w = 19").first()["dense_rank"] == 2


def test_number_rows_is_a_total_order(spark):
    df = spark.createDataFrame([(i % 5, i) for i in range(50)], "a int, b int")
    got = number_rows(df, [("a", True), ("b", False)], "n", parts=4).orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(1, 51))
    assert [(r["a"], r["b"]) for r in got] == sorted([(i % 5, i) for i in range(50)], key=lambda t: (-t[0], t[1]))


def test_top_ties_keeps_ties_and_null_groups(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 4), (None, 4, 1), (None, 5, 2)], "g string, id int, n int")
    assert rows(top_ties(df, ["g"], "n")) == [("a", 1, 5), ("a", 2, 5), (None, 5, 2)]


def test_second_highest(spark):
    df = spark.createDataFrame([("a", 1, 9), ("a", 2, 9), ("a", 3, 7), ("a", 4, 7), ("b", 5, 3), ("b", 6, None), ("c", 7, 1), ("c", 8, 0)],
                               "g string, id int, w int")
    assert rows(second_highest(df, ["g"], "w").select("g", "id", "w")) == [("a", 3, 7), ("a", 4, 7), ("c", 8, 0)]
    assert rows(second_highest(df, [], "w").select("id", "w")) == [(3, 7), (4, 7)]
    assert second_highest(df.where("g = 'b'"), [], "w").count() == 0


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["h", "h", "h", "a", "b"]), st.integers(0, 20)), min_size=1, max_size=60))
def test_prior_max_matches_brute_force(spark, data):
    from quarry.operators.scan import prior_max
    rows_in = [(k, i, v) for i, (k, v) in enumerate(data)]
    df = spark.createDataFrame(rows_in, "k string, seq int, v int")
    got = sorted(tuple(r) for r in prior_max(df, ["k"], [("seq", False)], "v", "m", parts=4).select("k", "seq", "v", "m").collect())
    want = []
    for k, i, v in rows_in:
        earlier = [w for kk, j, w in rows_in if kk == k and j < i]
        want.append((k, i, v, max(earlier) if earlier else None))
    assert got == sorted(want)


def test_insert_by_position_casts_to_the_table_types(spark):
    from quarry.operators.upsert import insert_by_position
    table = spark.createDataFrame([(1, "Ann", 3500.0)], "id int, name string, salary float")
    new = spark.createDataFrame([(2, "Bob", 1200), (3, "Cy", None)], "a long, b string, c long")
    out = insert_by_position(table, new)
    assert out.dtypes == [("id", "int"), ("name", "string"), ("salary", "float")]
    assert rows(out) == [(1, "Ann", 3500.0), (2, "Bob", 1200.0), (3, "Cy", None)]
    with pytest.raises(ValueError):
        insert_by_position(table, new.select("a"))
    with pytest.raises(ValueError):
        insert_by_position(table, new.select("b", "b", "c"))
