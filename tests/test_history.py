"""Version history: time travel, diffs, restore, expiry and per-version totals on small histories."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import history as H
from quarry.plans.salary import SALARY, delete_rows, update_rows
from pyspark.sql import functions as F

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "id long, name string, salary float, version long, changed_at timestamp, operation string, deleted boolean"


def hist(spark, rows):
    full = [(i, n, s, v, T0 + dt.timedelta(hours=v), op, d) for i, n, s, v, op, d in rows]
    return spark.createDataFrame(full, SCHEMA)


# A small made-up timeline for the test: inserts, an update, a delete, a re-insert and a null salary.
TIMELINE = [
    (1, "Ann", 3500.0, 1, "WRITE", False), (2, "Bob", 1200.0, 1, "WRITE", False),
    (3, "Cy", None, 2, "WRITE", False),
    (1, "Ann", 3600.0, 3, "UPDATE", False),
    (2, "Bob", 1200.0, 4, "DELETE", True),
    (2, "BOB", 1300.0, 6, "MERGE", False),
]


def state(df):
    return sorted(tuple(r) for r in df.collect())


def test_as_of_version_and_time(spark):
    h = hist(spark, TIMELINE)
    assert state(H.as_of_version(h, SALARY, 0)) == []
    assert state(H.as_of_version(h, SALARY, 2)) == [(1, "Ann", 3500.0), (2, "Bob", 1200.0), (3, "Cy", None)]
    assert state(H.as_of_version(h, SALARY, 5)) == [(1, "Ann", 3600.0), (3, "Cy", None)]
    assert state(H.as_of_version(h, SALARY, 9)) == [(1, "Ann", 3600.0), (2, "BOB", 1300.0), (3, "Cy", None)]
    at = T0 + dt.timedelta(hours=4, minutes=30)
    assert state(H.as_of_time(h, SALARY, at)) == state(H.as_of_version(h, SALARY, 4))


def test_diff_states(spark):
    h = hist(spark, TIMELINE)
    d = H.diff_states(H.as_of_version(h, SALARY, 2), H.as_of_version(h, SALARY, 6), SALARY.keys, SALARY.payload)
    assert state(d.select("id", "change_type", "name", "salary")) == [(1, "update", "Ann", 3600.0), (2, "update", "BOB", 1300.0)]
    d = H.diff_states(H.as_of_version(h, SALARY, 3), H.as_of_version(h, SALARY, 5), SALARY.keys, SALARY.payload)
    assert state(d.select("id", "change_type", "name", "salary")) == [(2, "delete", "Bob", 1200.0)]


def test_restore_makes_the_old_state_current(spark):
    h = hist(spark, TIMELINE)
    rows = H.restore_rows(h, SALARY, 2, 6, T0 + dt.timedelta(days=1))
    assert set(r["version"] for r in rows.collect()) == {7}
    after = h.unionByName(rows)
    assert state(H.as_of_version(after, SALARY, 7)) == state(H.as_of_version(h, SALARY, 2))


def test_expire_keeps_later_versions_readable_and_refuses_older(spark):
    h = hist(spark, TIMELINE)
    kept = H.expire(h, SALARY, 4)
    for v in range(4, 8):
        assert state(H.as_of_version(kept, SALARY, v, keep_from=4)) == state(H.as_of_version(h, SALARY, v))
    with pytest.raises(H.ExpiredVersionError):
        H.as_of_version(kept, SALARY, 3, keep_from=4)
    assert kept.count() < h.count()


@SLOW
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 9), st.booleans(),
                          st.one_of(st.none(), st.integers(1, 9).map(float))), min_size=1, max_size=25))
def test_totals_by_version_match_as_of_reads(spark, events):
    seen = {}
    for i, v, deleted, sal in events:
        seen[(i, v)] = (i, f"n{i}", sal, v, "X", deleted)
    h = hist(spark, list(seen.values()))
    last = max(v for _, v in seen)
    got = {r["version"]: (r["live_rows"], r["total_salary"]) for r in H.totals_by_version(h, SALARY, "salary", last).collect()}
    for v in range(last + 1):
        s = H.as_of_version(h, SALARY, v).collect()
        assert got[v] == (len(s), float(sum(r["salary"] or 0 for r in s)))


def test_update_sees_old_values_and_delete_keeps_null_condition(spark):
    cur = spark.createDataFrame([(1, "a", 1950.0), (2, "b", None), (3, "c", 2000.0)], "id long, name string, salary float")
    up = update_rows(cur, F.col("salary") < 2000, {"salary": F.col("salary") + 100})
    assert state(up) == [(1, "a", 2050.0), (2, "b", None), (3, "c", 2000.0)]
    assert state(delete_rows(cur, F.col("salary") < 1960)) == [(2, "b", None), (3, "c", 2000.0)]


def test_summary(spark):
    s = {r["version"]: tuple(r)[1:] for r in H.summary(hist(spark, TIMELINE), SALARY).collect()}
    assert s[1][1:] == ("WRITE", 2, 0, 2)
    assert s[4][1:] == ("DELETE", 0, 1, 1)


def test_insert_brings_back_all_who_left(spark, sf001):
    from quarry.plans import salary
    hist = salary.load_history(spark, sf001)
    last = salary.last_version(hist)
    before = {r.id: r for r in salary.H.as_of_version(hist, salary.SALARY, last).collect()}
    after = {r.id: r for r in salary.insert_values(spark, sf001).collect()}
    assert after.keys() == {r.id for r in hist.select("id").distinct().collect()}
    assert {i for i, r in after.items() if r.version == last + 1} == after.keys() - before.keys() != set()
    assert all((after[i].name, after[i].salary) == (r.name, r.salary) for i, r in before.items())
