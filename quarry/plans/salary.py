"""Jobs over the version history of the staff salary table.

The history (``salary_history``) has one row per id and version that changed
it. Reads at a version or instant, diffs, restores, expiry and changes
(update, delete, merge) are all expressed on that history; changes produce the
history rows of one new version, which the jobs append to the lake's history
table, and return the new table state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import run_instant
from quarry.operators import history as H
from quarry.operators.dedupe import latest_per_key
from quarry.operators import upsert as U
from quarry.session import new_run_dir, use_utc
from quarry.sources.lake import Lake
from quarry.sources.tables import read_table

SALARY = H.HistorySpec(keys=("id",), payload=("name", "salary"))
STATE_COLUMNS = ("id", "name", "salary")


def load_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "salary_history", list(SALARY.columns))


def last_version(history: DataFrame) -> int:
    """Greatest version in the history (a single aggregate)."""
    return int(history.agg(F.max(SALARY.version)).first()[0])


def open_history(spark: SparkSession, root: str, lake: Lake) -> DataFrame:
    """The lake's salary history, which starts as a copy of the raw one and grows by a version per change."""
    if not lake.exists("history", "salary_changes"):
        lake.publish(load_history(spark, root), "history", "salary_changes")
    return lake.read_all("history", "salary_changes")


def as_of_version(spark: SparkSession, root: str, version: int = 200) -> DataFrame:
    """The salary table as it stood at ``version``."""
    return H.as_of_version(load_history(spark, root), SALARY, version)


def as_of_time(spark: SparkSession, root: str, at: dt.datetime = dt.datetime(2026, 1, 13, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The salary table as it stood at the instant ``at``."""
    use_utc(spark)
    return H.as_of_time(load_history(spark, root), SALARY, at)


def restore_version(spark: SparkSession, root: str, target: int = 100, now: dt.datetime | None = None,
                    lake: Lake | None = None) -> DataFrame:
    """History rows of a new RESTORE version making version ``target`` current; appended to the history."""
    use_utc(spark)
    lake = lake or Lake(spark, new_run_dir(spark, "salary-restore"))
    hist = open_history(spark, root, lake)
    rows = H.restore_rows(hist, SALARY, target, last_version(hist), now or run_instant())
    lake.publish(rows.select(*SALARY.columns), "history", "salary_changes")
    return lake.read("history", "salary_changes")


def history_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per version: instant, operation, rows written and deleted, ids touched."""
    return H.summary(load_history(spark, root), SALARY)


def record_changes(spark: SparkSession, root: str, a: int = 150, b: int = 300) -> DataFrame:
    """Inserted, updated and deleted rows between versions ``a`` and ``b``."""
    hist = load_history(spark, root)
    d = H.diff_states(H.as_of_version(hist, SALARY, a), H.as_of_version(hist, SALARY, b), SALARY.keys, SALARY.payload)
    return d.select("id", "change_type", "name", "salary")


def expire_history(spark: SparkSession, root: str, keep_from: int = 300) -> DataFrame:
    """History that versions from ``keep_from`` on still need; written with its cut-off.

    ``read_expired`` on the written table refuses versions before the cut-off.
    """
    lake = Lake(spark, new_run_dir(spark, "salary-expire"))
    kept = H.expire(load_history(spark, root), SALARY, keep_from)
    lake.publish(kept, "history", "salary")
    lake.publish(spark.range(1).select(F.lit(keep_from).cast("long").alias("keep_from")), "history", "salary_expiry")
    return lake.read("history", "salary")


def read_expired(lake: Lake, version: int) -> DataFrame:
    """The salary table at ``version`` from an expired history; older versions raise ExpiredVersionError."""
    keep_from = int(lake.read("history", "salary_expiry").first()["keep_from"])
    return H.as_of_version(lake.read("history", "salary"), SALARY, version, keep_from=keep_from)


def salary_totals_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Live rows and total payroll of the salary table at every version."""
    hist = load_history(spark, root)
    return H.totals_by_version(hist, SALARY, "salary", last_version(hist))


def _current(hist: DataFrame) -> tuple[DataFrame, int]:
    m = last_version(hist)
    return H.as_of_version(hist, SALARY, m), m


def update_rows(state: DataFrame, cond, assignments: dict) -> DataFrame:
    """One projection: where ``cond`` holds, columns take ``assignments`` computed from the old values."""
    hit = F.coalesce(cond, F.lit(False))
    return state.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).cast(state.schema[c].dataType).alias(c)
                          if c in assignments else F.col(c) for c in state.columns])


def delete_rows(state: DataFrame, cond) -> DataFrame:
    """Rows where ``cond`` is not true (a null condition keeps the row)."""
    return state.where(~F.coalesce(cond, F.lit(False)))


def _record(lake: Lake, old: DataFrame, new: DataFrame, last: int, operation: str, now: dt.datetime | None) -> None:
    """Append what turns the current state ``old`` into ``new`` to the history, as version ``last`` + 1."""
    changes = H.diff_states(old, new, SALARY.keys, SALARY.payload)
    lake.publish(H.changes_as_history(changes, SALARY, last + 1, now or run_instant(), operation), "history", "salary_changes")


def update_where(spark: SparkSession, root: str, below: float = 2000.0, raise_by: float = 100.0,
                 now: dt.datetime | None = None, lake: Lake | None = None) -> DataFrame:
    """Raise salaries under ``below`` by ``raise_by``; the change is appended as a new version."""
    use_utc(spark)
    lake = lake or Lake(spark, new_run_dir(spark, "salary-update"))
    hist = open_history(spark, root, lake)
    cur, m = _current(hist)
    new = update_rows(cur, F.col("salary") < below, {"salary": F.col("salary") + raise_by})
    _record(lake, cur, new, m, "UPDATE", now)
    return new


def delete_where(spark: SparkSession, root: str, below: float = 1500.0, now: dt.datetime | None = None,
                 lake: Lake | None = None) -> DataFrame:
    """Delete rows with a salary under ``below``; the change is appended as a new version."""
    use_utc(spark)
    lake = lake or Lake(spark, new_run_dir(spark, "salary-delete"))
    hist = open_history(spark, root, lake)
    cur, m = _current(hist)
    new = delete_rows(cur, F.col("salary") < below)
    _record(lake, cur, new, m, "DELETE", now)
    return new


def merge_upsert(spark: SparkSession, root: str, target_version: int = 300, now: dt.datetime | None = None,
                 lake: Lake | None = None) -> DataFrame:
    """Merge later changes into the table as of ``target_version``, marking each id's action.

    The source is, per id, its latest non-deleted change after the target
    version. The merged table is appended to the history as a new version;
    merging the same source into the result again changes nothing.
    """
    use_utc(spark)
    lake = lake or Lake(spark, new_run_dir(spark, "salary-merge"))
    hist = open_history(spark, root, lake)
    target = H.as_of_version(hist, SALARY, target_version)
    later = hist.where((F.col("version") > target_version) & ~F.col("deleted"))
    source = latest_per_key(later, "id", ["version"], ["name", "salary"]).select(*STATE_COLUMNS)
    merged = U.merge_upsert(target, source, "id", action_col="action")
    current, last = _current(hist)
    _record(lake, current, merged.select(*STATE_COLUMNS), last, "MERGE", now)
    return merged


def insert_values(spark: SparkSession, root: str, raise_by: float = 100.0, now: dt.datetime | None = None,
                  lake: Lake | None = None) -> DataFrame:
    """Take back everyone who has left, at their last salary plus ``raise_by``, by an insert by position.

    The inserted rows are appended to the history as a new version. Returns the table at that
    version, each row with the version that last wrote it.
    """
    use_utc(spark)
    lake = lake or Lake(spark, new_run_dir(spark, "salary-insert"))
    hist = open_history(spark, root, lake)
    cur, m = _current(hist)
    left = latest_per_key(hist, "id", ["version"], ["deleted", "name", "salary"]).where("deleted")
    batch = left.select(F.col("id").alias("staff_no"), F.col("name").alias("label"),
                        (F.col("salary").cast("double") + raise_by).alias("pay"))
    _record(lake, cur, U.insert_by_position(cur.select(*STATE_COLUMNS), batch), m, "WRITE", now)
    written = latest_per_key(lake.read_all("history", "salary_changes"), "id", ["version"], ["deleted", "name", "salary"])
    return written.where("NOT deleted").select(*STATE_COLUMNS, "version")
