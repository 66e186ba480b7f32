"""Date labels, audit stamps and time-zone shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.session import NEW_YORK


def run_instant() -> dt.datetime:
    """The run's single clock reading (UTC), taken once on the driver."""
    return dt.datetime.now(dt.timezone.utc)


def wall_clock(instant: Column, zone: str = NEW_YORK) -> Column:
    """A UTC instant shown as the zone's wall-clock time (a TIMESTAMP, as stored in audit columns)."""
    return F.from_utc_timestamp(instant, zone)


def wall_clock_ntz(instant: Column, zone: str = NEW_YORK) -> Column:
    """An instant as the zone's wall-clock time with no zone attached (TIMESTAMP_NTZ).

    Assumes the UTC session that jobs run in (``use_utc``).
    """
    return F.from_utc_timestamp(instant, zone).cast("timestamp_ntz")


def audit_stamp(now: dt.datetime, zone: str = NEW_YORK) -> Column:
    """The run's clock reading as the zone's wall-clock time, for Inserted/Updated audit columns."""
    return wall_clock(F.lit(now).cast("timestamp"), zone)


def month_year(d: Column) -> Column:
    """Three-letter English month, '-', calendar year: 'Dec-2024'."""
    return F.date_format(d, "MMM-yyyy")


def week_year(d: Column) -> Column:
    """Calendar year of the Saturday that ends the Sunday-to-Saturday week holding ``d``.

    This is the year that the week-based pattern 'YYYY' printed, so
    2024-12-30 has week-year 2025.
    """
    return F.year(F.date_add(d, F.lit(7) - F.dayofweek(d)))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC (jobs run in a UTC session, see ``use_utc``)."""
    return F.to_date(ts)
