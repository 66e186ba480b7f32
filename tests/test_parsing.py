"""Text parsing expressions: dates, instants, percentages, numbers, JSON keys and week-years."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.calendar import month_year, week_year
from quarry.functions.parsing import digits_int, iso_date, number_text, percent_text


def one_col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_iso_date(spark):
    vals = ["2024-01-02", " 2024-01-02T00:00:00", "2024-01-02 10:00", "2024/01/02", "02-01-2024", "", None, "2023-02-30", "\t2024-03-04\n"]
    assert one_col(spark, vals, "string", iso_date) == [
        dt.date(2024, 1, 2), dt.date(2024, 1, 2), dt.date(2024, 1, 2), None, None, None, None, None, dt.date(2024, 3, 4)]


def test_percent_text(spark):
    vals = ["12.34%", " 12.3 %", "12,34%", "n/a", "", None, "7", "1.5%%", "abc%"]
    assert one_col(spark, vals, "string", percent_text) == [12.34, 12.3, 12.34, None, None, None, 7.0, None, None]


def test_number_and_digit_text(spark):
    assert one_col(spark, [" 12 ", "12.00", "", "x", None], "string", number_text) == [12.0, 12.0, None, None, None]
    assert one_col(spark, ["12", " 12", "12.00", "", "+1"], "string", digits_int) == [12, None, None, None, None]


def test_week_year_and_labels(spark):
    days = [dt.date(2024, 12, 30), dt.date(2024, 12, 28), dt.date(2025, 1, 4), dt.date(2021, 1, 1)]
    assert one_col(spark, days, "date", week_year) == [2025, 2024, 2025, 2021]
    assert one_col(spark, days, "date", month_year) == ["Dec-2024", "Dec-2024", "Jan-2025", "Jan-2021"]
