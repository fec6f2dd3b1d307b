"""Calendars: every day once, weeks and 4-5-4 periods in range, fiscal
years of 52 or 53 whole weeks ending nearest the year-end month's end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from subscriber_analytics.plans import calendars


def test_calendar_dimension_covers_each_day_once(spark):
    cal = calendars.calendar_dimension(spark, "2023-12-25", "2025-01-05")
    assert cal.count() == (dt.date(2025, 1, 5) - dt.date(2023, 12, 25)).days + 1
    row = cal.filter(F.col("date_day") == dt.date(2024, 2, 29)).first()
    assert row.week_start_date == dt.date(2024, 2, 25) and row.iso_week_start_date == dt.date(2024, 2, 26)
    assert row.prior_year_date_day == dt.date(2023, 2, 28) and row.quarter_end_date == dt.date(2024, 3, 31)
    assert row.day_of_week == 5 and row.day_of_week_iso == 4 and row.month_end_date == dt.date(2024, 2, 29)
    # The ISO week of December 30, 2024 is the first of 2025; weeks counted from January 1 go on to the 53rd.
    weeks = {r.date_day: (r.week_of_year, r.iso_week_of_year) for r in cal.collect()}
    assert weeks[dt.date(2024, 12, 30)] == (53, 1) and weeks[dt.date(2024, 1, 7)] == (1, 1)
    assert weeks[dt.date(2024, 1, 8)] == (2, 2) and weeks[dt.date(2023, 12, 30)] == (52, 52)


def test_fiscal_calendar_years_and_periods(spark):
    days = calendars.day_spine(spark.range(1).select(F.lit(dt.date(2018, 1, 1)).alias("lo"),
                                                     F.lit(dt.date(2024, 12, 31)).alias("hi")))
    fc = calendars.fiscal_calendar(days)
    years = fc.groupBy("fiscal_year_number").agg(
        F.count(F.lit(1)).alias("n"), F.max("fiscal_week_of_year").alias("weeks"),
        F.max("fiscal_period_number").alias("periods"), F.min("fiscal_year_start_date").alias("s"),
        F.max("fiscal_year_end_date").alias("e")).collect()
    full = [y for y in years if y.n in (364, 371)]
    assert full
    for y in full:
        assert y.weeks == y.n // 7 and y.periods == 12
        assert abs((y.e - dt.date(y.e.year if y.e.month == 12 else y.e.year - 1, 12, 31)).days) <= 3
        assert y.s.weekday() == 0
    bad = fc.filter(~F.col("fiscal_period_number").between(1, 12) | ~F.col("fiscal_quarter_number").between(1, 4))
    assert bad.count() == 0
    # 4-5-4: weeks 1-4 period 1, 5-9 period 2, 10-13 period 3.
    first_q = {r.fiscal_week_of_year: r.fiscal_period_number
               for r in fc.filter(F.col("fiscal_week_of_year") <= 13).select(
                   "fiscal_week_of_year", "fiscal_period_number").distinct().collect()}
    assert first_q == {**{w: 1 for w in range(1, 5)}, **{w: 2 for w in range(5, 10)}, **{w: 3 for w in range(10, 14)}}
