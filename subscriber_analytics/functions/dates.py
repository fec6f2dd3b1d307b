"""Date and time expressions: ages, tenures, relative periods, zones, epochs.

Differences count calendar boundaries (see :mod:`exprs`).  Weeks start on
Sunday unless the name says ISO.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_analytics.functions.exprs import (ColumnOrName, col, days_diff, epoch_micros, to_ts_value,
                                                  floor_div, lit_date, lit_ts, months_diff,
                                                  week_start_sunday, years_diff)

_EPOCH = dt.datetime(1970, 1, 1)

# English month names, January first.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")
# English day names, Sunday first (Spark's dayofweek numbers Sunday 1).
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def age_calculation(birth: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Year boundaries from birth to ``as_of``; NULL for a future or NULL birth."""
    b, a = col(birth), lit_date(as_of) if not isinstance(as_of, Column) else as_of
    return F.when(b.isNull() | (b > a), F.lit(None)).otherwise(years_diff(b, a)).cast("int")


def tenure_calculation(start: ColumnOrName, as_of: ColumnOrName, unit: str = "days") -> Column:
    """Boundaries of ``unit`` (days, months or years) from start to ``as_of``.

    0 when the start lies after ``as_of``; NULL for a NULL start.
    """
    s = col(start)
    a = lit_date(as_of) if not isinstance(as_of, Column) else as_of
    diff = {"days": days_diff, "months": months_diff, "years": years_diff}[unit](s, a)
    return F.when(s > a, F.lit(0)).otherwise(diff).cast("int")


def week_start(d: ColumnOrName) -> Column:
    """Sunday that starts the week of ``d``."""
    return week_start_sunday(d)


def n_months_ago(n: int, as_of: ColumnOrName) -> Column:
    """First day of the month ``n`` months before the month of ``as_of``."""
    a = lit_date(as_of) if not isinstance(as_of, Column) else as_of
    return F.add_months(F.trunc(a, "month"), -n)


def n_weeks_ago(n: int, as_of: ColumnOrName) -> Column:
    """Sunday that starts the week ``n`` weeks before the week of ``as_of``."""
    a = lit_date(as_of) if not isinstance(as_of, Column) else as_of
    return F.date_sub(week_start_sunday(a), 7 * n)


def month_name(d: ColumnOrName, short: bool = False) -> Column:
    """English month name of ``d`` (three letters when ``short``)."""
    return F.date_format(col(d), "MMM" if short else "MMMM")


def day_name(d: ColumnOrName, short: bool = False) -> Column:
    """English day name of ``d`` (three letters when ``short``)."""
    return F.date_format(col(d), "EEE" if short else "EEEE")


def convert_timezone(ts: ColumnOrName, target_tz: str, source_tz: str = "UTC") -> Column:
    """Wall time in ``source_tz`` re-expressed as wall time in ``target_tz``."""
    return F.convert_timezone(F.lit(source_tz), F.lit(target_tz),
                              col(ts).cast("timestamp_ntz")).cast("timestamp_ntz")


def to_unixtimestamp(ts: ColumnOrName) -> Column:
    """Whole seconds since the epoch of a UTC wall time, rounded down."""
    return floor_div(epoch_micros(ts), 1_000_000)


def from_unixtimestamp(epoch: ColumnOrName, unit: str = "seconds") -> Column:
    """UTC wall time of an epoch count in seconds, milliseconds or microseconds.

    Built by adding to the epoch as a zone-less timestamp, so the session
    time zone plays no part.
    """
    e = col(epoch).cast("long")
    spark_unit = {"seconds": "SECOND", "milliseconds": "MILLISECOND",
                  "microseconds": "MICROSECOND"}[unit]
    return F.timestamp_add(spark_unit, e, lit_ts(_EPOCH))


def is_weekend(d: ColumnOrName) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(col(d)).isin(1, 7)


_SPINE_UNITS = {"day": "DAY", "hour": "HOUR", "week": "WEEK", "month": "MONTH", "year": "YEAR"}


def date_spine(spark, datepart: str, start_date, end_date, inclusive: bool = False):
    """One row per ``datepart`` from ``start_date``, end exclusive unless
    ``inclusive``.  Reversed bounds give no rows.  The row count is computed
    from the bounds on the driver, so no data is read."""
    start, end = to_ts_value(start_date), to_ts_value(end_date)
    if datepart in ("month", "year"):
        months = (end.year - start.year) * 12 + end.month - start.month
        steps = months if datepart == "month" else months // 12
    else:
        seconds = {"day": 86400, "hour": 3600, "week": 7 * 86400}[datepart]
        steps = int((end - start).total_seconds() // seconds)
    if inclusive:
        steps += 1
    steps = max(steps, 0)
    value = F.timestamp_add(_SPINE_UNITS[datepart], F.col("id"), lit_ts(start))
    out = spark.range(steps).select(value.alias(f"date_{datepart}"))
    if datepart != "hour":
        out = out.select(F.to_date(f"date_{datepart}").alias(f"date_{datepart}"))
    if not inclusive:
        out = out.filter(F.col(f"date_{datepart}") < F.lit(end).cast(out.schema[0].dataType))
    return out


def round_timestamp(ts: ColumnOrName) -> Column:
    """Nearest midnight; noon rounds up."""
    return F.date_trunc("day", F.timestamp_add("HOUR", F.lit(12), col(ts))).cast("timestamp_ntz")


def n_days_ago(n: int, d: ColumnOrName) -> Column:
    return F.date_sub(F.to_date(col(d)), n)


def n_days_away(n: int, d: ColumnOrName) -> Column:
    return F.date_add(F.to_date(col(d)), n)


def periods_since(d: ColumnOrName, as_of, period: str = "day") -> Column:
    """Period boundaries crossed from ``d`` to ``as_of``."""
    a = lit_date(as_of) if not isinstance(as_of, Column) else as_of
    return {"day": days_diff, "month": months_diff, "year": years_diff}[period](d, a)
