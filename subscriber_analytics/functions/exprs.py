"""Column expressions shared by the jobs.

Date differences here count calendar *boundaries* crossed, the way SQL
warehouses define ``datediff(unit, a, b)``: January 31 to February 1 is one
month and 10:59 to 11:01 is one hour.  Spark's ``timestampdiff`` counts whole
elapsed units instead, so both sides are truncated to the unit first.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(value) -> Column:
    """A date literal from a ``date`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return F.lit(value)


def lit_ts(value) -> Column:
    """A zone-less timestamp literal from a date, datetime or text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    # Text casts to a zone-less timestamp without passing through the
    # session time zone, unlike a Python datetime literal.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_date_value(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_ts_value(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def add_months_value(value: dt.date, months: int) -> dt.date:
    """Python twin of Spark's ``add_months`` for literal parameters."""
    month_index = value.year * 12 + value.month - 1 + months
    year, month = divmod(month_index, 12)
    month += 1
    if month == 12:
        last = 31
    else:
        last = (dt.date(year, month + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(value.day, last))


def months_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Month boundaries crossed from ``start`` to ``end``."""
    s, e = col(start), col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def years_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.year(col(end)) - F.year(col(start))


def days_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Day boundaries crossed; timestamps are reduced to their dates."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


_EPOCH = dt.datetime(1970, 1, 1)
_UNIT_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000}


def epoch_micros(c: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (no session zone)."""
    return F.timestamp_diff("MICROSECOND", lit_ts(_EPOCH), col(c).cast("timestamp_ntz"))


def floor_div(c: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return ((c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)).cast("long")


def _trunc_diff(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    size = _UNIT_MICROS[unit]
    return floor_div(epoch_micros(end), size) - floor_div(epoch_micros(start), size)


def minutes_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``."""
    return _trunc_diff("minute", start, end)


def hours_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``."""
    return _trunc_diff("hour", start, end)


def seconds_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds elapsed, truncated toward zero."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def week_start_sunday(d: ColumnOrName) -> Column:
    """The Sunday that starts the week of ``d``."""
    c = F.to_date(col(d))
    return F.date_sub(c, F.dayofweek(c) - 1)


def weeks_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Sunday-week boundaries crossed from ``start`` to ``end``."""
    return (F.datediff(week_start_sunday(end), week_start_sunday(start)) / 7).cast("int")


def date_key(d: ColumnOrName, null_key: int | None = -1) -> Column:
    """Integer ``yyyyMMdd`` key of a date; ``null_key`` for NULL."""
    c = F.to_date(col(d))
    key = (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
    if null_key is None:
        return key
    return F.coalesce(key, F.lit(null_key).cast("int"))


def strict_least(*cols: ColumnOrName) -> Column:
    """LEAST that is NULL when any input is NULL (warehouse semantics)."""
    cs = [col(c) for c in cols]
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in cs])
    return F.when(any_null, F.lit(None)).otherwise(F.least(*cs))


def strict_greatest(*cols: ColumnOrName) -> Column:
    """GREATEST that is NULL when any input is NULL (warehouse semantics)."""
    cs = [col(c) for c in cols]
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in cs])
    return F.when(any_null, F.lit(None)).otherwise(F.greatest(*cs))


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Double ratio that is NULL on a zero or NULL divisor."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def in_domain(c: ColumnOrName, values) -> Column:
    """Exact, case-sensitive membership; NULL is never a member."""
    c = col(c)
    return c.isNotNull() & c.isin(list(values))


def full_match(c: ColumnOrName, pattern: str) -> Column:
    """Whole-string regex match (``\\z`` so a trailing newline fails)."""
    return col(c).rlike(f"^(?:{pattern})\\z")


def nz(c: ColumnOrName, default=0) -> Column:
    return F.coalesce(col(c), F.lit(default))


def round_half_up(c: ColumnOrName, scale: int = 2) -> Column:
    """Round through a wide decimal so ``1.005`` becomes ``1.01`` exactly."""
    return F.round(col(c).cast("decimal(38,10)"), scale)
