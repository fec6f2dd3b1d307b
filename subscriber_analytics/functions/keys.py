"""Surrogate keys: hashed, piped and padded forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_analytics.functions.exprs import ColumnOrName, col

# Marker written in place of NULL by the dash-joined surrogate key.
DASH_NULL_MARKER = "_dbt_utils_surrogate_key_null_"
# Marker written in place of NULL by the pipe-joined surrogate key.
PIPE_NULL_MARKER = "NULL"


def as_text(c: ColumnOrName) -> Column:
    """Text form used inside keys: integers in decimal, dates as yyyy-MM-dd."""
    return col(c).cast("string")


def surrogate_key(*fields: ColumnOrName, separator: str = "-",
                  null_marker: str = DASH_NULL_MARKER) -> Column:
    """MD5 hex of the fields' text joined by ``separator``.

    NULLs are replaced by ``null_marker`` first, because ``concat_ws`` would
    otherwise skip them and make ``(a, NULL)`` collide with ``(NULL, a)``.
    """
    parts = [F.coalesce(as_text(f), F.lit(null_marker)) for f in fields]
    return F.md5(F.concat_ws(separator, *parts))


def pipe_surrogate_key(*fields: ColumnOrName) -> Column:
    """MD5 hex of the fields joined by ``|`` with ``NULL`` for missing values."""
    return surrogate_key(*fields, separator="|", null_marker=PIPE_NULL_MARKER)


def customer_code(customer_id: ColumnOrName) -> Column:
    """``CUST_`` plus the id zero-padded to 10 characters; ``-1`` for NULL.

    ``lpad`` cuts ids longer than ten characters to their first ten.
    """
    c = col(customer_id)
    return F.when(c.isNull(), F.lit("-1")).otherwise(
        F.concat(F.lit("CUST_"), F.lpad(c.cast("string"), 10, "0")))


def id_key(c: ColumnOrName) -> Column:
    """MD5 hex of one id as decimal text (the dimension keys)."""
    return F.md5(col(c).cast("string"))


def row_hash(*fields: ColumnOrName) -> Column:
    """64-bit hash of the fields, which tells NULLs apart by their place.

    ``xxhash64`` alone skips NULLs, so ``(a, NULL)`` and ``(NULL, a)`` would agree.
    """
    return F.xxhash64(*[col(f) for f in fields], *[col(f).isNull() for f in fields])
