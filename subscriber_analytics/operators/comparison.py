"""Comparison of two large tables that should be equal.

Both tables are summed up by ranges of a key: rows are counted and hashed on
the map side, and only one checksum per range is shuffled.  Ranges that differ
are split further and summed up again, until few rows are left; those alone are
compared row by row.  Equal tables are thus told equal without moving a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ranges summed up at once, at most.
RANGES = 4096
# Differing ranges with no more rows than this are compared row by row.
DIRECT_ROWS = 1_000_000


def _checksums(table: DataFrame, group: Column, columns: list[str]) -> DataFrame:
    """Rows, and two sums over their hashes, by group: equal for equal rows in any order."""
    return table.groupBy(group.alias("range")).agg(
        F.count("*").alias("rows"), F.bit_xor(F.xxhash64(*columns)).alias("xor"),
        F.sum(F.pmod(F.xxhash64(F.lit(1), *columns), F.lit(1 << 31))).alias("total"))


def _differing(a: DataFrame, b: DataFrame, group: Column, columns: list[str]) -> tuple[list, int]:
    """Ranges whose checksums differ, and the rows that both tables have there."""
    sums = [_checksums(table, group, columns).select("range", F.struct("rows", "xor", "total").alias(side))
            for table, side in ((a, "a"), (b, "b"))]
    found = sums[0].join(sums[1], "range", "full").filter(~F.col("a").eqNullSafe(F.col("b")))
    rows = found.select("range", (F.coalesce("a.rows", F.lit(0)) + F.coalesce("b.rows", F.lit(0))).alias("rows")).collect()
    return sorted(row.range for row in rows), sum(row.rows for row in rows)


def differing_rows(a: DataFrame, b: DataFrame, key: str, ranges: int = RANGES, direct_rows: int = DIRECT_ROWS) -> DataFrame:
    """Distinct rows that only one of two tables has, with ``which_diff`` in front.

    ``which_diff`` is ``a_minus_b`` for rows missing in ``b`` and ``b_minus_a``
    for rows missing in ``a``.  All columns of ``a`` are compared, null being
    equal to null; how often a row repeats doesn't matter.  ``key`` is a
    whole-number column whose ranges tend to hold rows written together.  Rows
    without a key form a range of their own.
    """
    columns = a.columns
    b = b.select(columns)
    bounds = a.select(key).union(b.select(key)).agg(F.min(key), F.max(key)).first()
    low, span = bounds[0] or 0, (bounds[1] or 0) - (bounds[0] or 0) + 1
    width = max(1, -(-span // ranges))

    def number(width: int) -> Column:
        return F.coalesce(F.floor((F.col(key).cast("decimal(20,0)") - low) / width).cast("long"), F.lit(-1))

    wanted, rows = _differing(a, b, number(width), columns)
    while rows > direct_rows and width > 1 and 2 * len(wanted) <= ranges:
        finer = max(1, width * len(wanted) // ranges)
        inside = number(width).isin(wanted)
        a, b = a.filter(inside), b.filter(inside)
        wanted, rows = _differing(a, b, number(finer), columns)
        width = finer
    inside = number(width).isin(wanted)
    if wanted and wanted[0] >= 0:
        # Also as plain bounds, which reach the scan.
        inside &= F.col(key).between(low + wanted[0] * width, low + (wanted[-1] + 1) * width - 1)
    sides = [table.filter(inside).select(*columns, F.lit(side).alias("which_diff"))
             for table, side in ((a, "a_minus_b"), (b, "b_minus_a"))]
    return (sides[0].union(sides[1]).groupBy(*columns)
            .agg(F.min("which_diff").alias("which_diff"), F.max("which_diff").alias("_last"))
            .filter(F.col("which_diff") == F.col("_last")).select("which_diff", *columns))
