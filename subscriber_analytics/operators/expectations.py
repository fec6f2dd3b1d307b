"""Table and column expectations as aggregate DataFrame operators.

Every expectation returns one row: ``expectation``, ``table_name``,
``target`` (the columns it reads), ``observed`` (the measured value as
text), ``failures`` (failing rows or groups, or 1/0 for a table-level
bound) and ``passed``.  Each is a single aggregate (plus a join of two
one-row aggregates for cross-table checks), so they compose into suites
that cost one scan per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.operators.reshape import with_scalars


def _result(df_one_row: DataFrame, expectation: str, table: str, target: str,
            observed: Column, failures: Column) -> DataFrame:
    return df_one_row.select(
        F.lit(expectation).alias("expectation"), F.lit(table).alias("table_name"), F.lit(target).alias("target"),
        observed.cast("string").alias("observed"), failures.cast("long").alias("failures")
    ).withColumn("passed", F.col("failures") == 0)


def _between(value: Column, lo=None, hi=None, strictly: bool = False) -> Column:
    ok = F.lit(True)
    if lo is not None:
        ok = ok & ((value > lo) if strictly else (value >= lo))
    if hi is not None:
        ok = ok & ((value < hi) if strictly else (value <= hi))
    return F.coalesce(ok, F.lit(False))


def row_count_between(df: DataFrame, table: str, lo=None, hi=None) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("v"))
    return _result(agg, "row_count_between", table, "*", F.col("v"),
                   F.when(_between(F.col("v"), lo, hi), 0).otherwise(1))


def distinct_count_between(df: DataFrame, table: str, column: str, lo=None, hi=None) -> DataFrame:
    agg = df.agg(F.count_distinct(column).alias("v"))
    return _result(agg, "distinct_count_between", table, column, F.col("v"),
                   F.when(_between(F.col("v"), lo, hi), 0).otherwise(1))


def row_count_equal_other_table(df: DataFrame, table: str, other: DataFrame, other_table: str,
                                factor: float = 1.0) -> DataFrame:
    a = df.agg(F.count(F.lit(1)).alias("a"))
    b = other.agg(F.count(F.lit(1)).alias("b"))
    j = with_scalars(a, b)
    return _result(j, "row_count_equal_other_table", table, other_table,
                   F.concat_ws(" vs ", F.col("a").cast("string"), (F.col("b") * factor).cast("string")),
                   F.when(F.col("a") == F.col("b") * factor, 0).otherwise(1))


def distinct_count_equal_other_table(df: DataFrame, table: str, column: str, other: DataFrame,
                                     other_table: str, other_column: str) -> DataFrame:
    a = df.agg(F.count_distinct(column).alias("a"))
    b = other.agg(F.count_distinct(other_column).alias("b"))
    j = with_scalars(a, b)
    return _result(j, "distinct_count_equal_other_table", table, f"{column} ~ {other_table}.{other_column}",
                   F.concat_ws(" vs ", F.col("a").cast("string"), F.col("b").cast("string")),
                   F.when(F.col("a") == F.col("b"), 0).otherwise(1))


def distinct_values_equal_set(df: DataFrame, table: str, column: str, values) -> DataFrame:
    """Distinct values found on one side only (a NULL value counts as outside)."""
    values = list(values)
    per = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    agg = per.agg(
        F.count(F.when(F.col("v").isNull() | ~F.col("v").isin(values), 1)).alias("extra"),
        F.count_distinct(F.when(F.col("v").isin(values), F.col("v"))).alias("seen"))
    missing = F.lit(len(values)) - F.col("seen")
    return _result(agg, "distinct_values_equal_set", table, column,
                   F.concat_ws(" ", F.lit("extra"), F.col("extra").cast("string"), F.lit("missing"),
                               missing.cast("string")),
                   F.col("extra") + missing)


def null_proportion_between(df: DataFrame, table: str, column: str, lo=None, hi=None) -> DataFrame:
    agg = df.agg((F.count(F.when(F.col(column).isNull(), 1)) / F.count(F.lit(1))).alias("v"))
    return _result(agg, "null_proportion_between", table, column, F.round("v", 6),
                   F.when(_between(F.col("v"), lo, hi), 0).otherwise(1))


def column_is_constant(df: DataFrame, table: str, column: str) -> DataFrame:
    """The column holds one distinct non-NULL value (and no NULL)."""
    agg = df.agg(F.count_distinct(column).alias("d"), F.count(F.when(F.col(column).isNull(), 1)).alias("nulls"))
    return _result(agg, "column_is_constant", table, column, F.col("d"),
                   F.when((F.col("d") == 1) & (F.col("nulls") == 0), 0).otherwise(1))


def multicolumn_sum_equal(df: DataFrame, table: str, columns, total) -> DataFrame:
    """The column totals, added together, equal ``total`` (a table-level check)."""
    agg = df.agg(reduce(lambda a, b: a + b, [F.coalesce(F.sum(c), F.lit(0)) for c in columns]).alias("v"))
    return _result(agg, "multicolumn_sum_equal", table, "+".join(columns), F.col("v"),
                   F.when(F.col("v") == F.lit(total), 0).otherwise(1))


def unique_within_record(df: DataFrame, table: str, columns, ignore_if: str = "all_values_are_missing") -> DataFrame:
    """Rows whose listed columns hold repeated non-NULL values."""
    vals = F.array_compact(F.array(*[F.col(c).cast("string") for c in columns]))
    if ignore_if == "all_values_are_missing":
        skip = F.size(vals) == 0
    else:
        skip = F.size(vals) < len(columns)
    bad = ~skip & (F.size(F.array_distinct(vals)) < F.size(vals))
    agg = df.agg(F.count(F.when(bad, 1)).alias("v"))
    return _result(agg, "unique_within_record", table, ",".join(columns), F.col("v"), F.col("v"))


def compound_columns_unique(df: DataFrame, table: str, columns) -> DataFrame:
    """Tuples occurring more than once, skipping rows with every part NULL."""
    present = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])
    dup = (df.filter(present).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.count(F.when(F.col("n") > 1, 1)).alias("v")))
    return _result(dup, "compound_columns_unique", table, ",".join(columns), F.col("v"), F.col("v"))


def column_pair_greater(df: DataFrame, table: str, a: str, b: str, or_equal: bool = False) -> DataFrame:
    ok = (F.col(a) >= F.col(b)) if or_equal else (F.col(a) > F.col(b))
    agg = df.agg(F.count(F.when(~F.coalesce(ok, F.lit(True)), 1)).alias("v"))
    return _result(agg, "column_pair_greater", table, f"{a}>{'=' if or_equal else ''}{b}", F.col("v"), F.col("v"))


def consistent_casing(df: DataFrame, table: str, column: str) -> DataFrame:
    """Lower-cased values that occur in more than one casing."""
    per = (df.filter(F.col(column).isNotNull()).groupBy(F.lower(column).alias("low"))
           .agg(F.count_distinct(column).alias("forms")))
    agg = per.agg(F.count(F.when(F.col("forms") > 1, 1)).alias("v"))
    return _result(agg, "consistent_casing", table, column, F.col("v"), F.col("v"))


def values_in_set(df: DataFrame, table: str, column: str, values) -> DataFrame:
    """Rows outside the set; NULL fails."""
    bad = F.col(column).isNull() | ~F.col(column).isin(list(values))
    agg = df.agg(F.count(F.when(bad, 1)).alias("v"))
    return _result(agg, "values_in_set", table, column, F.col("v"), F.col("v"))


def value_lengths_between(df: DataFrame, table: str, column: str, lo=None, hi=None) -> DataFrame:
    length = F.length(column)
    agg = df.agg(F.count(F.when(F.col(column).isNotNull() & ~_between(length, lo, hi), 1)).alias("v"))
    return _result(agg, "value_lengths_between", table, column, F.col("v"), F.col("v"))


def most_common_value_in_set(df: DataFrame, table: str, column: str, values, top_n: int = 1) -> DataFrame:
    """The value at frequency rank ``top_n`` (ties by value) is in the set.

    Values are counted per label first, so the ranking window sees one row
    per distinct value.
    """
    from pyspark.sql import Window
    counts = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("r", F.row_number().over(
        Window.orderBy(F.col("n").desc(), F.col("v").asc_nulls_last())))
    pick = ranked.agg(F.max(F.when(F.col("r") == top_n, F.col("v"))).alias("v"))
    return _result(pick, "most_common_value_in_set", table, column, F.col("v"),
                   F.when(F.col("v").isin(list(values)), 0).otherwise(1))


def suite(parts) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)
