"""Generic column and table tests that return their violations.

An empty result means the test passes.  A predicate that evaluates to NULL
is not a violation unless the test says so.  Order-dependent tests
(``mutually_exclusive_ranges``, ``sequential_values``) use
:func:`previous_in_group`, so one large group is still spread over many
tasks when a bucket of the sort key is given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.operators.ordered import previous_in_group


def _expr(e) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Duplicated non-NULL values with their counts."""
    return unique_combination_of_columns(df.filter(F.col(column).isNotNull()), [column])


def unique_combination_of_columns(df: DataFrame, columns) -> DataFrame:
    """Duplicated key tuples with counts; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose non-NULL value is outside the list."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def not_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct forbidden values that occur."""
    return df.filter(F.col(column).isin(list(values))).select(column).distinct()


def relationships(df: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent (parent keys reduced to
    distinct values before the anti join)."""
    parents = to.select(F.col(field).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return df.filter(F.col(column).isNotNull()).join(parents, column, "left_anti")


def relationships_where(df: DataFrame, column: str, to: DataFrame, field: str,
                        from_condition="1=1", to_condition="1=1") -> DataFrame:
    """As :func:`relationships`, after filtering each side."""
    return relationships(df.filter(_expr(from_condition)), column, to.filter(_expr(to_condition)), field)


def positive_values(df: DataFrame, column: str) -> DataFrame:
    """Negative values (zero passes)."""
    return df.filter(F.col(column) < 0)


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                   inclusive: bool = True) -> DataFrame:
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        bad = bad | ((c > max_value) if inclusive else (c >= max_value))
    return df.filter(F.coalesce(bad, F.lit(False)))


def expression_is_true(df: DataFrame, expression) -> DataFrame:
    """Rows where the expression is false (NULL passes)."""
    return df.filter(~F.coalesce(_expr(expression), F.lit(True)))


def business_rule_test(df: DataFrame, rule_name: str, rule) -> DataFrame:
    """One row: rows where the rule is false, with PASS or FAIL."""
    agg = df.agg(F.count(F.when(~F.coalesce(_expr(rule), F.lit(True)), 1)).alias("failures"))
    return agg.select(F.lit(rule_name).alias("rule_name"), "failures",
                      F.when(F.col("failures") == 0, "PASS").otherwise("FAIL").alias("status"))


def referential_integrity_test(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """One row: the number of orphan child rows."""
    return relationships(child, child_key, parent, parent_key).agg(F.count(F.lit(1)).alias("orphans"))


def at_least_one(df: DataFrame, column: str, group_by=None) -> DataFrame:
    """Groups (or the table) with no non-NULL value."""
    group_by = list(group_by or [])
    agg = (df.groupBy(*group_by) if group_by else df).agg(F.count(column).alias("filler"))
    return agg.filter(F.col("filler") == 0)


def not_constant(df: DataFrame, column: str, group_by=None) -> DataFrame:
    """Groups (or the table) with exactly one distinct value."""
    group_by = list(group_by or [])
    agg = (df.groupBy(*group_by) if group_by else df).agg(F.count_distinct(column).alias("distinct_values"))
    return agg.filter(F.col("distinct_values") == 1)


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.filter(c == "")


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        group_by=None) -> DataFrame:
    """Groups whose non-NULL share lies outside [at_least, at_most]."""
    group_by = list(group_by or [])
    agg = (df.groupBy(*group_by) if group_by else df).agg(
        (F.count(column) / F.count(F.lit(1))).alias("not_null_proportion"))
    p = F.col("not_null_proportion")
    return agg.filter((p < at_least) | (p > at_most))


_UNITS = {"day": "DAY", "hour": "HOUR", "minute": "MINUTE", "week": "WEEK", "month": "MONTH", "year": "YEAR"}


def recency(df: DataFrame, field: str, datepart: str, interval: int, as_of,
            ignore_time_component: bool = False, group_by=None) -> DataFrame:
    """Groups whose latest value is older than ``interval`` ``datepart``s
    before ``as_of``.  An empty table passes."""
    from subscriber_analytics.functions.exprs import lit_ts
    group_by = list(group_by or [])
    cutoff = F.timestamp_add(_UNITS[datepart], F.lit(-interval), lit_ts(as_of))
    v = F.col(field).cast("timestamp_ntz")
    if ignore_time_component:
        v = F.to_date(v).cast("timestamp_ntz")
        cutoff = F.to_date(cutoff).cast("timestamp_ntz")
    agg = (df.groupBy(*group_by) if group_by else df).agg(F.max(v).alias("most_recent"), F.count(F.lit(1)).alias("n"))
    return agg.filter((F.col("n") > 0) & (F.col("most_recent") < cutoff)).drop("n")


def cardinality_equality(df: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """(value, count) pairs found in only one of the two tables."""
    a = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    b = to.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return a.exceptAll(b).withColumn("side", F.lit("a")).unionByName(
        b.exceptAll(a).withColumn("side", F.lit("b")))


def _grouped_counts(df: DataFrame, group_by, name: str) -> DataFrame:
    group_by = list(group_by or [])
    if not group_by:
        return df.agg(F.count(F.lit(1)).alias(name)).withColumn("_g", F.lit(1))
    return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(name))


def equal_rowcount(df: DataFrame, compare: DataFrame, group_by=None) -> DataFrame:
    """Per group present on both sides, the absolute row-count difference
    (non-zero rows only)."""
    keys = list(group_by or []) or ["_g"]
    j = _grouped_counts(df, group_by, "a").join(_grouped_counts(compare, group_by, "b"), keys)
    return j.select(*keys, F.abs(F.col("a") - F.col("b")).alias("diff_count")).filter(F.col("diff_count") > 0)


def fewer_rows_than(df: DataFrame, compare: DataFrame, group_by=None) -> DataFrame:
    """Per group, the excess rows of ``df`` over ``compare``, or 1 when equal."""
    keys = list(group_by or []) or ["_g"]
    j = _grouped_counts(df, group_by, "a").join(_grouped_counts(compare, group_by, "b"), keys)
    excess = F.when(F.col("a") == F.col("b"), 1).when(F.col("a") > F.col("b"), F.col("a") - F.col("b")).otherwise(0)
    return j.select(*keys, excess.alias("row_count_delta")).filter(F.col("row_count_delta") > 0)


def equality(df: DataFrame, compare: DataFrame, compare_columns=None) -> DataFrame:
    """Symmetric set difference over the compared columns, labelled by side."""
    cols = list(compare_columns or df.columns)
    a, b = df.select(*cols).distinct(), compare.select(*cols).distinct()
    return (a.subtract(b).withColumn("which_diff", F.lit("a_minus_b"))
            .unionByName(b.subtract(a).withColumn("which_diff", F.lit("b_minus_a"))))


def _month_bucket(c: Column) -> Column:
    return F.coalesce(F.year(c) * 12 + F.month(c), F.lit(10**7))


def _bucket_for(df: DataFrame, column: str, bucket_width=None) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return _month_bucket(F.col(column))
    if bucket_width:
        return F.coalesce(F.floor(F.col(column) / F.lit(bucket_width)), F.lit(10**12))
    return F.lit(0)


def mutually_exclusive_ranges(df: DataFrame, lower_bound_column: str, upper_bound_column: str,
                              partition_by=None, gaps: str = "allowed",
                              zero_length_range_allowed: bool = False, bucket_width=None) -> DataFrame:
    """Rows whose range is missing a bound, inverted (or zero-length when not
    allowed), or breaks the gap rule against the previous range of its
    partition: ``allowed`` forbids overlap, ``not_allowed`` needs each range
    to start where the previous ended, ``required`` needs a gap."""
    lo, hi = lower_bound_column, upper_bound_column
    parts = list(partition_by or [])
    prev = previous_in_group(df, parts, [lo, hi], [hi], _bucket_for(df, lo, bucket_width), prefix="_prev_")
    p = F.col(f"_prev_{hi}")
    ordered = (F.col(lo) <= F.col(hi)) if zero_length_range_allowed else (F.col(lo) < F.col(hi))
    gap_ok = {"allowed": F.col(lo) >= p, "not_allowed": F.col(lo) == p, "required": F.col(lo) > p}[gaps]
    reason = (F.when(F.col(lo).isNull(), "lower_bound_not_null").when(F.col(hi).isNull(), "upper_bound_not_null")
              .when(~ordered, "lower_bound_less_than_upper_bound")
              .when(~F.coalesce(gap_ok, F.lit(True)), f"gaps_{gaps}"))
    return prev.withColumn("violation", reason).filter(F.col("violation").isNotNull()).drop(f"_prev_{hi}", "_is_first")


def sequential_values(df: DataFrame, column: str, interval=1, datepart: str | None = None,
                      group_by=None, bucket_width=None) -> DataFrame:
    """Rows that are not exactly one step after the previous row (by value
    order within the group).  Dates step by ``interval`` ``datepart``s."""
    prev = previous_in_group(df, list(group_by or []), [column], [column],
                             _bucket_for(df, column, bucket_width), prefix="_prev_")
    p = F.col(f"_prev_{column}")
    if datepart:
        if datepart == "month":
            expected = F.add_months(p, interval)
        elif datepart == "day":
            expected = F.date_add(p, interval)
        else:
            expected = F.timestamp_add(_UNITS[datepart], F.lit(interval), p)
    else:
        expected = p + F.lit(interval)
    return (prev.filter(~F.col("_is_first") & (F.col(column) != expected))
            .withColumnRenamed(f"_prev_{column}", f"previous_{column}").drop("_is_first"))


def check_report(checks: dict, error_if: int = 0, warn_if: int = 0) -> DataFrame:
    """Reduce named violation DataFrames to failure counts with warn and
    error flags (error when failures > ``error_if``, warn when > ``warn_if``)."""
    parts = [df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures")
             for name, df in checks.items()]
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select("test_name", "failures", (F.col("failures") > warn_if).alias("warn"),
                      (F.col("failures") > error_if).alias("error"))
