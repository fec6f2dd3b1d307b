"""Expectation reports over the raw tables: row order, column pairs, text
patterns and sums across tables, and statistics held against bounds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions.exprs import full_match
from subscriber_analytics.operators.ordered import grouped_quantiles, previous_in_group
from subscriber_analytics.sources.bronze import read_source

# Causes that fit each outage type.
CAUSES_BY_TYPE = {
    "Planned": ("Maintenance",),
    "Unplanned": ("Equipment Failure", "Weather", "Power Outage", "Fiber Cut"),
}
EDGE_SPACE = r"^ | \z"


def count_failures(df: DataFrame, **conditions: Column) -> DataFrame:
    """One row per named condition with the rows that break it; NULL passes.
    All conditions are counted in one scan."""
    counts = df.agg(*[F.count(F.when(~ok, 1)).alias(name) for name, ok in conditions.items()])
    pairs = F.array(*[F.struct(F.lit(n).alias("expectation"), F.col(n).alias("failures")) for n in conditions])
    return counts.select(F.inline(pairs))


def values_increasing(df: DataFrame, group: str, order, value: str, bucket: Column, strictly: bool = True):
    """Frame and condition for ``count_failures``: ``value`` grows along ``order`` in each group."""
    ordered = previous_in_group(df, [group], order, [value], bucket)
    before = F.col(f"prev_{value}")
    return ordered, (F.col(value) > before) if strictly else (F.col(value) >= before)


def matches_any(column: str, patterns, like: bool = False) -> Column:
    """The text fits at least one pattern (``LIKE``, or a regular expression found in it)."""
    return reduce(lambda a, b: a | b, [F.col(column).like(p) if like else F.col(column).rlike(p) for p in patterns])


def sums_agree(df: DataFrame, other: DataFrame, key: str, value: str, other_value: str, tolerance: float) -> DataFrame:
    """Per key, whether the two tables' sums differ by at most ``tolerance`` of the first; keys
    whose first sum is not above 0 pass, and a key missing in the other table sums to 0."""
    a = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum(value).alias("a"))
    b = other.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum(other_value).alias("b"))
    gap = F.abs(F.col("a") - F.coalesce("b", F.lit(0)))
    return a.join(b, key, "left").select(key, ((F.col("a") <= 0) | (gap <= F.col("a") * F.lit(str(tolerance)).cast(
        "decimal(6,4)"))).alias("agree"))


def row_value_expectations(tables: dict[str, DataFrame]) -> DataFrame:
    """Failing rows of every ordering, pair, pattern and cross-table expectation."""
    invoices = tables["bil_invoices"]
    dated = invoices.select("customer_id", "invoice_date", "invoice_id").dropna()
    rising, is_rising = values_increasing(dated, "customer_id", ["invoice_date", "invoice_id"], "invoice_id",
                                          F.trunc("invoice_date", "month"))
    # Totals that fall are negated totals that rise; ties in item id are ordered the same way.
    lines = (tables["bil_invoice_items"].select("invoice_id", "item_id", (-F.col("line_total")).alias("minus_total"))
             .dropna())
    falling, is_falling = values_increasing(lines, "invoice_id", ["item_id", "minus_total"], "minus_total",
                                            F.floor(F.col("item_id") / 1_000_000), strictly=False)
    kind, cause = F.col("outage_type"), F.col("cause")
    fits = reduce(lambda a, b: a | b, [(kind == t) & cause.isin(*cs) for t, cs in CAUSES_BY_TYPE.items()])
    parts = [
        count_failures(rising, increasing=is_rising),
        count_failures(falling, decreasing=is_falling),
        count_failures(tables["crm_accounts"], pair_equal=F.col("billing_address") == F.col("shipping_address")),
        count_failures(tables["nwk_outages"], pair_in_set=fits),
        count_failures(
            tables["crm_customers"],
            like_list=matches_any("phone", ["___-___-____", "(___) ___-____"], like=True),
            not_like_list=~matches_any("email", ["%@localhost%", "% %"], like=True),
            regex_list=full_match("zip_code", "[0-9]{5}") | full_match("zip_code", "[0-9]{5}-[0-9]{4}"),
            not_regex=~matches_any("first_name", [EDGE_SPACE])),
        count_failures(tables["sup_tickets"], not_regex_list=~matches_any("subject", [EDGE_SPACE, "[A-Z]{4}"])),
        count_failures(sums_agree(invoices, tables["bil_payments"], "currency_code", "total_amount", "amount", 0.2),
                       equal_expression=F.col("agree")),
    ]
    return reduce(DataFrame.unionByName, parts)


ROW_VALUE_EXPECTATIONS_SQL = r"""
SELECT 'increasing' AS expectation, count(*) AS failures FROM (
  SELECT invoice_id, lag(invoice_id) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS p FROM bil_invoices
  WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND invoice_id IS NOT NULL) WHERE invoice_id <= p
UNION ALL SELECT 'decreasing', count(*) FROM (
  SELECT line_total, lag(line_total) OVER (PARTITION BY invoice_id ORDER BY item_id, line_total DESC) AS p FROM bil_invoice_items
  WHERE invoice_id IS NOT NULL AND item_id IS NOT NULL AND line_total IS NOT NULL) WHERE line_total > p
UNION ALL SELECT 'pair_equal', count(*) FROM crm_accounts WHERE billing_address <> shipping_address
UNION ALL SELECT 'pair_in_set', count(*) FROM nwk_outages WHERE NOT ((outage_type = 'Planned' AND cause = 'Maintenance')
  OR (outage_type = 'Unplanned' AND cause IN ('Equipment Failure', 'Weather', 'Power Outage', 'Fiber Cut')))
UNION ALL SELECT 'like_list', count(*) FROM crm_customers WHERE phone NOT LIKE '___-___-____' AND phone NOT LIKE '(___) ___-____'
UNION ALL SELECT 'not_like_list', count(*) FROM crm_customers WHERE email LIKE '%@localhost%' OR email LIKE '% %'
UNION ALL SELECT 'regex_list', count(*) FROM crm_customers WHERE NOT regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?')
UNION ALL SELECT 'not_regex', count(*) FROM crm_customers WHERE first_name LIKE ' %' OR first_name LIKE '% '
UNION ALL SELECT 'not_regex_list', count(*) FROM sup_tickets
  WHERE subject LIKE ' %' OR subject LIKE '% ' OR regexp_matches(subject, '[A-Z]{4}')
UNION ALL SELECT 'equal_expression', count(*) FROM
  (SELECT currency_code, sum(total_amount) AS a FROM bil_invoices WHERE currency_code IS NOT NULL GROUP BY 1) i
  LEFT JOIN (SELECT currency_code, sum(amount) AS b FROM bil_payments GROUP BY 1) p USING (currency_code)
  WHERE a > 0 AND abs(a - coalesce(b, 0)) > 0.2 * a
"""

# Inclusive lower and upper bound of each statistic; None leaves a side open.
INVOICE_BOUNDS = {
    "min": (0, None), "max": (None, 100_000), "mean": (50, 1000), "median": (50, 200), "quantile_95": (None, 2000),
    "stdev": (None, 8000), "sum": (0, None), "unique_count": (10, None), "unique_proportion": (0.9, None),
    "tax_share": (0, 0.1),
}


def statistic_bounds_report(invoices: DataFrame, bounds: dict = INVOICE_BOUNDS) -> DataFrame:
    """Statistics of the invoice amount per status, each held against its bounds.

    A statistic without a value passes.  Distinct amounts are counted on one row
    per status and amount, and percentiles are exact.
    """
    amount = F.col("total_amount")
    per_amount = invoices.groupBy("status", "total_amount").agg(F.count(F.lit(1)).alias("n"))
    distinct = per_amount.groupBy("status").agg(F.count("total_amount").alias("unique_count"))
    plain = invoices.groupBy("status").agg(
        F.min(amount).alias("min"), F.max(amount).alias("max"), F.avg(amount.cast("double")).alias("mean"),
        F.stddev_samp(amount.cast("double")).alias("stdev"), F.sum(amount).alias("sum"), F.count(amount).alias("n"),
        F.sum("tax_amount").alias("tax"))
    ranks = grouped_quantiles(invoices, ["status"], "total_amount", {"median": 0.5, "quantile_95": 0.95}, bucket_width=10)
    stats = plain
    for other in (distinct, ranks):
        renamed = other.withColumnRenamed("status", "_status")
        stats = stats.join(renamed, F.col("status").eqNullSafe(F.col("_status")), "left").drop("_status")
    stats = (stats.withColumn("unique_proportion", F.try_divide("unique_count", "n"))
             .withColumn("tax_share", F.try_divide(F.col("tax").cast("double"), F.col("sum").cast("double"))))
    rows = F.array(*[F.struct(F.lit(name).alias("statistic"), F.col(name).cast("double").alias("observed"),
                              F.lit(lo).cast("double").alias("lower_bound"), F.lit(hi).cast("double").alias("upper_bound"))
                     for name, (lo, hi) in bounds.items()])
    outside = (F.col("observed") < F.col("lower_bound")) | (F.col("observed") > F.col("upper_bound"))
    return (stats.select("status", F.inline(rows))
            .withColumn("passed", ~F.coalesce(outside, F.lit(False))))


STATISTIC_BOUNDS_REPORT_SQL = """
WITH s AS (SELECT status, min(total_amount)::DOUBLE AS "min", max(total_amount)::DOUBLE AS "max", avg(total_amount::DOUBLE) AS mean,
    quantile_cont(total_amount::DOUBLE, 0.5) AS median, quantile_cont(total_amount::DOUBLE, 0.95) AS quantile_95,
    stddev_samp(total_amount::DOUBLE) AS stdev, sum(total_amount)::DOUBLE AS "sum", count(DISTINCT total_amount)::DOUBLE AS unique_count,
    count(DISTINCT total_amount) / nullif(count(total_amount), 0) AS unique_proportion,
    sum(tax_amount)::DOUBLE / nullif(sum(total_amount), 0)::DOUBLE AS tax_share FROM bil_invoices GROUP BY status),
b AS (SELECT * FROM (VALUES ('min', 0, NULL), ('max', NULL, 100000), ('mean', 50, 1000), ('median', 50, 200),
    ('quantile_95', NULL, 2000), ('stdev', NULL, 8000), ('sum', 0, NULL), ('unique_count', 10, NULL),
    ('unique_proportion', 0.9, NULL), ('tax_share', 0, 0.1)) v(statistic, lower_bound, upper_bound)),
j AS (SELECT s.status, b.statistic, CASE b.statistic WHEN 'min' THEN "min" WHEN 'max' THEN "max" WHEN 'mean' THEN mean
    WHEN 'median' THEN median WHEN 'quantile_95' THEN quantile_95 WHEN 'stdev' THEN stdev WHEN 'sum' THEN "sum"
    WHEN 'unique_count' THEN unique_count WHEN 'unique_proportion' THEN unique_proportion ELSE tax_share END AS observed,
    lower_bound::DOUBLE AS lower_bound, upper_bound::DOUBLE AS upper_bound FROM s, b)
SELECT *, NOT coalesce(observed < lower_bound OR observed > upper_bound, false) AS passed FROM j
"""


def run_row_value_expectations(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ("bil_invoices", "bil_invoice_items", "bil_payments", "crm_accounts", "crm_customers", "nwk_outages",
             "sup_tickets")
    return row_value_expectations({n: read_source(spark, base_dir, n) for n in names})


def run_statistic_bounds_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return statistic_bounds_report(read_source(spark, base_dir, "bil_invoices"))
