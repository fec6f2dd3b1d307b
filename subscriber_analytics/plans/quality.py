"""Data-quality reports over the raw sources: duplicate keys, line audits,
missing days, temporal order, range overlaps, monthly sequences, payment
reconciliation, column profiles and quantiles.

Each report returns the failing rows (or one row per rule with a failure
count), so an empty result means the check passes.  Order-dependent checks
use :func:`previous_in_group`, which stays distributed when one group (for
example all rows with a NULL customer) is a large share of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.operators.ordered import exact_quantiles, previous_in_group
from subscriber_analytics.operators.reshape import with_scalars
from subscriber_analytics.sources.bronze import read_source

# Bucket for NULL sort keys: after every month index, so NULLs sort last.
_NULL_BUCKET = 10**7


def month_bucket(d) -> F.Column:
    return F.coalesce(F.year(d) * 12 + F.month(d), F.lit(_NULL_BUCKET))


def usage_duplicate_keys(usage: DataFrame) -> DataFrame:
    """Natural-key tuples of meter reads that occur on more than one row."""
    keys = ["usage_id", "assignment_id", "usage_date", "usage_type"]
    return (usage.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


USAGE_DUPLICATE_KEYS_SQL = """
SELECT usage_id, assignment_id, usage_date, usage_type, count(*) AS occurrences
FROM nwk_usage GROUP BY ALL HAVING count(*) > 1
"""


def invoice_line_audit(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Invoices whose lines differ from the total by more than max(half the total, 100)."""
    sums = (items.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id")
            .agg(F.sum("line_total").cast("decimal(28,2)").alias("calculated_total")))
    j = invoices.select("invoice_id", "total_amount").join(sums, "invoice_id")
    diff = F.abs(F.col("total_amount") - F.col("calculated_total")).cast("decimal(29,2)")
    return (j.select("invoice_id", "total_amount", "calculated_total", diff.alias("difference"))
            .filter(F.col("difference") > F.greatest(F.col("total_amount") * 0.5, F.lit(100))))


INVOICE_LINE_AUDIT_SQL = """
WITH s AS (SELECT invoice_id, CAST(sum(line_total) AS DECIMAL(28,2)) AS calculated_total
           FROM bil_invoice_items WHERE invoice_id IS NOT NULL GROUP BY invoice_id)
SELECT i.invoice_id, i.total_amount, s.calculated_total,
       CAST(abs(i.total_amount - s.calculated_total) AS DECIMAL(29,2)) AS difference
FROM bil_invoices i JOIN s ON i.invoice_id = s.invoice_id
WHERE abs(i.total_amount - s.calculated_total) > greatest(i.total_amount * 0.5, 100)
"""


def usage_missing_days(usage: DataFrame) -> DataFrame:
    """Days from the first usage date (inclusive) to the last (exclusive) with no read.

    The day list is generated from the one-row date bounds, so its size
    follows the date span, not the row count.
    """
    dated = usage.select("usage_date").filter(F.col("usage_date").isNotNull())
    bounds = dated.agg(F.min("usage_date").alias("lo"), F.max("usage_date").alias("hi"))
    days = (bounds.filter(F.col("hi") > F.col("lo"))
            .select(F.explode(F.sequence("lo", F.date_sub("hi", 1))).alias("missing_date")))
    seen = dated.distinct().withColumnRenamed("usage_date", "missing_date")
    return days.join(seen, "missing_date", "left_anti")


USAGE_MISSING_DAYS_SQL = """
WITH b AS (SELECT min(usage_date) AS lo, max(usage_date) AS hi FROM nwk_usage),
d AS (SELECT CAST(unnest(generate_series(lo, hi - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM b WHERE hi > lo)
SELECT missing_date FROM d WHERE missing_date NOT IN (SELECT usage_date FROM nwk_usage WHERE usage_date IS NOT NULL)
"""

# The ordered pairs checked by the temporal-order report: table, later
# column, comparison, earlier column.
TEMPORAL_RULES = (
    ("nwk_outages", "end_time", ">", "start_time"),
    ("sup_tickets", "resolution_date", ">=", "created_date"),
    ("bil_invoices", "due_date", ">=", "invoice_date"),
    ("prv_service_assignments", "end_date", ">=", "start_date"),
    ("mkt_campaigns", "end_date", ">=", "start_date"),
)


def temporal_order_violations(tables: dict) -> DataFrame:
    """One row per rule: rows where both values exist and are out of order."""
    parts = []
    for table, later, op, earlier in TEMPORAL_RULES:
        df = tables[table]
        ok = F.col(later) > F.col(earlier) if op == ">" else F.col(later) >= F.col(earlier)
        bad = F.col(later).isNotNull() & F.col(earlier).isNotNull() & ~ok
        parts.append(df.agg(F.count(F.when(bad, 1)).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(f"{later} {op} {earlier}").alias("rule"), "failures"))
    return reduce(lambda a, b: a.unionByName(b), parts)


TEMPORAL_ORDER_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{l} {op} {e}' AS rule, count(*) FILTER (WHERE {l} IS NOT NULL AND {e} IS NOT NULL "
    f"AND NOT ({l} {op} {e})) AS failures FROM {t}" for t, l, op, e in TEMPORAL_RULES)


def assignment_range_overlaps(assignments: DataFrame) -> DataFrame:
    """Assignments of one customer and service with missing bounds, inverted
    ranges, or a start before the previous range's end.

    Ranges are ordered by start, then end (NULLs last), then assignment id.
    """
    cols = ["assignment_id", "customer_id", "service_id", "start_date", "end_date"]
    a = previous_in_group(assignments.select(*cols), ["customer_id", "service_id"],
                          ["start_date", "end_date", "assignment_id"], ["end_date"],
                          month_bucket(F.col("start_date")))
    s, e, prev = F.col("start_date"), F.col("end_date"), F.col("prev_end_date")
    reason = (F.when(s.isNull() | e.isNull(), "null_bound").when(s >= e, "not_increasing")
              .when(s < prev, "overlap"))
    return a.select(*cols, reason.alias("reason")).filter(F.col("reason").isNotNull())


ASSIGNMENT_RANGE_OVERLAPS_SQL = """
WITH o AS (
  SELECT assignment_id, customer_id, service_id, start_date, end_date,
         lag(end_date) OVER (PARTITION BY customer_id, service_id ORDER BY start_date NULLS LAST, end_date NULLS LAST, assignment_id NULLS LAST) AS prev_end
  FROM prv_service_assignments),
r AS (SELECT *, CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'null_bound'
                     WHEN start_date >= end_date THEN 'not_increasing'
                     WHEN start_date < prev_end THEN 'overlap' END AS reason FROM o)
SELECT assignment_id, customer_id, service_id, start_date, end_date, reason FROM r WHERE reason IS NOT NULL
"""


def invoice_month_sequence_gaps(invoices: DataFrame) -> DataFrame:
    """Invoices not exactly one calendar month after the customer's previous one.

    Rows of one customer on the same date are ordered by invoice id, so the
    report names the same row on every run.
    """
    inv = invoices.select("invoice_id", "customer_id", "invoice_date").filter(F.col("invoice_date").isNotNull())
    p = previous_in_group(inv, ["customer_id"], ["invoice_date", "invoice_id"], ["invoice_date"],
                          month_bucket(F.col("invoice_date")))
    bad = ~F.col("_is_first") & (F.col("invoice_date") != F.add_months(F.col("prev_invoice_date"), 1))
    return p.filter(bad).select("invoice_id", "customer_id", "invoice_date",
                                F.col("prev_invoice_date").alias("previous_invoice_date"))


INVOICE_MONTH_SEQUENCE_GAPS_SQL = """
WITH o AS (SELECT invoice_id, customer_id, invoice_date,
                  lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id NULLS LAST) AS previous_invoice_date,
                  row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id NULLS LAST) AS rn
           FROM bil_invoices WHERE invoice_date IS NOT NULL)
SELECT invoice_id, customer_id, invoice_date, previous_invoice_date FROM o
WHERE rn > 1 AND invoice_date <> CAST(previous_invoice_date + INTERVAL 1 MONTH AS DATE)
"""


def paid_invoice_payment_reconciliation(invoices: DataFrame, payments: DataFrame,
                                        tolerance_percent: float = 0.01) -> DataFrame:
    """Months whose Paid-invoice total and matching payments differ beyond tolerance."""
    paid = (invoices.filter((F.col("status") == "Paid") & F.col("invoice_date").isNotNull())
            .withColumn("month_start", F.trunc("invoice_date", "month")))
    inv_side = paid.groupBy("month_start").agg(F.sum("total_amount").alias("invoice_side"))
    ids = paid.select("invoice_id", "month_start").filter(F.col("invoice_id").isNotNull()).distinct()
    pay_side = (payments.select("invoice_id", "amount").join(ids, "invoice_id")
                .groupBy("month_start").agg(F.sum("amount").alias("payment_side")))
    j = inv_side.join(pay_side, "month_start", "full_outer")
    i = F.coalesce(F.col("invoice_side"), F.lit(0)).cast("decimal(28,2)")
    p = F.coalesce(F.col("payment_side"), F.lit(0)).cast("decimal(28,2)")
    return (j.select("month_start", i.alias("invoice_side"), p.alias("payment_side"))
            .filter(F.abs(F.col("invoice_side") - F.col("payment_side"))
                    > F.lit(tolerance_percent) * F.abs(F.col("invoice_side"))))


PAID_INVOICE_PAYMENT_RECONCILIATION_SQL = """
WITH paid AS (SELECT *, date_trunc('month', invoice_date)::DATE AS month_start FROM bil_invoices
              WHERE status = 'Paid' AND invoice_date IS NOT NULL),
i AS (SELECT month_start, sum(total_amount) AS s FROM paid GROUP BY 1),
ids AS (SELECT DISTINCT invoice_id, month_start FROM paid WHERE invoice_id IS NOT NULL),
p AS (SELECT ids.month_start, sum(pm.amount) AS s FROM bil_payments pm JOIN ids ON pm.invoice_id = ids.invoice_id GROUP BY 1),
j AS (SELECT coalesce(i.month_start, p.month_start) AS month_start,
             CAST(coalesce(i.s, 0) AS DECIMAL(28,2)) AS invoice_side, CAST(coalesce(p.s, 0) AS DECIMAL(28,2)) AS payment_side
      FROM i FULL JOIN p ON i.month_start = p.month_start)
SELECT * FROM j WHERE abs(invoice_side - payment_side) > 0.01 * abs(invoice_side)
"""

PROFILE_COLUMNS = ("data_consumed", "usage_peak", "usage_cost")


def column_profile(df: DataFrame, columns) -> DataFrame:
    """Exact statistics per numeric column, one row each.

    The moments and counts of every column come from one aggregate (one
    scan); each column's median and 95th percentile come from
    :func:`exact_quantiles`.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_count{i}"),
                 F.count_distinct(c).alias(f"distinct_count{i}"), F.count(c).alias(f"nn{i}"),
                 F.min(v).alias(f"min_value{i}"), F.max(v).alias(f"max_value{i}"), F.sum(v).alias(f"sum_value{i}"),
                 F.avg(v).alias(f"mean_value{i}"), F.stddev_samp(v).alias(f"stddev_value{i}")]
    stats = df.agg(*aggs)
    parts = []
    for i, c in enumerate(columns):
        q = exact_quantiles(df, c, (0.5, 0.95))
        qrow = q.agg(F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median_value"),
                     F.max(F.when(F.col("q") == 0.95, F.col("value"))).alias("p95_value"))
        nn = F.col(f"nn{i}")
        parts.append(with_scalars(stats, qrow).select(
            F.lit(c).alias("column_name"), "row_count", F.col(f"null_count{i}").alias("null_count"),
            F.when(nn > 0, F.col(f"distinct_count{i}")).alias("distinct_count"),
            F.try_divide(F.col(f"distinct_count{i}").cast("double"), nn).alias("unique_proportion"),
            *[F.col(f"{m}{i}").alias(m) for m in ("min_value", "max_value", "sum_value", "mean_value",
                                                  "stddev_value")],
            "median_value", "p95_value"))
    return reduce(lambda a, b: a.unionByName(b), parts)


USAGE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"CASE WHEN count({c}) > 0 THEN count(DISTINCT {c}) END AS distinct_count, "
    f"count(DISTINCT {c})::DOUBLE / nullif(count({c}), 0) AS unique_proportion, "
    f"min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, sum({c}::DOUBLE) AS sum_value, "
    f"avg({c}::DOUBLE) AS mean_value, stddev_samp({c}::DOUBLE) AS stddev_value, "
    f"quantile_cont({c}::DOUBLE, 0.5) AS median_value, quantile_cont({c}::DOUBLE, 0.95) AS p95_value FROM nwk_usage"
    for c in PROFILE_COLUMNS)


def usage_column_profile(usage: DataFrame) -> DataFrame:
    return column_profile(usage, PROFILE_COLUMNS)


QUANTILES = (0.5, 0.9, 0.95, 0.99)


def usage_peak_quantiles_approx(usage: DataFrame, qs=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate peak-usage quantiles per usage type.

    One quantile sketch per group (memory bounded by ``accuracy``); the
    rank error is at most n / accuracy, well inside the 1% promised.
    """
    g = usage.groupBy("usage_type").agg(
        F.count("usage_peak").alias("n"),
        F.percentile_approx(F.col("usage_peak").cast("double"), list(qs), accuracy).alias("vals"))
    return g.select("usage_type", "n", F.posexplode(F.coalesce(F.col("vals"), F.array(*[F.lit(None).cast("double")] * len(qs))))
                    .alias("i", "v")).select(
        "usage_type", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        "n", F.col("v").cast("decimal(18,2)").alias("value_at_q"))


# ----------------------------------------------------------- run forms
def run_usage_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_duplicate_keys(read_source(spark, base_dir, "nwk_usage"))


def run_invoice_line_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_line_audit(read_source(spark, base_dir, "bil_invoices"),
                              read_source(spark, base_dir, "bil_invoice_items"))


def run_usage_missing_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_missing_days(read_source(spark, base_dir, "nwk_usage"))


def run_temporal_order_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return temporal_order_violations({t: read_source(spark, base_dir, t) for t, *_ in TEMPORAL_RULES})


def run_assignment_range_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return assignment_range_overlaps(read_source(spark, base_dir, "prv_service_assignments"))


def run_invoice_month_sequence_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_month_sequence_gaps(read_source(spark, base_dir, "bil_invoices"))


def run_paid_invoice_payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return paid_invoice_payment_reconciliation(read_source(spark, base_dir, "bil_invoices"),
                                               read_source(spark, base_dir, "bil_payments"))


def run_usage_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_column_profile(read_source(spark, base_dir, "nwk_usage"))


def run_usage_peak_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_peak_quantiles_approx(read_source(spark, base_dir, "nwk_usage"))
