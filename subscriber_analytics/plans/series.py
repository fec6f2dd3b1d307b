"""Time-series and distribution jobs: moving-deviation outliers on daily
usage, region z-score outliers, approximate monthly activity, read
de-duplication, usage-type pivot and the outage-cause ranking.

Ordered windows here run over series that are first aggregated to one row
per day, region or cause, so their length follows the calendar or the
number of labels, never the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.exprs import lit_date
from subscriber_analytics.operators.reshape import pivot_sum, with_scalars
from subscriber_analytics.session import AS_OF
from subscriber_analytics.sources.bronze import read_source


def usage_moving_stdev_outliers(usage: DataFrame, as_of=AS_OF, lookback: int = 1,
                                trend_periods: int = 7, test_periods: int = 14,
                                sigma: float = 3.0) -> DataFrame:
    """Days of the test window whose log-differenced daily usage lies more
    than ``sigma`` moving sample deviations from the moving mean of the
    preceding ``trend_periods`` day-rows."""
    a = lit_date(as_of)
    daily = (usage.filter(F.col("usage_date").isNotNull()).groupBy("usage_date")
             .agg(F.sum("data_consumed").cast("decimal(28,2)").alias("daily_sum")))
    s = F.col("daily_sum").cast("double")
    x = F.when(s > 0, F.log(s)).otherwise(0.0)
    # One row per calendar day, so this ordered window spans the date range only.
    order = Window.orderBy("usage_date")
    d = daily.withColumn("_x", x).withColumn("metric_diff", F.col("_x") - F.lag("_x", lookback).over(order))
    trend = order.rowsBetween(-trend_periods, -1)
    d = (d.withColumn("trend_mean", F.avg("metric_diff").over(trend))
         .withColumn("trend_stddev", F.stddev_samp("metric_diff").over(trend)))
    z = F.try_divide(F.col("metric_diff") - F.col("trend_mean"), F.col("trend_stddev"))
    return (d.withColumn("z_score", z)
            .filter((F.col("usage_date") >= F.date_sub(a, test_periods)) & (F.col("usage_date") < a)
                    & (F.abs(F.col("z_score")) > sigma))
            .select("usage_date", "daily_sum", "metric_diff", "trend_mean", "trend_stddev", "z_score"))


USAGE_MOVING_STDEV_OUTLIERS_SQL = """
WITH d AS (SELECT usage_date, CAST(sum(data_consumed) AS DECIMAL(28,2)) AS daily_sum FROM nwk_usage
           WHERE usage_date IS NOT NULL GROUP BY 1),
x AS (SELECT *, CASE WHEN daily_sum > 0 THEN ln(daily_sum::DOUBLE) ELSE 0.0 END AS x FROM d),
f AS (SELECT *, x - lag(x) OVER (ORDER BY usage_date) AS metric_diff FROM x),
t AS (SELECT *, avg(metric_diff) OVER (ORDER BY usage_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trend_mean,
             stddev_samp(metric_diff) OVER (ORDER BY usage_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trend_stddev FROM f),
z AS (SELECT *, (metric_diff - trend_mean) / nullif(trend_stddev, 0) AS z_score FROM t)
SELECT usage_date, daily_sum, metric_diff, trend_mean, trend_stddev, z_score FROM z
WHERE usage_date >= DATE '2024-06-17' AND usage_date < DATE '2024-07-01' AND abs(z_score) > 3
"""


def region_impact_zscore_outliers(outages: DataFrame, sigma: float = 3.0) -> DataFrame:
    """Regions whose impacted-customer total lies beyond ``sigma`` deviations."""
    per_region = outages.groupBy("region").agg(F.sum("impacted_customers_count").alias("total_impacted"))
    stats = per_region.agg(F.avg(F.col("total_impacted").cast("double")).alias("_mu"),
                           F.stddev_samp(F.col("total_impacted").cast("double")).alias("_sd"))
    z = F.try_divide(F.col("total_impacted") - F.col("_mu"), F.col("_sd"))
    return (with_scalars(per_region, stats).withColumn("z_score", z)
            .filter(F.abs(F.col("z_score")) > sigma).select("region", "total_impacted", "z_score"))


REGION_IMPACT_ZSCORE_OUTLIERS_SQL = """
WITH r AS (SELECT region, sum(impacted_customers_count) AS total_impacted FROM nwk_outages GROUP BY region),
s AS (SELECT avg(total_impacted::DOUBLE) AS mu, stddev_samp(total_impacted::DOUBLE) AS sd FROM r)
SELECT region, CAST(total_impacted AS BIGINT) AS total_impacted, (total_impacted - mu) / nullif(sd, 0) AS z_score
FROM r, s WHERE abs((total_impacted - mu) / nullif(sd, 0)) > 3
"""


def monthly_active_assignments_approx(usage: DataFrame, tickets: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct active assignments and ticket
    customers per month (relative standard error ``rsd``).  Each sketch has a
    fixed size, so months of any volume cost the same memory."""
    u = (usage.filter(F.col("usage_date").isNotNull())
         .groupBy(F.trunc("usage_date", "month").alias("month_start"))
         .agg(F.approx_count_distinct("assignment_id", rsd).alias("active_assignments")))
    t = (tickets.filter(F.col("created_date").isNotNull())
         .groupBy(F.trunc(F.to_date("created_date"), "month").alias("month_start"))
         .agg(F.approx_count_distinct("customer_id", rsd).alias("ticket_customers")))
    return u.join(t, "month_start", "full_outer").select(
        "month_start", F.coalesce("active_assignments", F.lit(0)).cast("long").alias("active_assignments"),
        F.coalesce("ticket_customers", F.lit(0)).cast("long").alias("ticket_customers"))


def usage_deduplicate(usage: DataFrame) -> DataFrame:
    """One row per usage id (NULL ids together): the latest by ``updated_at``
    then ``created_at``, NULLs oldest.

    A hash aggregate keeps the maximum of a struct led by the two times;
    it combines map-side, so the NULL-id group never gathers in one task.
    """
    order_cols = ["updated_at", "created_at"]
    rest = [c for c in usage.columns if c not in order_cols and c != "usage_id"]
    packed = F.struct(*[F.col(c) for c in order_cols + rest])
    best = usage.groupBy("usage_id").agg(F.max(packed).alias("_row"))
    return best.select(*[F.col("usage_id") if c == "usage_id" else F.col(f"_row.{c}").alias(c)
                         for c in usage.columns])


USAGE_DEDUPLICATE_SQL = """
SELECT usage_id, assignment_id, usage_date, usage_type, data_consumed, usage_unit, usage_peak, usage_cost, created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY usage_id ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
        assignment_id DESC NULLS LAST, usage_date DESC NULLS LAST, usage_type DESC NULLS LAST, data_consumed DESC NULLS LAST,
        usage_unit DESC NULLS LAST, usage_peak DESC NULLS LAST, usage_cost DESC NULLS LAST) AS rn FROM nwk_usage)
WHERE rn = 1
"""

# Usage types spread into columns, with their output names.
PIVOT_TYPES = (("Upload", "upload_volume"), ("Download", "download_volume"), ("Total", "total_volume"))


def usage_type_pivot(usage: DataFrame) -> DataFrame:
    """Monthly volume per assignment, one column per usage type."""
    u = (usage.filter(F.col("assignment_id").isNotNull() & F.col("usage_date").isNotNull())
         .withColumn("month_start", F.trunc("usage_date", "month")))
    p = pivot_sum(u, ["assignment_id", "month_start"], "usage_type", [t for t, _ in PIVOT_TYPES],
                  "data_consumed", prefix="_")
    return p.select("assignment_id", "month_start",
                    *[F.col(f"_{t}").cast("decimal(28,2)").alias(name) for t, name in PIVOT_TYPES])


USAGE_TYPE_PIVOT_SQL = """
SELECT assignment_id, date_trunc('month', usage_date)::DATE AS month_start,
  CAST(coalesce(sum(CASE WHEN usage_type = 'Upload' THEN data_consumed END), 0) AS DECIMAL(28,2)) AS upload_volume,
  CAST(coalesce(sum(CASE WHEN usage_type = 'Download' THEN data_consumed END), 0) AS DECIMAL(28,2)) AS download_volume,
  CAST(coalesce(sum(CASE WHEN usage_type = 'Total' THEN data_consumed END), 0) AS DECIMAL(28,2)) AS total_volume
FROM nwk_usage WHERE assignment_id IS NOT NULL AND usage_date IS NOT NULL GROUP BY 1, 2
"""


def top_outage_causes(outages: DataFrame, max_records: int | None = None) -> DataFrame:
    """Causes by frequency; ties by value, NULL last; optionally the top k."""
    counts = outages.groupBy("cause").agg(F.count(F.lit(1)).alias("occurrences"))
    # One row per distinct cause label, so the ranking window is small.
    w = Window.orderBy(F.col("occurrences").desc(), F.col("cause").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    if max_records is not None:
        ranked = ranked.filter(F.col("rank") <= max_records)
    return ranked


TOP_OUTAGE_CAUSES_SQL = """
SELECT cause, count(*) AS occurrences,
  CAST(row_number() OVER (ORDER BY count(*) DESC, cause ASC NULLS LAST) AS INTEGER) AS rank
FROM nwk_outages GROUP BY cause
"""


# ----------------------------------------------------------- run forms
def run_usage_moving_stdev_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_moving_stdev_outliers(read_source(spark, base_dir, "nwk_usage"))


def run_region_impact_zscore_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_impact_zscore_outliers(read_source(spark, base_dir, "nwk_outages"))


def run_monthly_active_assignments_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_active_assignments_approx(read_source(spark, base_dir, "nwk_usage"),
                                             read_source(spark, base_dir, "sup_tickets"))


def run_usage_deduplicate(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_deduplicate(read_source(spark, base_dir, "nwk_usage"))


def run_usage_type_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_type_pivot(read_source(spark, base_dir, "nwk_usage"))


def run_top_outage_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_outage_causes(read_source(spark, base_dir, "nwk_outages"))
