"""Network-operations marts: regional, service-type and monthly performance,
the stacked dashboard, 30-day health, service reliability, and outage
root-cause, pattern, service-impact and resolution analyses.

Marts read the conformed star, except the pattern and resolution analyses,
which are defined over the raw outage extract (copies kept).

Each entity is counted once.  A row-level join of outages to meter reads
would repeat every outage once per read of its assignment (and the hot
metered link holds a third of all reads), so outages, reads and
assignments are each aggregated to the assignment (or month) first and
only the small summaries are joined.

The recurrence test is a range self-join in SQL.  Here running windows over
a time-sorted stream of starts and ends find the next outage, partitioned by
cause, region and a 90-day bucket, so no rows are paired and no single
(cause, region) lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions import domains as D
from subscriber_analytics.functions.exprs import (epoch_micros, floor_div, hours_diff, in_domain,
                                                  lit_date, minutes_diff, strict_greatest,
                                                  strict_least)
from subscriber_analytics.operators.reshape import with_scalars
from subscriber_analytics.plans.customer_marts import daily_usage_per_assignment
from subscriber_analytics.plans.star import PublishedStar, rows_since
from subscriber_analytics.session import AS_OF
from subscriber_analytics.sources.bronze import read_source

MEDIAN_ACCURACY = 100_000
RECURRENCE_DAYS = 30
_DAY_MICROS = 86_400_000_000
_BUCKET_MICROS = 90 * _DAY_MICROS


# ------------------------------------------------------------ outage sets
def _with_outage_parts(df: DataFrame) -> DataFrame:
    s = F.col("start_time")
    return df.select(
        "*",
        minutes_diff("start_time", "end_time").alias("duration_minutes"),
        hours_diff("start_time", "end_time").alias("duration_hours"),
        F.to_date(s).alias("start_date"), F.to_date("end_time").alias("end_date"),
        F.year(s).alias("outage_year"), F.quarter(s).alias("outage_quarter"),
        F.month(s).alias("outage_month"), F.dayofweek(s).alias("outage_day_of_week"),
        F.hour(s).alias("outage_hour"))


def raw_outage_set(outages: DataFrame, as_of=AS_OF) -> DataFrame:
    """Valid raw outages with both times, started in the 24 months before
    ``as_of``; exact copies stay as separate rows."""
    keep = (F.col("outage_id").isNotNull() & (F.col("impacted_customers_count") >= 0)
            & in_domain("outage_type", D.OUTAGE_TYPES)
            & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
            & (F.col("start_time") >= F.add_months(lit_date(as_of), -24).cast("timestamp_ntz")))
    cols = ["outage_id", "assignment_id", "start_time", "end_time", "outage_type", "region",
            "impacted_customers_count", "cause", "resolution"]
    return _with_outage_parts(outages.filter(keep).select(*cols))


def star_outage_details(fact_outage: DataFrame, as_of=AS_OF) -> DataFrame:
    """Star outages with both dates, started in the 24 months before ``as_of``."""
    recent = rows_since(fact_outage, "start_time", F.add_months(lit_date(as_of), -24))
    keep = F.col("start_date_key").isNotNull() & F.col("end_date_key").isNotNull()
    return _with_outage_parts(recent.filter(keep).drop("start_date_key", "end_date_key"))


def service_context(star: dict) -> DataFrame:
    """Assignment with its customer and service attributes (inner joins).

    """
    svc = star["dimservice"].select("service_key", "service_type", "service_name", "monthly_cost")
    cust = star["dimcustomer"].select("customer_key", "customer_segment", "customer_tier",
                                      "city", "state", "country")
    asg = star["factserviceassignment"].filter(F.col("start_date_key").isNotNull()).select(
        "assignment_id", "customer_key", "service_key", F.col("status").alias("assignment_status"),
        "start_date", "end_date")
    return asg.join(cust, "customer_key").join(svc, "service_key")


# ------------------------------------------------------- pattern analysis
def _share(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))) * 100.0 / F.count(F.lit(1))


def outage_patterns(details: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per cause and region with 2+ distinct outages: temporal pattern,
    frequency class and six-month trend."""
    a = lit_date(as_of)
    d = F.col("start_date")
    last6 = F.count(F.when(d >= F.add_months(a, -6), 1))
    prev6 = F.count(F.when((d >= F.add_months(a, -12)) & (d < F.add_months(a, -6)), 1))
    rows = F.count(F.lit(1))
    g = details.groupBy("cause", "region").agg(
        F.count_distinct("outage_id").alias("total_occurrences"),
        _share(F.col("outage_day_of_week").isin(1, 7)).alias("weekend_share"),
        _share(F.col("outage_hour").between(9, 17)).alias("business_share"),
        _share(F.col("outage_month").isin(6, 7, 8)).alias("summer_share"),
        _share(F.col("outage_month").isin(12, 1, 2)).alias("winter_share"),
        rows.alias("rows"), last6.alias("last6"), prev6.alias("prev6"))
    pattern = (F.when(F.col("weekend_share") > 40, "Weekend Pattern")
               .when(F.col("business_share") > 60, "Business Hours Pattern")
               .when(F.col("summer_share") > 50, "Summer Pattern")
               .when(F.col("winter_share") > 50, "Winter Pattern")
               .otherwise("No Clear Pattern"))
    n = F.col("rows")
    freq = (F.when(n >= 10, "High Frequency").when(n >= 5, "Medium Frequency")
            .when(n >= 2, "Low Frequency").otherwise("Rare"))
    trend = (F.when(F.col("last6") > F.col("prev6"), "Increasing")
             .when(F.col("last6") < F.col("prev6"), "Decreasing").otherwise("Stable"))
    return g.filter(F.col("total_occurrences") >= 2).select(
        "cause", "region", "total_occurrences", pattern.alias("temporal_pattern"),
        freq.alias("frequency_category"), trend.alias("trend_direction"))


_OUTAGE_SET_SQL = """
WITH s AS (
  SELECT *, (epoch(date_trunc('minute', end_time)) - epoch(date_trunc('minute', start_time))) // 60 AS duration_minutes
  FROM nwk_outages
  WHERE outage_id IS NOT NULL AND impacted_customers_count >= 0 AND outage_type IN ('Planned','Unplanned')
    AND start_time IS NOT NULL AND end_time IS NOT NULL AND start_time >= TIMESTAMP '2022-07-01 00:00:00')
"""

OUTAGE_PATTERNS_SQL = _OUTAGE_SET_SQL + """
SELECT cause, region, count(DISTINCT outage_id) AS total_occurrences,
  CASE WHEN count(*) FILTER (WHERE dayofweek(start_time) IN (0, 6)) * 100.0 / count(*) > 40 THEN 'Weekend Pattern'
       WHEN count(*) FILTER (WHERE hour(start_time) BETWEEN 9 AND 17) * 100.0 / count(*) > 60 THEN 'Business Hours Pattern'
       WHEN count(*) FILTER (WHERE month(start_time) IN (6, 7, 8)) * 100.0 / count(*) > 50 THEN 'Summer Pattern'
       WHEN count(*) FILTER (WHERE month(start_time) IN (12, 1, 2)) * 100.0 / count(*) > 50 THEN 'Winter Pattern'
       ELSE 'No Clear Pattern' END AS temporal_pattern,
  CASE WHEN count(*) >= 10 THEN 'High Frequency' WHEN count(*) >= 5 THEN 'Medium Frequency'
       WHEN count(*) >= 2 THEN 'Low Frequency' ELSE 'Rare' END AS frequency_category,
  CASE WHEN count(*) FILTER (WHERE CAST(start_time AS DATE) >= DATE '2024-01-01')
          > count(*) FILTER (WHERE CAST(start_time AS DATE) >= DATE '2023-07-01' AND CAST(start_time AS DATE) < DATE '2024-01-01') THEN 'Increasing'
       WHEN count(*) FILTER (WHERE CAST(start_time AS DATE) >= DATE '2024-01-01')
          < count(*) FILTER (WHERE CAST(start_time AS DATE) >= DATE '2023-07-01' AND CAST(start_time AS DATE) < DATE '2024-01-01') THEN 'Decreasing'
       ELSE 'Stable' END AS trend_direction
FROM s GROUP BY cause, region HAVING count(DISTINCT outage_id) >= 2
"""


def run_outage_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return outage_patterns(raw_outage_set(read_source(spark, base_dir, "nwk_outages")))


# ------------------------------------------------ resolution effectiveness
def next_other_outage(details: DataFrame, max_days: int = RECURRENCE_DAYS) -> DataFrame:
    """Add ``wait_days``: fractional days from each row's end to the next start of
    another outage (different id) of the same cause and region, when that is at
    most ``max_days`` (90 or fewer) away; NULL otherwise.

    Starts and ends form one stream per cause, region and 90-day bucket, read
    from late to early.  Running windows remember the nearest later start and
    the nearest one whose id differs from it, so the work grows linearly with
    the rows.  Starts that an end of the previous bucket can reach are copied
    there, and each end carries its whole row, so no join back is needed.
    """
    if max_days * _DAY_MICROS > _BUCKET_MICROS:
        raise ValueError("max_days must not exceed 90")
    keyed_cond = F.col("cause").isNotNull() & F.col("region").isNotNull()
    keyed = details.filter(keyed_cond)
    starts = keyed.select("cause", "region", "outage_id", epoch_micros("start_time").alias("t"))
    buckets = F.array_distinct(F.array(floor_div(F.col("t"), _BUCKET_MICROS),
                                       floor_div(F.col("t") - max_days * _DAY_MICROS, _BUCKET_MICROS)))
    starts = starts.select("*", F.explode(buckets).alias("bucket"), F.lit(True).alias("is_start"))
    ends = keyed.select("cause", "region", "outage_id", epoch_micros("end_time").alias("t"),
                        F.struct(*[F.col(c) for c in details.columns]).alias("_row"))
    ends = ends.withColumn("bucket", floor_div(F.col("t"), _BUCKET_MICROS)).withColumn("is_start", F.lit(False))
    late_first = Window.partitionBy("cause", "region", "bucket").orderBy(F.col("t").desc(), F.col("is_start").desc())
    nearest = F.last(F.when(F.col("is_start"), F.struct("outage_id", "t")), ignorenulls=True)
    stream = ends.unionByName(starts, allowMissingColumns=True).withColumn(
        "_near", nearest.over(late_first.rowsBetween(Window.unboundedPreceding, -1)))
    same_id = F.col("_near.outage_id").eqNullSafe(F.col("outage_id"))
    stream = stream.withColumn("_other", F.last(F.when(F.col("is_start") & ~same_id, F.col("_near.t")), ignorenulls=True)
                               .over(late_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    wait = F.when(same_id, F.col("_other")).otherwise(F.col("_near.t")) - F.col("t")
    found = stream.filter(~F.col("is_start")).select(
        "_row.*", F.when(wait <= max_days * _DAY_MICROS, wait / F.lit(float(_DAY_MICROS))).alias("wait_days"))
    return found.unionByName(details.filter(~keyed_cond).withColumn("wait_days", F.lit(None).cast("double")))


def recurrence_flags(details: DataFrame, days: int = RECURRENCE_DAYS) -> DataFrame:
    """Add ``recurs``: another outage (different id) of the same cause and
    region starts between this row's end and end + ``days``, inclusive."""
    return (next_other_outage(details, days).withColumn("recurs", F.col("wait_days").isNotNull())
            .drop("wait_days"))


# Days within which a following outage counts as a recurrence.
RECURRENCE_WINDOWS = (7, 30, 90)


def outage_recurrence_by_region(details: DataFrame, windows=RECURRENCE_WINDOWS) -> DataFrame:
    """Per region and cause: distinct outages, and how many of them are followed
    by another outage of the group within each window of days."""
    per_outage = (next_other_outage(details, max(windows)).groupBy("region", "cause", "outage_id")
                  .agg(F.min("wait_days").alias("wait")))
    counts = per_outage.groupBy("region", "cause").agg(
        F.count(F.lit(1)).alias("outages"),
        *[F.count(F.when(F.col("wait") <= d, 1)).alias(f"recurring_{d}d") for d in windows])
    return counts.select("*", *[(F.col(f"recurring_{d}d") / F.col("outages")).alias(f"share_{d}d") for d in windows])


OUTAGE_RECURRENCE_BY_REGION_SQL = _OUTAGE_SET_SQL + """,
f AS (SELECT s.region, s.cause, s.outage_id,
  (SELECT min(n.start_time) FROM s n WHERE n.cause = s.cause AND n.region = s.region
     AND n.outage_id <> s.outage_id AND n.start_time >= s.end_time) - s.end_time AS wait FROM s),
c AS (SELECT region, cause, count(DISTINCT outage_id) AS outages,
  count(DISTINCT outage_id) FILTER (WHERE wait <= INTERVAL 7 DAY) AS recurring_7d,
  count(DISTINCT outage_id) FILTER (WHERE wait <= INTERVAL 30 DAY) AS recurring_30d,
  count(DISTINCT outage_id) FILTER (WHERE wait <= INTERVAL 90 DAY) AS recurring_90d FROM f GROUP BY region, cause)
SELECT *, recurring_7d / outages AS share_7d, recurring_30d / outages AS share_30d, recurring_90d / outages AS share_90d FROM c
"""


def run_outage_recurrence_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return outage_recurrence_by_region(raw_outage_set(read_source(spark, base_dir, "nwk_outages")))


def outage_resolution_effectiveness(details: DataFrame) -> DataFrame:
    """Per cause and non-empty resolution: outages, mean minutes, recurrences, grade."""
    flagged = recurrence_flags(details)
    g = (flagged.filter(F.col("resolution").isNotNull() & (F.col("resolution") != ""))
         .groupBy("cause", "resolution").agg(
             F.count_distinct("outage_id").alias("outages_with_resolution"),
             F.avg("duration_minutes").alias("avg_resolution_time_minutes"),
             F.count(F.when(F.col("recurs"), 1)).alias("recurring_within_30_days")))
    m = F.col("avg_resolution_time_minutes")
    grade = (F.when(m <= 60, "Excellent").when(m <= 240, "Good").when(m <= 480, "Fair")
             .otherwise("Poor"))
    return g.select("cause", "resolution", "outages_with_resolution",
                    m.cast("double").alias("avg_resolution_time_minutes"),
                    "recurring_within_30_days", grade.alias("resolution_quality"))


OUTAGE_RESOLUTION_EFFECTIVENESS_SQL = _OUTAGE_SET_SQL + """
SELECT s.cause, s.resolution, count(DISTINCT s.outage_id) AS outages_with_resolution,
  avg(s.duration_minutes)::DOUBLE AS avg_resolution_time_minutes,
  count(*) FILTER (WHERE EXISTS (
      SELECT 1 FROM s s2 WHERE s2.cause = s.cause AND s2.region = s.region
        AND s2.start_time BETWEEN s.end_time AND s.end_time + INTERVAL 30 DAY
        AND s2.outage_id <> s.outage_id)) AS recurring_within_30_days,
  CASE WHEN avg(s.duration_minutes) <= 60 THEN 'Excellent' WHEN avg(s.duration_minutes) <= 240 THEN 'Good'
       WHEN avg(s.duration_minutes) <= 480 THEN 'Fair' ELSE 'Poor' END AS resolution_quality
FROM s WHERE s.resolution IS NOT NULL AND s.resolution <> ''
GROUP BY s.cause, s.resolution
"""


def run_outage_resolution_effectiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    return outage_resolution_effectiveness(raw_outage_set(read_source(spark, base_dir, "nwk_outages")))


# --------------------------------------------------------- root cause
def outage_root_cause(details: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per cause, type and region: duration statistics, impact, time
    patterns, trend, priority (1 to 10) and a recommended action."""
    a = lit_date(as_of)
    d, m, h = F.col("start_date"), F.col("outage_month"), F.col("outage_hour")
    dur = F.col("duration_minutes")

    def cnt(cond):
        return F.count(F.when(cond, 1))

    ca = details.groupBy("cause", "outage_type", "region").agg(
        F.count("outage_id").alias("total_outages"),
        F.sum(dur).alias("total_duration_minutes"), F.avg(dur).alias("avg_duration_minutes"),
        F.percentile_approx(dur, 0.5, MEDIAN_ACCURACY).alias("median_duration_minutes"),
        F.max(dur).alias("max_duration_minutes"), F.min(dur).alias("min_duration_minutes"),
        F.sum("impacted_customers_count").alias("total_customers_impacted"),
        F.avg("impacted_customers_count").alias("avg_customers_per_outage"),
        F.max("impacted_customers_count").alias("max_customers_in_single_outage"),
        cnt(F.col("outage_day_of_week").isin(1, 7)).alias("weekend_outages"),
        cnt(h.between(9, 17)).alias("business_hours_outages"),
        cnt(h.between(18, 23) | h.between(0, 6)).alias("off_hours_outages"),
        cnt(m.isin(12, 1, 2)).alias("winter_outages"), cnt(m.isin(3, 4, 5)).alias("spring_outages"),
        cnt(m.isin(6, 7, 8)).alias("summer_outages"), cnt(m.isin(9, 10, 11)).alias("fall_outages"),
        cnt(d >= F.add_months(a, -6)).alias("outages_last_6_months"),
        cnt((d >= F.add_months(a, -12)) & (d < F.add_months(a, -6))).alias("outages_prev_6_months"),
        cnt(dur <= 60).alias("short_outages_1h"), cnt(dur.between(61, 240)).alias("medium_outages_1_4h"),
        cnt(dur.between(241, 480)).alias("long_outages_4_8h"), cnt(dur > 480).alias("extended_outages_8h_plus"),
        F.max(d).alias("most_recent_outage_date"))
    pp = outage_patterns(details, as_of)
    j = ca.join(pp.drop("total_occurrences"), ["cause", "region"], "left")
    last6, prev6 = F.col("outages_last_6_months"), F.col("outages_prev_6_months")
    raw_priority = (F.col("total_outages") * 0.2 + F.col("total_customers_impacted") * 0.0001
                    + F.when(F.col("outage_type") == "Unplanned", 3).otherwise(1)
                    + F.when(F.col("avg_duration_minutes") > 240, 2).otherwise(0)
                    + F.when(last6 > prev6, 2).otherwise(0))
    action = (F.when((F.col("cause") == "Equipment Failure") & (last6 > prev6),
                     "Equipment replacement/maintenance program needed")
              .when((F.col("cause") == "Weather") & (F.col("summer_outages") > F.col("winter_outages") * 2),
                    "Weather resilience improvements for summer conditions")
              .when((F.col("cause") == "Power Outage") & (F.col("total_outages") >= 5),
                    "Backup power solutions evaluation")
              .when(F.col("business_hours_outages") * 100.0 / F.col("total_outages") > 60,
                    "Preventive maintenance scheduling optimization")
              .when(F.col("frequency_category") == "High Frequency",
                    "Root cause investigation and systematic fix required")
              .otherwise("Continue monitoring"))
    return j.filter(F.col("total_outages") >= 1).select(
        "cause", "outage_type", "region", "total_outages", "total_duration_minutes",
        F.round(F.col("avg_duration_minutes").cast("decimal(38,10)"), 1).cast("double").alias("avg_duration_minutes"),
        "median_duration_minutes", "max_duration_minutes", "min_duration_minutes",
        "total_customers_impacted",
        F.round(F.col("avg_customers_per_outage").cast("decimal(38,10)"), 1).cast("double").alias("avg_customers_per_outage"),
        "max_customers_in_single_outage", "weekend_outages", "business_hours_outages",
        "off_hours_outages", "winter_outages", "spring_outages", "summer_outages", "fall_outages",
        "outages_last_6_months", "outages_prev_6_months",
        F.when(prev6 > 0, F.round(((last6 - prev6) * 100.0 / prev6).cast("decimal(38,10)"), 1).cast("double"))
         .alias("trend_percentage_change"),
        "short_outages_1h", "medium_outages_1_4h", "long_outages_4_8h", "extended_outages_8h_plus",
        "most_recent_outage_date", F.datediff(a, F.col("most_recent_outage_date")).alias("days_since_last_occurrence"),
        "temporal_pattern", "frequency_category", "trend_direction",
        strict_least(F.lit(10.0), strict_greatest(F.lit(1.0), raw_priority.cast("double"))).alias("priority_score"),
        action.alias("recommended_action"))


def outage_service_impact(details: DataFrame, context: DataFrame) -> DataFrame:
    """Per cause, service type and segment: outages, assignments, customers,
    downtime, tier counts and revenue impact (monthly cost x minutes / 43,200)."""
    j = details.join(context, "assignment_id")
    dur = F.col("duration_minutes")

    def tier(t):
        return F.count(F.when(F.col("customer_tier") == t, F.col("outage_id")))

    return j.groupBy("cause", "service_type", "customer_segment").agg(
        F.count("outage_id").alias("outages_affecting_service"),
        F.count_distinct("assignment_id").alias("unique_assignments_affected"),
        F.count_distinct("customer_key").alias("unique_customers_affected"),
        F.sum(dur).alias("total_service_downtime_minutes"),
        F.avg(dur).alias("avg_outage_duration_minutes"),
        F.sum(F.col("monthly_cost").cast("double") * dur / (30.0 * 24 * 60)).alias("estimated_revenue_impact"),
        F.avg(F.col("monthly_cost").cast("double")).alias("avg_affected_service_value"),
        tier("Platinum").alias("platinum_customer_outages"), tier("Gold").alias("gold_customer_outages"),
        tier("Silver").alias("silver_customer_outages"), tier("Bronze").alias("bronze_customer_outages"))


# ---------------------------------------------------- dashboard sections
def _usage_window_per_assignment(star: dict, since) -> DataFrame:
    daily = daily_usage_per_assignment(star["factnetworkusage"], since)
    return daily.groupBy("assignment_id").agg(
        F.sum("data_consumed").alias("usage_sum"), F.sum("reads").alias("usage_reads"),
        F.max("usage_peak").alias("usage_peak"), F.sum("usage_cost").alias("usage_cost"))


def regional_network_performance(star: dict, as_of=AS_OF) -> DataFrame:
    """Per customer state, else outage region, else Unknown."""
    a = lit_date(as_of)
    details = star_outage_details(star["factnetworkoutage"], as_of)
    ctx = service_context(star)
    recent = F.col("start_date") >= F.date_sub(a, 30)
    out = (details.join(ctx.select("assignment_id", "state"), "assignment_id", "left")
           .withColumn("area", F.coalesce("state", "region", F.lit("Unknown"))))
    o = out.groupBy("area").agg(
        F.count("outage_id").alias("total_outages"),
        F.count(F.when(F.col("outage_type") == "Unplanned", F.col("outage_id"))).alias("unplanned_outages"),
        F.count(F.when(F.col("outage_type") == "Planned", F.col("outage_id"))).alias("planned_outages"),
        F.sum("duration_hours").alias("total_outage_hours"),
        F.avg("duration_hours").alias("avg_outage_duration_hours"),
        F.sum("impacted_customers_count").alias("total_customers_impacted"),
        F.avg("impacted_customers_count").alias("avg_customers_per_outage"),
        F.count(F.when(recent, F.col("outage_id"))).alias("outages_last_30_days"),
        F.sum(F.when(recent, F.col("duration_hours")).otherwise(0)).alias("outage_hours_last_30_days"))
    first_region = details.groupBy("assignment_id").agg(F.min("region").alias("outage_region"))
    use = _usage_window_per_assignment(star, F.date_sub(a, 30))
    asg = (ctx.join(first_region, "assignment_id", "left").join(use, "assignment_id", "left")
           .withColumn("area", F.coalesce("state", "outage_region", F.lit("Unknown"))))
    s = asg.groupBy("area").agg(
        F.count("assignment_id").alias("total_service_assignments"),
        F.count(F.when(F.col("assignment_status") == "Active", F.col("assignment_id"))).alias("active_assignments"),
        F.count_distinct("customer_key").alias("unique_customers_in_region"),
        (F.sum("usage_sum") / F.sum("usage_reads")).alias("avg_daily_usage_30d"),
        F.coalesce(F.sum("usage_sum"), F.lit(0)).alias("total_usage_30d"),
        F.max("usage_peak").alias("peak_usage_30d"))
    j = o.join(s, "area", "full_outer")
    zero = ["total_outages", "unplanned_outages", "planned_outages", "outages_last_30_days",
            "total_service_assignments", "active_assignments", "unique_customers_in_region"]
    return j.select(F.col("area").alias("region"), *[
        F.coalesce(F.col(c), F.lit(0)).alias(c) if c in zero else F.col(c)
        for c in ["total_outages", "unplanned_outages", "planned_outages", "total_outage_hours",
                  "avg_outage_duration_hours", "total_customers_impacted", "avg_customers_per_outage",
                  "outages_last_30_days", "outage_hours_last_30_days", "total_service_assignments",
                  "active_assignments", "unique_customers_in_region", "avg_daily_usage_30d",
                  "total_usage_30d", "peak_usage_30d"]])


def service_type_performance(star: dict, as_of=AS_OF) -> DataFrame:
    """Per service type: outages, mean hours, customers hit, assignments,
    customers, mean cost, 90-day usage and cost."""
    a = lit_date(as_of)
    details = star_outage_details(star["factnetworkoutage"], as_of)
    ctx = service_context(star)
    types = ctx.select("assignment_id", "service_type")
    o = details.join(types, "assignment_id").groupBy("service_type").agg(
        F.count("outage_id").alias("outages_affecting_service_type"),
        F.avg("duration_hours").alias("avg_outage_duration_hours"),
        F.sum("impacted_customers_count").alias("customers_impacted_by_outages"))
    use = _usage_window_per_assignment(star, F.date_sub(a, 90))
    s = ctx.join(use, "assignment_id", "left").groupBy("service_type").agg(
        F.count("assignment_id").alias("total_assignments"),
        F.count(F.when(F.col("assignment_status") == "Active", F.col("assignment_id"))).alias("active_assignments"),
        F.count_distinct("customer_key").alias("unique_customers"),
        F.avg(F.col("monthly_cost").cast("double")).alias("avg_monthly_cost"),
        (F.sum("usage_sum") / F.sum("usage_reads")).alias("avg_daily_usage_90d"),
        F.count(F.when(F.col("usage_reads") > 0, F.col("assignment_id"))).alias("assignments_with_usage_90d"),
        (F.sum("usage_cost") / F.sum("usage_reads")).alias("avg_daily_usage_cost_90d"))
    return s.join(o, "service_type", "left").select(
        "service_type", F.coalesce("outages_affecting_service_type", F.lit(0)).alias("outages_affecting_service_type"),
        "avg_outage_duration_hours", "customers_impacted_by_outages", "total_assignments",
        "active_assignments", "unique_customers", "avg_monthly_cost", "avg_daily_usage_90d",
        "assignments_with_usage_90d", "avg_daily_usage_cost_90d")


def monthly_network_trends(star: dict, as_of=AS_OF) -> DataFrame:
    """Per outage month: counts, hours, cause counts, usage of the same month
    and availability = 100 - 100 x hours / 720."""
    details = star_outage_details(star["factnetworkoutage"], as_of)

    def cause(c):
        return F.count(F.when(F.col("cause") == c, F.col("outage_id")))

    o = details.groupBy("outage_year", "outage_month").agg(
        F.count("outage_id").alias("monthly_outages"),
        F.count(F.when(F.col("outage_type") == "Unplanned", F.col("outage_id"))).alias("unplanned_outages"),
        F.sum("duration_hours").alias("total_outage_hours"),
        F.avg("duration_hours").alias("avg_outage_duration"),
        F.sum("impacted_customers_count").alias("customers_impacted"),
        cause("Equipment Failure").alias("equipment_failure_outages"),
        cause("Weather").alias("weather_related_outages"),
        cause("Maintenance").alias("maintenance_outages"),
        cause("Power Outage").alias("power_outages"))
    daily = daily_usage_per_assignment(star["factnetworkusage"], F.add_months(lit_date(as_of), -24))
    u = (daily.withColumn("outage_year", F.year("usage_date")).withColumn("outage_month", F.month("usage_date"))
         .groupBy("outage_year", "outage_month").agg(
             (F.sum("data_consumed") / F.sum("reads")).alias("avg_monthly_usage_per_assignment"),
             F.count_distinct("assignment_id").alias("assignments_with_usage")))
    j = o.join(u, ["outage_year", "outage_month"], "left")
    return j.select(
        "outage_year", "outage_month", "monthly_outages", "unplanned_outages", "total_outage_hours",
        "avg_outage_duration", "customers_impacted",
        (F.lit(100.0) - F.col("total_outage_hours") / 720.0 * 100).alias("network_availability_percentage"),
        "equipment_failure_outages", "weather_related_outages", "maintenance_outages", "power_outages",
        "avg_monthly_usage_per_assignment",
        F.coalesce("assignments_with_usage", F.lit(0)).alias("assignments_with_usage"))


DASHBOARD_COLUMNS = (
    "metric_category", "region", "service_type", "year", "month", "total_outages",
    "unplanned_outages", "planned_outages", "total_outage_hours", "avg_outage_duration_hours",
    "customers_impacted", "avg_customers_per_outage", "outages_last_30_days",
    "outage_hours_last_30_days", "total_service_assignments", "active_assignments",
    "unique_customers", "avg_daily_usage_30d", "total_usage_30d", "peak_usage_30d",
    "avg_monthly_cost", "network_availability_percentage")


def network_dashboard(star: dict, as_of=AS_OF) -> DataFrame:
    """Regional, service-type and monthly sections stacked under one schema."""
    reg = regional_network_performance(star, as_of).select(
        F.lit("Regional Performance").alias("metric_category"), "region", "total_outages",
        "unplanned_outages", "planned_outages", "total_outage_hours", "avg_outage_duration_hours",
        F.col("total_customers_impacted").alias("customers_impacted"), "avg_customers_per_outage",
        "outages_last_30_days", "outage_hours_last_30_days", "total_service_assignments",
        "active_assignments", F.col("unique_customers_in_region").alias("unique_customers"),
        "avg_daily_usage_30d", "total_usage_30d", "peak_usage_30d")
    svc = service_type_performance(star, as_of).select(
        F.lit("Service Type Performance").alias("metric_category"), "service_type",
        F.col("outages_affecting_service_type").alias("total_outages"), "avg_outage_duration_hours",
        F.col("customers_impacted_by_outages").alias("customers_impacted"),
        F.col("total_assignments").alias("total_service_assignments"), "active_assignments",
        "unique_customers", F.col("avg_daily_usage_90d").alias("avg_daily_usage_30d"),
        "avg_monthly_cost")
    mon = monthly_network_trends(star, as_of).select(
        F.lit("Monthly Trends").alias("metric_category"), F.col("outage_year").alias("year"),
        F.col("outage_month").alias("month"), F.col("monthly_outages").alias("total_outages"),
        "unplanned_outages", "total_outage_hours",
        F.col("avg_outage_duration").alias("avg_outage_duration_hours"), "customers_impacted",
        F.col("assignments_with_usage").alias("unique_customers"),
        F.col("avg_monthly_usage_per_assignment").alias("avg_daily_usage_30d"),
        "network_availability_percentage")
    parts = [reg, svc, mon]
    typed = {}
    for p in parts:
        for f in p.schema.fields:
            typed.setdefault(f.name, f.dataType)
    cols = []
    for p in parts:
        cols.append(p.select(*[(F.col(c) if c in p.columns else F.lit(None)).cast(typed[c]).alias(c)
                               for c in DASHBOARD_COLUMNS]))
    return reduce(lambda x, y: x.unionByName(y), cols)


def network_health(star: dict, as_of=AS_OF) -> DataFrame:
    """One row of 30-day network health; outage and usage sides are
    aggregated separately and the two one-row results combined."""
    a = lit_date(as_of)
    r = star_outage_details(rows_since(star["factnetworkoutage"], "start_time", F.date_sub(a, 30)), as_of)
    o = r.agg(
        F.count("outage_id").alias("outages_last_30_days"),
        F.avg("duration_hours").alias("avg_outage_duration_30d"),
        F.count(F.when(F.col("outage_type") == "Unplanned", F.col("outage_id"))).alias("unplanned_outages_30d"),
        F.coalesce(F.sum("impacted_customers_count"), F.lit(0)).alias("customers_impacted_30d"),
        F.count_distinct("region").alias("regions_affected_30d"),
        F.coalesce(F.sum("duration_hours"), F.lit(0)).alias("_hours"))
    u = rows_since(star["factnetworkusage"], "usage_date", F.date_sub(a, 60))
    last = F.col("usage_date") >= F.date_sub(a, 30)
    us = u.agg(
        F.avg(F.when(last, F.col("data_consumed"))).alias("avg_usage_last_30d"),
        F.avg(F.when(~last, F.col("data_consumed"))).alias("avg_usage_prev_30d"),
        F.max(F.when(last, F.col("usage_peak"))).alias("peak_usage_30d"))
    return with_scalars(o, us).select(
        "outages_last_30_days", "avg_outage_duration_30d", "unplanned_outages_30d",
        "customers_impacted_30d", "regions_affected_30d", "avg_usage_last_30d", "avg_usage_prev_30d",
        "peak_usage_30d", (F.lit(100.0) - F.col("_hours") / (24.0 * 30) * 100).alias("availability_percentage_30d"))


# ------------------------------------------------------ service reliability
def service_reliability(star: dict, as_of=AS_OF) -> DataFrame:
    """Per assignment started in the last 24 months with 30+ days of tenure:
    availability, MTBF, MTTR, usage and ticket summaries, score and SLA flags.

    Tenure runs from start to end, or to ``as_of`` while open.  Outages and usage
    are those of the 24 months; volatility is the deviation of daily usage.
    Availability covers the last 90 days, or the whole tenure when shorter.
    A customer's tickets count against each of the customer's assignments.
    """
    a = lit_date(as_of)
    ctx = service_context(star).filter(F.col("start_date") >= F.add_months(a, -24))
    tenure = F.datediff(F.coalesce(F.col("end_date"), a), F.col("start_date"))
    asg = ctx.withColumn("tenure_days", tenure).filter(F.col("tenure_days") >= 30)
    two_years = F.add_months(a, -24)
    outages = rows_since(star["factnetworkoutage"], "start_time", two_years).select(
        "assignment_id", "outage_id", "outage_type", "start_time",
        minutes_diff("start_time", F.coalesce(F.col("end_time"), F.col("start_time"))).alias("minutes"))
    window_start = F.date_sub(a, 90)
    o = outages.groupBy("assignment_id").agg(
        F.count(F.lit(1)).alias("total_outages"),
        F.count(F.when(F.col("outage_type") == "Unplanned", 1)).alias("unplanned_outages"),
        F.count(F.when(F.col("outage_type") == "Planned", 1)).alias("planned_outages"),
        F.count(F.when(F.dayofweek("start_time").isin(1, 7), 1)).alias("weekend_outages"),
        F.count(F.when(F.hour("start_time").between(9, 17), 1)).alias("business_hours_outages"),
        F.avg("minutes").alias("avg_outage_minutes"), F.max("minutes").alias("longest_outage_minutes"),
        F.datediff(a, F.to_date(F.max("start_time"))).alias("days_since_last_outage"),
        (F.sum("minutes") / 60.0).alias("total_outage_hours"),
        F.count(F.when(F.col("start_time") >= window_start.cast("timestamp_ntz"), 1)).alias("recent_outages"),
        F.sum(F.when(F.col("start_time") >= window_start.cast("timestamp_ntz"), F.col("minutes"))
              .otherwise(0)).alias("recent_downtime_minutes"),
        F.sum("minutes").alias("all_downtime_minutes"))
    last_month = F.col("usage_date") >= F.date_sub(a, 30)
    use = (daily_usage_per_assignment(star["factnetworkusage"], two_years)
           .groupBy("assignment_id").agg(
               F.count(F.lit(1)).alias("usage_days"), F.sum("data_consumed").alias("total_data_consumed"),
               (F.sum("data_consumed") / F.sum("reads")).alias("avg_data_consumed"),
               F.max("usage_peak").alias("peak_usage"), F.sum("usage_cost").alias("total_usage_cost"),
               F.stddev_samp(F.col("data_consumed").cast("double")).alias("usage_volatility"),
               F.count(F.when(last_month, 1)).alias("usage_days_30d"),
               (F.sum(F.when(last_month, F.col("data_consumed"))) / F.sum(F.when(last_month, F.col("reads"))))
               .alias("avg_data_consumed_30d"),
               F.datediff(a, F.max("usage_date")).alias("days_since_last_usage")))
    created = F.to_date("created_date")
    tickets = star["factsupportticket"].groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count(F.when(F.col("priority") == "Critical", 1)).alias("critical_tickets"),
        F.count(F.when(F.col("priority") == "High", 1)).alias("high_tickets"),
        F.avg(F.col("time_to_resolution_seconds") / 3600.0).alias("avg_ticket_resolution_hours"),
        F.count(F.when(created >= window_start, 1)).alias("tickets_90d"),
        F.datediff(a, F.max(created)).alias("days_since_last_ticket"))
    j = (asg.join(o, "assignment_id", "left").join(use, "assignment_id", "left")
         .join(tickets, "customer_key", "left"))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    span_days = F.least(F.lit(90), F.col("tenure_days"))
    downtime = F.when(F.col("tenure_days") < 90, z("all_downtime_minutes")).otherwise(z("recent_downtime_minutes"))
    availability = F.lit(100.0) - F.try_divide(downtime * 100.0, span_days * 1440.0)
    unplanned = z("unplanned_outages")
    mtbf = F.when(unplanned > 0, F.col("tenure_days") / unplanned).otherwise(F.col("tenure_days").cast("double"))
    mttr = F.when(unplanned > 0, z("total_outage_hours") / unplanned).otherwise(0.0)
    utilisation = z("usage_days") * 100.0 / F.col("tenure_days")
    support = (F.when(z("total_tickets") == 0, 100.0).when(z("critical_tickets") == 0, 90.0)
               .when(z("high_tickets") == 0, 80.0)
               .otherwise(F.greatest(F.lit(50.0), F.lit(100.0) - z("total_tickets") * 5.0)))
    usage_score = F.when(z("usage_days") == 0, 50.0).otherwise(F.least(F.lit(100.0), utilisation * 1.25))
    out = j.select(
        "assignment_id", "customer_key", "service_key", "service_type", "service_name", "monthly_cost",
        "customer_segment", "customer_tier", "state", "city", "assignment_status", "start_date", "end_date",
        "tenure_days", z("total_outages").alias("total_outages"), unplanned.alias("unplanned_outages"),
        *[z(c).alias(c) for c in ("planned_outages", "weekend_outages", "business_hours_outages")],
        "avg_outage_minutes", "longest_outage_minutes", "days_since_last_outage",
        z("total_outage_hours").alias("total_outage_hours"), z("recent_outages").alias("recent_outages_90d"),
        z("usage_days").alias("usage_days"), z("total_data_consumed").alias("total_data_consumed"),
        "avg_data_consumed", "peak_usage", "total_usage_cost", "usage_volatility",
        z("usage_days_30d").alias("usage_days_30d"), "avg_data_consumed_30d", "days_since_last_usage",
        z("tickets_90d").alias("tickets_90d"), "days_since_last_ticket", z("total_tickets").alias("total_tickets"),
        z("critical_tickets").alias("critical_tickets"), z("high_tickets").alias("high_tickets"),
        "avg_ticket_resolution_hours",
        availability.alias("availability_pct"), mtbf.alias("mtbf_days"), mttr.alias("mttr_hours"),
        utilisation.alias("utilization_pct"), support.alias("support_score"), usage_score.alias("usage_score"))
    score = F.greatest(F.lit(0.0), F.least(F.lit(100.0),
                       F.col("availability_pct") * 0.6 + F.col("support_score") * 0.25 + F.col("usage_score") * 0.15))
    avail = F.col("availability_pct")
    recent = F.col("recent_outages_90d")
    risk = (F.when((recent >= 5) | (avail < 95), "High").when((recent >= 3) | (avail < 98), "Medium")
            .otherwise("Low"))
    return out.select(
        "*", score.alias("reliability_score"),
        (avail >= 99.5).alias("meets_availability_sla"), (F.col("mttr_hours") <= 4).alias("meets_mttr_sla"),
        (score >= 95).alias("meets_reliability_target"), risk.alias("reliability_risk"))


# ----------------------------------------------------------- run forms
def _star(spark, base_dir):
    return PublishedStar(spark, base_dir)


def run_outage_root_cause(spark: SparkSession, base_dir: str) -> DataFrame:
    return outage_root_cause(star_outage_details(_star(spark, base_dir)["factnetworkoutage"]))


def run_outage_service_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return outage_service_impact(star_outage_details(star["factnetworkoutage"]), service_context(star))


def run_regional_network_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return regional_network_performance(_star(spark, base_dir))


def run_service_type_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_type_performance(_star(spark, base_dir))


def run_monthly_network_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_network_trends(_star(spark, base_dir))


def run_network_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return network_dashboard(_star(spark, base_dir))


def run_network_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return network_health(_star(spark, base_dir))


def run_service_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_reliability(_star(spark, base_dir))
