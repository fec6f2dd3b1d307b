"""What happens to services and campaigns over time: days without meter reads,
retention of customer cohorts, and the revenue that follows campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.exprs import lit_date
from subscriber_analytics.session import AS_OF
from subscriber_analytics.sources.bronze import read_source


def assignment_usage_gaps(assignments: DataFrame, usage: DataFrame, as_of=AS_OF) -> DataFrame:
    """Runs of consecutive active days without a meter read, per assignment.

    Range starts, range ends and reads become one event per assignment and day.
    A running count of open ranges tells which stretches between events are
    active, so days are never listed one by one.
    """
    a = lit_date(as_of)
    last_day = F.least(F.coalesce("end_date", F.date_sub(a, 1)), F.date_sub(a, 1))
    ranges = (assignments.filter(F.col("assignment_id").isNotNull())
              .select("assignment_id", "start_date", last_day.alias("last_day"))
              .filter(F.col("start_date") <= F.col("last_day")))
    edges = ranges.select("assignment_id", F.explode(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("opens"), F.lit(0).alias("read")),
        F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("opens"), F.lit(0).alias("read")))).alias("e"))
    reads = (usage.filter(F.col("assignment_id").isNotNull() & F.col("usage_date").isNotNull())
             .select("assignment_id", F.col("usage_date").alias("day"), F.lit(0).alias("opens"), F.lit(1).alias("read")))
    events = (edges.select("assignment_id", "e.*").unionByName(reads).groupBy("assignment_id", "day")
              .agg(F.sum("opens").alias("opens"), F.max("read").alias("read")))
    by_day = Window.partitionBy("assignment_id").orderBy("day")
    stretches = events.select(
        "assignment_id", "day", "read", F.sum("opens").over(by_day).alias("open"),
        F.date_add("day", F.col("read")).alias("first"), F.date_sub(F.lead("day").over(by_day), 1).alias("last"))
    new_run = (F.col("read") == 1) | (F.lag("open", 1, 0).over(by_day) == 0)
    runs = (stretches.withColumn("new_run", new_run.cast("int"))
            .withColumn("run", F.sum("new_run").over(by_day))
            .filter((F.col("open") > 0) & (F.col("first") <= F.col("last"))))
    return runs.groupBy("assignment_id", "run").agg(
        F.min("first").alias("gap_start"), F.max("last").alias("gap_end")).select(
        "assignment_id", "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).alias("missing_days"))


ASSIGNMENT_USAGE_GAPS_SQL = """
WITH a AS (SELECT DISTINCT assignment_id, unnest(generate_series(start_date::TIMESTAMP,
             least(coalesce(end_date, DATE '2024-06-30'), DATE '2024-06-30')::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d
           FROM prv_service_assignments WHERE assignment_id IS NOT NULL AND start_date IS NOT NULL),
m AS (SELECT assignment_id, d FROM a ANTI JOIN nwk_usage u ON u.assignment_id = a.assignment_id AND u.usage_date = a.d),
g AS (SELECT *, d - row_number() OVER (PARTITION BY assignment_id ORDER BY d)::INT AS run FROM m)
SELECT assignment_id, min(d) AS gap_start, max(d) AS gap_end, count(*)::INT AS missing_days FROM g GROUP BY assignment_id, run
"""


def customer_retention_cohorts(assignments: DataFrame, as_of=AS_OF) -> DataFrame:
    """Share of each month's new customers that hold a service in every later month."""
    last = F.trunc(F.add_months(lit_date(as_of), -1), "month")
    month = F.trunc("start_date", "month")
    end = F.least(F.coalesce(F.trunc("end_date", "month"), last), last)
    held = (assignments.filter(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()
                               & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
            .select("customer_id", month.alias("lo"), end.alias("hi")).filter(F.col("lo") <= F.col("hi")).distinct())
    months = held.select("customer_id", F.explode(F.expr("sequence(lo, hi, interval 1 month)")).alias("month")).distinct()
    joined = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    counts = joined.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("retained_customers"))
    grid = (counts.filter(F.col("month") == F.col("cohort_month"))
            .select("cohort_month", F.col("retained_customers").alias("cohort_size"), last.alias("last"))
            .select("cohort_month", "cohort_size",
                    F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month")))
    kept = F.coalesce("retained_customers", F.lit(0))
    return grid.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        kept.alias("retained_customers"), (kept / F.col("cohort_size")).alias("retention_rate"))


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT customer_id, start_date AS s, end_date AS e FROM prv_service_assignments
           WHERE customer_id IS NOT NULL AND start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)),
f AS (SELECT customer_id, date_trunc('month', min(s))::DATE AS cohort_month FROM a GROUP BY 1),
c AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT *, unnest(generate_series(cohort_month::TIMESTAMP, TIMESTAMP '2024-06-01', INTERVAL 1 MONTH))::DATE AS m FROM c),
h AS (SELECT g.cohort_month, g.m, count(DISTINCT a.customer_id) AS n FROM g JOIN f USING (cohort_month)
      JOIN a ON a.customer_id = f.customer_id AND a.s <= last_day(g.m) AND (a.e IS NULL OR a.e >= g.m) GROUP BY 1, 2)
SELECT g.cohort_month, datediff('month', g.cohort_month, g.m)::INT AS months_since, cohort_size,
  coalesce(n, 0) AS retained_customers, coalesce(n, 0) / cohort_size AS retention_rate
FROM g LEFT JOIN h ON h.cohort_month = g.cohort_month AND h.m = g.m
"""


def campaign_return(campaigns: DataFrame, targets: DataFrame, invoices: DataFrame, window_days: int = 90) -> DataFrame:
    """Response and return of every campaign.

    An invoice is credited to the last campaign its customer answered in the
    ``window_days`` before it.  Answers and revenue are first reduced to one
    row per customer and day, which bounds the window of a busy customer.
    """
    known = (campaigns.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
             .agg(F.max(F.struct("updated_at", "budget")).alias("r"))
             .select("campaign_id", F.col("r.budget").alias("budget")))
    aimed = targets.join(known.select("campaign_id"), "campaign_id", "left_semi")
    reached = (aimed.filter(F.col("customer_id").isNotNull()).groupBy("campaign_id", "customer_id")
               .agg(F.max(F.coalesce("response_flag", F.lit(False))).alias("answered"))
               .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("targeted_customers"),
                                           F.count(F.when(F.col("answered"), 1)).alias("responders")))
    answers = aimed.filter(F.col("response_flag")).select(
        "customer_id", F.col("assigned_date").alias("day"), "campaign_id", F.lit(None).cast("decimal(18,2)").alias("amount"))
    billed = invoices.select("customer_id", F.col("invoice_date").alias("day"),
                             F.lit(None).cast("long").alias("campaign_id"), F.col("total_amount").alias("amount"))
    daily = (answers.unionByName(billed).filter(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
             .groupBy("customer_id", "day").agg(F.max("campaign_id").alias("campaign_id"), F.sum("amount").alias("amount")))
    answer = F.when(F.col("campaign_id").isNotNull(), F.struct("day", "campaign_id"))
    credited = (daily.withColumn("last", F.last(answer, ignorenulls=True).over(
        Window.partitionBy("customer_id").orderBy("day")))
        .filter(F.col("amount").isNotNull() & (F.datediff("day", "last.day") <= window_days))
        .groupBy(F.col("last.campaign_id").alias("campaign_id")).agg(F.sum("amount").alias("revenue")))
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)")
    budget = F.col("budget").cast("double")
    return (known.join(reached, "campaign_id", "left").join(credited, "campaign_id", "left")
            .select("campaign_id", "budget", F.coalesce("targeted_customers", F.lit(0)).alias("targeted_customers"),
                    F.coalesce("responders", F.lit(0)).alias("responders"),
                    (F.col("responders") / F.col("targeted_customers")).alias("response_rate"),
                    revenue.alias("attributed_revenue"),
                    F.when(budget > 0, (revenue.cast("double") - budget) / budget).alias("return_on_budget")))


CAMPAIGN_RETURN_SQL = """
WITH c AS (SELECT campaign_id, budget FROM mkt_campaigns WHERE campaign_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY updated_at DESC NULLS LAST, budget DESC NULLS LAST) = 1),
t AS (SELECT t.* FROM mkt_campaign_targets t SEMI JOIN c ON c.campaign_id = t.campaign_id),
r AS (SELECT campaign_id, count(DISTINCT customer_id) AS n, count(DISTINCT customer_id) FILTER (WHERE response_flag) AS k FROM t GROUP BY 1),
i AS (SELECT row_number() OVER () AS id, customer_id, invoice_date, total_amount FROM bil_invoices),
m AS (SELECT i.id, i.total_amount, t.campaign_id FROM i JOIN t ON t.customer_id = i.customer_id AND t.response_flag
        AND t.assigned_date BETWEEN i.invoice_date - 90 AND i.invoice_date
      QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY t.assigned_date DESC, t.campaign_id DESC) = 1),
s AS (SELECT campaign_id, sum(total_amount) AS revenue FROM m GROUP BY 1)
SELECT c.campaign_id, c.budget, coalesce(r.n, 0) AS targeted_customers, coalesce(r.k, 0) AS responders,
  r.k / nullif(r.n, 0) AS response_rate, coalesce(s.revenue, 0)::DECIMAL(28,2) AS attributed_revenue,
  CASE WHEN c.budget > 0 THEN (coalesce(s.revenue, 0) - c.budget)::DOUBLE / c.budget::DOUBLE END AS return_on_budget
FROM c LEFT JOIN r USING (campaign_id) LEFT JOIN s USING (campaign_id)
"""


def run_assignment_usage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return assignment_usage_gaps(read_source(spark, base_dir, "prv_service_assignments"),
                                 read_source(spark, base_dir, "nwk_usage"))


def run_customer_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_retention_cohorts(read_source(spark, base_dir, "prv_service_assignments"))


def run_campaign_return(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_return(read_source(spark, base_dir, "mkt_campaigns"),
                           read_source(spark, base_dir, "mkt_campaign_targets"),
                           read_source(spark, base_dir, "bil_invoices"))
