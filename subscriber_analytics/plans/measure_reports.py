"""All business measures in long form: at every time grain, and by the
attributes of linked services, assignments and campaigns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions.exprs import days_diff, minutes_diff
from subscriber_analytics.operators.reshape import with_scalars
from subscriber_analytics.plans.measures import GRAINS, REVENUE, measure_invoices
from subscriber_analytics.sources.bronze import read_source

PERIOD = ("grain", "period_start")


def at_grains(df: DataFrame, day: Column, *columns) -> DataFrame:
    """One copy of each dated row per grain, with the first day of its period."""
    d = F.to_date(day)
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), (d if g == "day" else F.trunc(d, g)).alias("period_start"))
                        for g in GRAINS])
    return df.filter(day.isNotNull()).select(*columns, F.inline(periods))


def _long(df: DataFrame, **measures: Column) -> DataFrame:
    values = F.array(*[F.struct(F.lit(n).alias("measure"), v.cast("double").alias("value")) for n, v in measures.items()])
    return df.select("*", F.inline(values)).select("grain", "measure", "period_start", "value")


def measures_by_period(tables: dict[str, DataFrame]) -> DataFrame:
    """Every measure at every grain.

    Rows are reduced to one per day and customer (or assignment) before they
    are copied to the five grains.
    """
    inv = (measure_invoices(tables["bil_invoices"]).groupBy("customer_id", "invoice_date")
           .agg(F.sum("total_amount").alias("revenue")))
    revenue = (at_grains(inv, F.col("invoice_date"), "customer_id", "revenue")
               .groupBy(*PERIOD, "customer_id").agg(F.sum("revenue").alias("revenue"))
               .groupBy(*PERIOD).agg(F.sum("revenue").alias("revenue"), F.count("customer_id").alias("users"))
               .withColumn("arpu", F.try_divide(F.col("revenue").cast("double"), F.col("users"))))
    cust = tables["crm_customers"].select("customer_id", "start_date").distinct()
    joined = (at_grains(cust, F.col("start_date"), "customer_id").groupBy(*PERIOD)
              .agg(F.count_distinct("customer_id").alias("n")))
    stays = F.col("end_date").isNull() | (F.col("end_date") >= F.add_months("start_date", 1))
    starts = (tables["prv_service_assignments"].groupBy("customer_id", "start_date")
              .agg(F.max(stays).alias("stays")))
    held = (at_grains(starts, F.col("start_date"), "customer_id", "stays")
            .groupBy(*PERIOD, "customer_id").agg(F.max("stays").alias("stays"))
            .groupBy(*PERIOD).agg(F.count("customer_id").alias("n"),
                                  F.count(F.when(F.col("stays") & F.col("customer_id").isNotNull(), 1)).alias("kept")))
    everyone = tables["crm_customers"].agg(F.count_distinct("customer_id").alias("everyone"))
    held = (with_scalars(held, everyone).join(revenue.select(*PERIOD, "arpu"), list(PERIOD), "left")
            .withColumn("churn", F.try_divide(F.col("n") - F.col("kept"), F.col("n"))))
    budgets = (at_grains(tables["mkt_campaigns"], F.col("start_date"), "campaign_type", "budget").groupBy(*PERIOD)
               .agg(F.sum(F.when(F.col("campaign_type") == "Acquisition", F.col("budget"))).alias("budget")))
    answers = (tables["mkt_campaign_targets"].filter(F.col("response_flag")).select("customer_id", "assigned_date").distinct())
    responders = (at_grains(answers, F.col("assigned_date"), "customer_id").groupBy(*PERIOD)
                  .agg(F.count_distinct("customer_id").alias("responders")))
    tickets = (tables["sup_tickets"].groupBy(F.to_date("created_date").alias("day"))
               .agg(F.sum(days_diff("created_date", "resolution_date")).alias("days"),
                    F.count("resolution_date").alias("n")))
    tickets = at_grains(tickets, F.col("day"), "days", "n").groupBy(*PERIOD).agg(F.sum("days").alias("days"), F.sum("n").alias("n"))
    outages = (tables["nwk_outages"].groupBy(F.to_date("start_time").alias("day"))
               .agg(F.sum(minutes_diff("start_time", "end_time")).alias("minutes")))
    outages = at_grains(outages, F.col("day"), "minutes").groupBy(*PERIOD).agg(F.sum("minutes").alias("minutes"))
    reads = tables["nwk_usage"].groupBy("assignment_id", "usage_date").agg(F.sum("data_consumed").alias("data"))
    usage = (at_grains(reads, F.col("usage_date"), "assignment_id", "data")
             .groupBy(*PERIOD, "assignment_id").agg(F.sum("data").alias("data"))
             .groupBy(*PERIOD).agg(F.sum("data").alias("data"), F.count("assignment_id").alias("n")))
    parts = [
        _long(revenue, total_revenue=F.col("revenue"), average_revenue_per_user=F.col("arpu")),
        _long(joined, customer_count=F.col("n")),
        _long(held, customer_retention_rate=F.try_divide("kept", "n"), customer_churn_rate=F.col("churn"),
              customer_lifetime_value=F.try_divide("arpu", "churn"),
              service_adoption_rate=F.try_divide("n", "everyone")),
        _long(budgets.join(responders, list(PERIOD), "left"),
              customer_acquisition_cost=F.try_divide(F.col("budget").cast("double"), F.col("responders"))),
        _long(tickets, average_ticket_resolution_time=F.try_divide("days", "n")),
        _long(outages, network_outage_minutes=F.col("minutes")),
        _long(usage, average_data_usage=F.try_divide(F.col("data").cast("double"), F.col("n"))),
    ]
    return reduce(DataFrame.unionByName, parts)


_BY_GRAIN = "(SELECT unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain) g"

MEASURES_BY_PERIOD_SQL = f"""
WITH r AS (SELECT grain, date_trunc(grain, invoice_date)::DATE AS p, sum(total_amount)::DOUBLE AS revenue,
    sum(total_amount)::DOUBLE / nullif(count(DISTINCT customer_id), 0) AS arpu FROM bil_invoices, {_BY_GRAIN}
  WHERE invoice_id IS NOT NULL AND total_amount >= 0 AND tax_amount >= 0 AND regexp_full_match(currency_code, '[A-Z]{{3}}')
    AND status IN ('Issued', 'Paid', 'Overdue', 'Cancelled') AND invoice_date IS NOT NULL GROUP BY 1, 2),
a AS (SELECT grain, date_trunc(grain, start_date)::DATE AS p, count(DISTINCT customer_id) AS n,
    count(DISTINCT customer_id) FILTER (WHERE end_date IS NULL OR end_date >= start_date + INTERVAL 1 MONTH) AS kept
  FROM prv_service_assignments, {_BY_GRAIN} WHERE start_date IS NOT NULL GROUP BY 1, 2),
h AS (SELECT a.*, arpu, (n - kept) / nullif(n, 0) AS churn FROM a LEFT JOIN r USING (grain, p)),
b AS (SELECT grain, date_trunc(grain, start_date)::DATE AS p, sum(budget) FILTER (WHERE campaign_type = 'Acquisition') AS budget
  FROM mkt_campaigns, {_BY_GRAIN} WHERE start_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT grain, date_trunc(grain, assigned_date)::DATE AS p, count(DISTINCT customer_id) AS n
  FROM mkt_campaign_targets, {_BY_GRAIN} WHERE response_flag AND assigned_date IS NOT NULL GROUP BY 1, 2)
SELECT grain, 'total_revenue' AS measure, p AS period_start, revenue AS value FROM r
UNION ALL SELECT grain, 'average_revenue_per_user', p, arpu FROM r
UNION ALL SELECT grain, 'customer_count', date_trunc(grain, start_date)::DATE, count(DISTINCT customer_id)
  FROM crm_customers, {_BY_GRAIN} WHERE start_date IS NOT NULL GROUP BY 1, 3
UNION ALL SELECT grain, 'customer_retention_rate', p, kept / nullif(n, 0) FROM h
UNION ALL SELECT grain, 'customer_churn_rate', p, churn FROM h
UNION ALL SELECT grain, 'customer_lifetime_value', p, arpu / nullif(churn, 0) FROM h
UNION ALL SELECT grain, 'service_adoption_rate', p, n / (SELECT nullif(count(DISTINCT customer_id), 0) FROM crm_customers) FROM h
UNION ALL SELECT grain, 'customer_acquisition_cost', p, budget::DOUBLE / nullif(t.n, 0) FROM b LEFT JOIN t USING (grain, p)
UNION ALL SELECT grain, 'average_ticket_resolution_time', date_trunc(grain, created_date)::DATE, avg(resolution_date::DATE - created_date::DATE)
  FROM sup_tickets, {_BY_GRAIN} WHERE created_date IS NOT NULL GROUP BY 1, 3
UNION ALL SELECT grain, 'network_outage_minutes', date_trunc(grain, start_time)::DATE, sum(datediff('minute', start_time, end_time))::DOUBLE
  FROM nwk_outages, {_BY_GRAIN} WHERE start_time IS NOT NULL GROUP BY 1, 3
UNION ALL SELECT grain, 'average_data_usage', date_trunc(grain, usage_date)::DATE, sum(data_consumed)::DOUBLE / nullif(count(DISTINCT assignment_id), 0)
  FROM nwk_usage, {_BY_GRAIN} WHERE usage_date IS NOT NULL GROUP BY 1, 3
"""


def measures_by_linked_attribute(tables: dict[str, DataFrame]) -> DataFrame:
    """Revenue and data usage per service type, assignment status and campaign type.

    Links are reduced to distinct (value, customer) and (value, assignment)
    pairs, and invoices and reads to one row per customer and assignment, so
    nothing counts twice within a value.
    """
    def tag(df: DataFrame, attribute: str, column: str, *ids: str) -> DataFrame:
        return df.select(F.lit(attribute).alias("attribute"), F.col(column).alias("value"), *ids).distinct()

    ids = ("customer_id", "assignment_id")
    assignments = tables["prv_service_assignments"]
    typed = assignments.select("service_id", *ids).join(tables["prv_services"].select("service_id", "service_type"), "service_id")
    aimed = (tables["mkt_campaign_targets"].select("campaign_id", "customer_id")
             .join(tables["mkt_campaigns"].select("campaign_id", "campaign_type"), "campaign_id"))
    direct = tag(typed, "service_type", "service_type", *ids).unionByName(tag(assignments, "assignment_status", "status", *ids))
    by_campaign = tag(aimed, "campaign_type", "campaign_type", "customer_id")
    customers = direct.drop("assignment_id").unionByName(by_campaign).distinct()
    through_customer = by_campaign.join(assignments.select(*ids).distinct(), "customer_id")
    links = direct.unionByName(through_customer).select("attribute", "value", "assignment_id").distinct()
    billed = (measure_invoices(tables["bil_invoices"]).groupBy("customer_id")
              .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("invoices")))
    used = tables["nwk_usage"].groupBy("assignment_id").agg(F.sum("data_consumed").alias("data"))
    money = customers.join(billed, "customer_id", "left").select(
        "attribute", "value", "revenue", "invoices", F.when(F.col("invoices") > 0, 1).alias("customers"))
    data = links.join(used, "assignment_id", "left").select("attribute", "value", "data")
    total = {"revenue": "total_revenue", "invoices": "invoices", "customers": "customers", "data": "data_consumed"}
    types = {"revenue": REVENUE, "invoices": "long", "customers": "long", "data": REVENUE}
    return money.unionByName(data, allowMissingColumns=True).groupBy("attribute", "value").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(types[c]).alias(name) for c, name in total.items()])


MEASURES_BY_LINKED_ATTRIBUTE_SQL = """
WITH d AS (SELECT 'service_type' AS attribute, s.service_type AS value, customer_id, assignment_id
    FROM prv_service_assignments a JOIN prv_services s ON s.service_id = a.service_id
  UNION SELECT 'assignment_status', status, customer_id, assignment_id FROM prv_service_assignments),
k AS (SELECT DISTINCT 'campaign_type' AS attribute, c.campaign_type AS value, t.customer_id
    FROM mkt_campaign_targets t JOIN mkt_campaigns c ON c.campaign_id = t.campaign_id),
c AS (SELECT attribute, value, customer_id FROM d UNION SELECT * FROM k),
l AS (SELECT attribute, value, assignment_id FROM d
  UNION SELECT k.attribute, k.value, a.assignment_id FROM k JOIN prv_service_assignments a ON a.customer_id = k.customer_id),
m AS (SELECT attribute, value, sum(total_amount) AS revenue, count(invoice_id) AS invoices, count(DISTINCT i.customer_id) AS customers
  FROM c LEFT JOIN (SELECT * FROM bil_invoices WHERE invoice_id IS NOT NULL AND total_amount >= 0 AND tax_amount >= 0
    AND regexp_full_match(currency_code, '[A-Z]{3}') AND status IN ('Issued', 'Paid', 'Overdue', 'Cancelled')) i
    ON i.customer_id = c.customer_id GROUP BY 1, 2),
u AS (SELECT attribute, value, sum(data_consumed) AS data FROM l LEFT JOIN nwk_usage n ON n.assignment_id = l.assignment_id GROUP BY 1, 2)
SELECT m.attribute, m.value, coalesce(revenue, 0)::DECIMAL(28,2) AS total_revenue, invoices, customers,
  coalesce(data, 0)::DECIMAL(28,2) AS data_consumed
FROM m LEFT JOIN u ON u.attribute = m.attribute AND u.value IS NOT DISTINCT FROM m.value
"""


def _tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_source(spark, base_dir, n) for n in names}


def run_measures_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures_by_period(_tables(spark, base_dir, "bil_invoices", "crm_customers", "prv_service_assignments",
                                      "sup_tickets", "nwk_outages", "nwk_usage", "mkt_campaigns", "mkt_campaign_targets"))


def run_measures_by_linked_attribute(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures_by_linked_attribute(_tables(spark, base_dir, "bil_invoices", "nwk_usage", "prv_service_assignments",
                                                "prv_services", "mkt_campaigns", "mkt_campaign_targets"))
