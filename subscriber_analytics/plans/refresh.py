"""Refresh of the stored customer-360 table after a new extract.

Only customers to whom a changed source row leads are computed again.  Their
rows replace the stored ones, and only the parts of the table in which a row
really differs are written.

Scale notes: changed rows are reduced to distinct customer, assignment or
service ids before any join.  The sources are cut down to the changed
customers before the star is built, so its de-duplication shuffles only them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions.exprs import lit_ts
from subscriber_analytics.plans.customer_marts import customer_360
from subscriber_analytics.plans.star import build_star, read_bronze
from subscriber_analytics.session import AS_OF, work_dir
from subscriber_analytics.streaming.parts import PartTable

# The previous run saw the rows updated before this time.
SINCE = dt.datetime(2024, 8, 15)

# Sources of the customer-360 table whose rows name a customer.
CUSTOMER_SOURCES = ("bil_invoices", "crm_accounts", "crm_customers", "mkt_campaign_targets", "prv_service_assignments",
                    "sup_tickets")
# Sources whose rows lead to customers through their assignments.
ASSIGNMENT_SOURCES = {"nwk_usage": "assignment_id", "prv_services": "service_id"}


def _is_new(since: dt.datetime) -> Column:
    return F.coalesce(F.col("updated_at") >= lit_ts(since), F.lit(True))


def changed_values(source: DataFrame, column: str, since: dt.datetime = SINCE) -> DataFrame:
    """Distinct values of ``column`` on changed rows.

    Changed are rows updated at or after ``since`` or at an unknown time, and
    the older versions that they replace: rows with the same id (first column).
    """
    key = source.columns[0]
    rows = source.select(F.col(key).alias("_id"), F.col(column).alias(column), "updated_at")
    new = rows.filter(_is_new(since))
    older = rows.filter(~_is_new(since)).join(new.select("_id").distinct(), "_id", "left_semi")
    return new.select(column).union(older.select(column)).filter(F.col(column).isNotNull()).distinct()


def changed_customers(sources: dict[str, DataFrame], since: dt.datetime = SINCE) -> DataFrame:
    """``(customer_id, changed_sources)``: known customers to whom a changed row leads, and the tables it stands in."""
    assignments = sources["prv_service_assignments"]
    found = [changed_values(sources[name], "customer_id", since).withColumn("source", F.lit(name))
             for name in CUSTOMER_SOURCES]
    for name, column in ASSIGNMENT_SOURCES.items():
        found.append(assignments.select(column, "customer_id").join(changed_values(sources[name], column, since), column)
                     .select("customer_id").distinct().withColumn("source", F.lit(name)))
    known = sources["crm_customers"].select("customer_id").distinct()
    return (reduce(DataFrame.union, found).join(known, "customer_id", "left_semi").groupBy("customer_id")
            .agg(F.array_join(F.array_sort(F.collect_set("source")), ",").alias("changed_sources")))


def _of_customers(sources: dict[str, DataFrame], customers: DataFrame) -> dict[str, DataFrame]:
    """The sources cut down to the given customers, with all versions of each row that is left.

    A row may have named another customer in an earlier version.  All versions
    are kept, so that the latest one still decides.
    """
    def versions(source: DataFrame, matching: DataFrame) -> DataFrame:
        key = source.columns[0]
        return source.join(matching.select(key).distinct(), key, "left_semi")

    cut = dict(sources)
    for name in CUSTOMER_SOURCES:
        cut[name] = versions(sources[name], sources[name].join(customers, "customer_id", "left_semi"))
    owned = cut["prv_service_assignments"].select("assignment_id").distinct()
    usage = sources["nwk_usage"]
    cut["nwk_usage"] = versions(usage, usage.join(owned, "assignment_id", "left_semi"))
    # Invoice lines and payments are no part of the customer-360 table.
    for name in ("bil_invoice_items", "bil_payments"):
        cut[name] = sources[name].filter(F.lit(False))
    return cut


def refresh_customer_360(sources: dict[str, DataFrame], table: PartTable, since: dt.datetime = SINCE,
                         as_of: dt.date = AS_OF) -> DataFrame:
    """Bring a stored customer-360 table up to the sources; returns the changed customers.

    ``sources`` hold all rows, old and new.  Afterwards the table equals one
    built from them in full.  A second run finds no difference and writes
    nothing.
    """
    spark = table.spark
    work_dir(spark)
    changed = changed_customers(sources, since).checkpoint()
    ids = changed.select("customer_id")
    fresh = customer_360(build_star(spark, _of_customers(sources, ids), as_of), as_of)
    fresh = fresh.join(ids, "customer_id", "left_semi").select(fresh.columns).checkpoint()

    stored = table.read([row.part for row in ids.select(table.part().alias("part")).distinct().collect()])
    if stored is None:
        stored = fresh.limit(0)
    before = stored.join(ids, "customer_id", "left_semi").select("customer_id", F.struct(*fresh.columns).alias("before"))
    after = fresh.select("customer_id", F.struct(*fresh.columns).alias("after"))
    differing = (before.join(after, "customer_id", "full").filter(~F.col("before").eqNullSafe(F.col("after")))
                 .select(table.part().alias("part")).distinct())
    parts = [row.part for row in differing.collect()]
    if parts:
        kept = table.read(parts)
        inside = fresh.filter(table.part().isin(parts))
        table.replace(inside if kept is None else
                      kept.join(ids, "customer_id", "left_anti").select(fresh.columns).unionByName(inside), parts)
    return changed


def run_customer_360_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the table of the previous run, refresh it, and list the customers computed again."""
    sources = read_bronze(spark, base_dir)
    earlier = {name: source.filter(~_is_new(SINCE)) for name, source in sources.items()}
    table = PartTable(spark, work_dir(spark, "customer_360", uuid4().hex), "customer_id")
    table.replace(customer_360(build_star(spark, earlier)))
    return refresh_customer_360(sources, table)


CUSTOMER_360_REFRESH_SQL = """
WITH versions AS (
    SELECT 'crm_customers' AS source, customer_id AS id, customer_id AS lead, updated_at FROM crm_customers
    UNION ALL SELECT 'crm_accounts', account_id, customer_id, updated_at FROM crm_accounts
    UNION ALL SELECT 'bil_invoices', invoice_id, customer_id, updated_at FROM bil_invoices
    UNION ALL SELECT 'mkt_campaign_targets', target_id, customer_id, updated_at FROM mkt_campaign_targets
    UNION ALL SELECT 'prv_service_assignments', assignment_id, customer_id, updated_at FROM prv_service_assignments
    UNION ALL SELECT 'sup_tickets', ticket_id, customer_id, updated_at FROM sup_tickets
    UNION ALL SELECT 'nwk_usage', usage_id, assignment_id, updated_at FROM nwk_usage
    UNION ALL SELECT 'prv_services', service_id, service_id, updated_at FROM prv_services),
fresh AS (SELECT *, coalesce(updated_at >= TIMESTAMP '2024-08-15', true) AS is_new FROM versions),
changed AS (
    SELECT DISTINCT source, lead FROM fresh f
    WHERE is_new OR (source, id) IN (SELECT (source, id) FROM fresh WHERE is_new AND id IS NOT NULL)),
found AS (
    SELECT source, lead AS customer_id FROM changed WHERE source NOT IN ('nwk_usage', 'prv_services')
    UNION SELECT c.source, a.customer_id FROM changed c JOIN prv_service_assignments a
        ON a.assignment_id = c.lead AND c.source = 'nwk_usage'
    UNION SELECT c.source, a.customer_id FROM changed c JOIN prv_service_assignments a
        ON a.service_id = c.lead AND c.source = 'prv_services')
SELECT customer_id, string_agg(source, ',' ORDER BY source) AS changed_sources
FROM found WHERE customer_id IN (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""
