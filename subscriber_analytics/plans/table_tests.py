"""Report of the generic table tests over the raw sources.

Each test is a function of :mod:`operators.generic_tests` that returns its
violations; the report has one row per test with their number.  Tests of one
table aggregate map-side; those that compare tables reduce each side to its
distinct keys first.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.operators import generic_tests as tests
from subscriber_analytics.plans.star import read_bronze
from subscriber_analytics.session import AS_OF

SOURCES = ("bil_invoices", "bil_invoice_items", "bil_payments", "crm_accounts", "crm_customers", "nwk_outages",
           "nwk_usage", "prv_service_assignments")
# Spellings of the currency that should have been replaced.
OLD_CURRENCIES = ("usd", "US$")
# An invoice table with this many currencies or more mixes markets.
MAX_CURRENCIES = 4


def generic_table_tests(sources: dict[str, DataFrame], as_of: dt.date = AS_OF) -> DataFrame:
    """``(test, failures)``: one row per test; comparisons with null never fail."""
    invoices, payments, outages = sources["bil_invoices"], sources["bil_payments"], sources["nwk_outages"]
    pairs = ["invoice_id", "currency_code"]
    only_one_side = tests.equality(invoices, payments, pairs)
    balance = F.sum(F.when(F.col("which_diff") == "a_minus_b", 1).otherwise(-1))
    excess = tests.fewer_rows_than(sources["crm_customers"], sources["crm_accounts"])
    count = F.count("*")
    found: dict[str, tuple[DataFrame, Column]] = {
        "accepted_range": (tests.accepted_range(sources["bil_invoice_items"], "tax_rate", 0, 1), count),
        "at_least_one": (tests.at_least_one(outages, "resolution"), count),
        "cardinality_equality": (tests.cardinality_equality(invoices, "invoice_id", payments, "invoice_id"), count),
        "equality": (only_one_side, count + F.abs(F.coalesce(balance, F.lit(0)))),
        "fewer_rows_than": (excess, F.coalesce(F.sum("row_count_delta"), F.lit(0))),
        "expression_is_true": (tests.expression_is_true(invoices, "tax_amount <= total_amount"), count),
        "not_accepted_values": (tests.not_accepted_values(invoices, "currency_code", OLD_CURRENCIES), count),
        "distinct_count_less_than": (invoices.agg(F.count_distinct("currency_code").alias("n"))
                                     .filter(F.col("n") >= MAX_CURRENCIES), count),
        "not_empty_string": (tests.not_empty_string(outages, "resolution"), count),
        "recency": (tests.recency(outages, "start_time", "day", 7, as_of, group_by=["region"]), count),
        "relationships_where": (tests.relationships_where(
            sources["nwk_usage"], "assignment_id", sources["prv_service_assignments"], "assignment_id",
            "data_consumed > 0", "status = 'Active'"), count),
    }
    return reduce(DataFrame.union, [violations.agg(number.cast("long").alias("failures"))
                                    .select(F.lit(name).alias("test"), "failures")
                                    for name, (violations, number) in found.items()])


def run_generic_table_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return generic_table_tests(read_bronze(spark, base_dir, SOURCES))


GENERIC_TABLE_TESTS_SQL = """
WITH a AS (SELECT DISTINCT invoice_id, currency_code FROM bil_invoices),
b AS (SELECT DISTINCT invoice_id, currency_code FROM bil_payments),
ca AS (SELECT invoice_id, count(*) AS n FROM bil_invoices GROUP BY 1),
cb AS (SELECT invoice_id, count(*) AS n FROM bil_payments GROUP BY 1),
sizes AS (SELECT (SELECT count(*) FROM crm_customers) AS customers, (SELECT count(*) FROM crm_accounts) AS accounts)
SELECT 'accepted_range' AS test, count(*) AS failures FROM bil_invoice_items WHERE tax_rate < 0 OR tax_rate > 1
UNION ALL SELECT 'at_least_one', CASE WHEN count(resolution) = 0 THEN 1 ELSE 0 END FROM nwk_outages
UNION ALL SELECT 'cardinality_equality', (SELECT count(*) FROM (FROM ca EXCEPT FROM cb)) + (SELECT count(*) FROM (FROM cb EXCEPT FROM ca))
UNION ALL SELECT 'equality', (SELECT count(*) FROM (FROM a EXCEPT FROM b)) + (SELECT count(*) FROM (FROM b EXCEPT FROM a))
    + abs((SELECT count(*) FROM a) - (SELECT count(*) FROM b))
UNION ALL SELECT 'fewer_rows_than', CASE WHEN customers = accounts THEN 1 ELSE greatest(customers - accounts, 0) END FROM sizes
UNION ALL SELECT 'expression_is_true', count(*) FROM bil_invoices WHERE tax_amount > total_amount
UNION ALL SELECT 'not_accepted_values', count(DISTINCT currency_code) FROM bil_invoices WHERE currency_code IN ('usd', 'US$')
UNION ALL SELECT 'distinct_count_less_than', CASE WHEN count(DISTINCT currency_code) >= 4 THEN 1 ELSE 0 END FROM bil_invoices
UNION ALL SELECT 'not_empty_string', count(*) FROM nwk_outages WHERE trim(resolution, ' ') = ''
UNION ALL SELECT 'recency', count(*) FROM (SELECT region FROM nwk_outages GROUP BY region HAVING max(start_time) < TIMESTAMP '2024-06-24')
UNION ALL SELECT 'relationships_where', count(*) FROM nwk_usage WHERE data_consumed > 0 AND assignment_id IS NOT NULL
    AND assignment_id NOT IN (SELECT assignment_id FROM prv_service_assignments WHERE status = 'Active' AND assignment_id IS NOT NULL)
"""
