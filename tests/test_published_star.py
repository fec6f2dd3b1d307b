"""The published star: written once an extract, read by month, joined without a shuffle."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from subscriber_analytics.plans import customer_marts, network_marts, star
from subscriber_analytics.plans.star import STAR_TABLES, PublishedStar, star_from_dir
from subscriber_analytics.sources.schemas import CORE_SOURCES, bronze_schema


@pytest.fixture
def extract(small_dir, tmp_path):
    """A copy of the smallest tables that a test may change."""
    for name in CORE_SOURCES:
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_published_tables_equal_the_star_they_were_built_from(spark, odd_dir):
    built, published = star_from_dir(spark, odd_dir), PublishedStar(spark, odd_dir)
    assert list(published) == list(STAR_TABLES)
    for name, table in built.items():
        stored = published[name].select(table.columns)
        assert stored.exceptAll(table).isEmpty() and table.exceptAll(stored).isEmpty(), name


def test_a_table_is_written_once_an_extract(spark, extract):
    first = PublishedStar(spark, str(extract))["factnetworkoutage"]
    again = PublishedStar(spark, str(extract))["factnetworkoutage"]
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())

    rows = first.count()
    outages = extract / "nwk_outages.parquet"
    pq.write_table(pq.read_table(outages).slice(0, 0), outages)
    changed = PublishedStar(spark, str(extract))["factnetworkoutage"]
    assert changed.count() == 0
    assert PublishedStar(spark, str(extract))["factnetworkoutage"].count() == 0
    assert first.count() == rows > 0


def test_a_mart_of_recent_days_reads_recent_months(spark, small_dir):
    health = plan(network_marts.network_health(PublishedStar(spark, small_dir)))
    assert health.count("FileScan") == 2
    for column in ("usage_date", "start_time"):
        scan = next(line for line in health.splitlines() if "FileScan" in line and column in line)
        assert "PartitionFilters: [isnotnull(in_month" in scan and ">= 2024-0" in scan.split("PartitionFilters")[1]


def test_written_tables_join_by_customer_without_a_shuffle(spark, small_dir):
    star = PublishedStar(spark, small_dir)
    joined = star["factserviceassignment"].join(star["dimcustomer"].hint("merge"), "customer_key")
    counted = joined.groupBy("customer_key").agg(F.count("*").alias("assignments"))
    assert "SortMergeJoin" in plan(counted) and "Exchange" not in plan(counted)
    lazy = star_from_dir(spark, small_dir)
    expected = (lazy["factserviceassignment"].join(lazy["dimcustomer"], "customer_key")
                .groupBy("customer_key").agg(F.count("*").alias("assignments")))
    assert sorted(counted.collect()) == sorted(expected.collect())


def rows_of(spark, name, *rows):
    """A source table of made-up rows; columns that a row leaves out are NULL."""
    schema = bronze_schema(name)
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def test_invoice_lines_and_payments_are_shuffled_once(spark):
    invoice = {"invoice_id": 1, "customer_id": 7, "total_amount": Decimal(9), "tax_amount": Decimal(0),
               "currency_code": "USD", "status": "Paid"}
    line = {"invoice_id": 1, "line_total": Decimal(2)}
    lines = [{**line, "item_code": "a"}, {**line, "item_code": "a"}, {**line, "description": "a"}, line]
    paid = {"invoice_id": 1, "amount": Decimal(4), "payment_method": "Cash"}
    payments = [{**paid, "transaction_id": "x"}, {**paid, "transaction_id": "x", "payment_id": 5},
                {**paid, "transaction_id": "y"}, paid, paid]
    fact = star.star_fact_invoice(rows_of(spark, "bil_invoices", invoice, invoice),
                                  rows_of(spark, "bil_invoice_items", *lines),
                                  rows_of(spark, "bil_payments", *payments))
    assert plan(fact).count("Exchange hashpartitioning") == 3
    found = fact.select("line_count", "lines_total", "payment_amount", "payment_method").collect()
    assert [tuple(row) for row in found] == [(3, Decimal(6), Decimal(12), "Cash")]


def test_only_repeated_meter_reads_are_compared(spark, monkeypatch):
    reads = [{"usage_id": n, "usage_type": "Total", "updated_at": dt.datetime(2024, 1, day)}
             for n, day in ((1, 1), (2, 1), (2, 3), (2, 2), (3, 1), (3, 1), (None, 1), (None, 1))]
    usage = rows_of(spark, "nwk_usage", *reads)
    repeated = star.repeated_keys(usage, "usage_id")
    assert sorted(row.usage_id for row in repeated.collect()) == [2, 3]
    latest = star.latest_of_repeated(usage, "usage_id", repeated)
    assert sorted((row.usage_id, row.updated_at.day) for row in latest.collect()) == [(1, 1), (2, 3), (3, 1)]
    assert latest.exceptAll(star.latest_per_key(usage, "usage_id")).isEmpty()

    monkeypatch.setattr(star, "MOST_REPEATED_KEYS", 1)
    assert star.repeated_keys(usage, "usage_id") is None


def test_hashed_keys_are_not_stored_with_the_facts_in_months(spark, small_dir):
    published = PublishedStar(spark, small_dir)
    for name, key in (("fact_invoice", "customer_key"), ("factsupportticket", "ticket_key")):
        stored = pq.read_schema(published[name].inputFiles()[0].removeprefix("file://"))
        assert key in published[name].columns and key not in stored.names


def test_usage_days_reach_their_customer_in_one_shuffle(spark, small_dir):
    built = star_from_dir(spark, small_dir)
    usage, assignments = (built[name].localCheckpoint() for name in ("factnetworkusage", "factserviceassignment"))
    use = customer_marts.customer_usage(usage, F.broadcast(assignments))
    assert plan(use).count("Exchange hashpartitioning") == 2
    owned = (usage.filter(F.col("usage_date") >= "2023-07-01").join(assignments, "assignment_id")
             .groupBy("customer_key").agg(F.sum("data_consumed"), F.count_distinct("usage_date")))
    found = use.select("customer_key", "total_data_consumed", "usage_days_recorded")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, owned.collect()))
