"""Type-2 history: merges are idempotent and order-independent, and a
stopped merge leaves the previous snapshot current."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from subscriber_analytics.plans import history
from subscriber_analytics.sources.bronze import read_source


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_two_halves_equal_one_load_and_rerun_changes_nothing(spark, odd_dir, tmp_path):
    customers = read_source(spark, odd_dir, "crm_customers")
    store = str(tmp_path / "hist")
    cut = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    history.merge_into_store(spark, store, customers.filter(F.col("updated_at") < cut))
    halves = history.merge_into_store(spark, store, customers)
    once = history.build_history(customers)
    assert _same(halves.select(*history.HISTORY_COLUMNS), once.select(*history.HISTORY_COLUMNS))
    again = history.merge_into_store(spark, store, customers)
    assert _same(again, halves)
    assert again.groupBy("customer_id").agg(F.sum(F.col("is_current").cast("int")).alias("c")) \
        .filter("c != 1").count() == 0


def test_incomplete_snapshot_is_ignored(spark, small_dir, tmp_path):
    customers = read_source(spark, small_dir, "crm_customers")
    store = str(tmp_path / "hist")
    first = history.merge_into_store(spark, store, customers)
    # A snapshot folder without its completion marker, as a stopped run leaves it.
    os.makedirs(os.path.join(store, "snapshot=000002"))
    assert _same(history.read_history(spark, store), first)
    resumed = history.merge_into_store(spark, store, customers)
    assert _same(resumed, first)


def test_initial_load_stamps_every_row(spark, small_dir):
    customers = read_source(spark, small_dir, "crm_customers")
    seeded = history.customer_history_initial_load(customers, dt.datetime(2024, 7, 1))
    assert seeded.count() == customers.count()
    assert seeded.filter(~F.col("is_current")).count() == 0
