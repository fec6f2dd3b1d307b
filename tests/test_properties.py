"""Queries whose results SQL cannot state exactly, checked against brute
force: approximate counts and quantiles, idempotent de-duplication and
the additivity law of the revenue measures."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.plans import measures, quality, series
from subscriber_analytics.sources.bronze import read_source


@pytest.fixture(scope="module", params=["sf", "odd"])
def base(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def test_monthly_active_estimates_within_two_percent(spark, base):
    approx = {r.month_start: r for r in series.run_monthly_active_assignments_approx(spark, base).collect()}
    usage = read_source(spark, base, "nwk_usage")
    exact = (usage.filter(F.col("usage_date").isNotNull())
             .groupBy(F.trunc("usage_date", "month").alias("m"))
             .agg(F.count_distinct("assignment_id").alias("n")).collect())
    assert exact
    for row in exact:
        est = approx[row.m].active_assignments
        assert abs(est - row.n) <= 0.02 * row.n, (row.m, est, row.n)


def test_peak_quantiles_respect_rank_error(spark, base):
    usage = read_source(spark, base, "nwk_usage")
    values = {}
    for r in usage.select("usage_type", "usage_peak").collect():
        if r.usage_peak is not None:
            values.setdefault(r.usage_type, []).append(float(r.usage_peak))
    for r in quality.run_usage_peak_quantiles_approx(spark, base).collect():
        vs = sorted(values.get(r.usage_type, []))
        assert r.n == len(vs)
        if not vs:
            assert r.value_at_q is None
            continue
        v = float(r.value_at_q)
        ranks = [i + 1 for i, x in enumerate(vs) if math.isclose(x, v, abs_tol=0.005)]
        lo, hi = (r.q - 0.01) * len(vs), (r.q + 0.01) * len(vs)
        assert any(lo - 1 <= k <= hi + 1 for k in ranks), (r.usage_type, r.q, v)


def test_deduplicate_is_idempotent_and_keeps_one_row_per_id(spark, base):
    once = series.run_usage_deduplicate(spark, base)
    twice = series.usage_deduplicate(once)
    usage = read_source(spark, base, "nwk_usage")
    ids = usage.select("usage_id").distinct().count()
    assert once.count() == ids
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("grain", ["day", "week", "month", "quarter", "year"])
def test_period_revenue_adds_up_at_every_grain(spark, sf_dir, grain):
    inv = read_source(spark, sf_dir, "bil_invoices")
    total = (measures.measure_invoices(inv).filter(F.col("invoice_date").isNotNull())
             .agg(F.sum("total_amount")).first()[0])
    by_period = measures.revenue_measures_by_period(inv, grain).agg(F.sum("total_revenue")).first()[0]
    assert by_period == total
