"""Expectations on hand-built rows, one that passes and one that fails each,
and exact percentiles per group against numpy."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from subscriber_analytics.operators.ordered import grouped_quantiles
from subscriber_analytics.plans.expectation_reports import (count_failures, matches_any, statistic_bounds_report,
                                                            sums_agree, values_increasing)


def failures(df):
    return {r.expectation: r.failures for r in df.collect()}


def test_order_of_values(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 10), ("a", 3, 12), ("b", 1, 5), ("b", 2, 4), (None, 1, 1)],
                               "g string, at int, v int")
    for strictly, expected in ((True, 2), (False, 1)):
        frame, ok = values_increasing(df, "g", ["at"], "v", F.col("at"), strictly)
        assert failures(count_failures(frame, rising=ok)) == {"rising": expected}


def test_pattern_lists_let_null_pass(spark):
    df = spark.createDataFrame([("ab",), ("cd",), ("xx",), (None,)], "t string")
    found = count_failures(df, any_of=matches_any("t", ["^a", "^c"]), none_of=~matches_any("t", ["z", "q"]),
                           like=matches_any("t", ["a_"], like=True))
    assert failures(found) == {"any_of": 1, "none_of": 0, "like": 2}


def test_sums_across_tables(spark):
    a = spark.createDataFrame([("EUR", 100), ("USD", 100), ("GBP", 100), ("CHF", 0), (None, 5)], "k string, v int")
    b = spark.createDataFrame([("EUR", 80), ("USD", 79), ("CHF", 9)], "k string, w int")
    got = {r.k: r.agree for r in sums_agree(a, b, "k", "v", "w", 0.2).collect()}
    assert got == {"EUR": True, "USD": False, "GBP": False, "CHF": True}


def test_statistics_against_bounds(spark):
    df = spark.createDataFrame([("Paid", 10, 1), ("Paid", 30, 1), (None, None, None)],
                               "status string, total_amount int, tax_amount int")
    bounds = {"min": (10, None), "max": (None, 29), "median": (20, 20), "stdev": (None, None)}
    got = {(r.status, r.statistic): (r.observed, r.passed) for r in statistic_bounds_report(df, bounds).collect()}
    assert got["Paid", "min"] == (10.0, True) and got["Paid", "max"] == (30.0, False)
    assert got["Paid", "median"] == (20.0, True)
    assert all(got[None, s] == (None, True) for s in bounds)


def test_grouped_quantiles_match_numpy(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, -3.5, 0.0, rnd.uniform(-50, 500)])) for _ in range(900)]
    rows.append(("alone", 7.0))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in grouped_quantiles(df, ["g"], "v", {"low": 0.0, "mid": 0.5, "p95": 0.95}, 10).collect()}
    for g in {r[0] for r in rows}:
        values = [v for k, v in rows if k == g and v is not None]
        for name, q in (("low", 0), ("mid", 50), ("p95", 95)):
            assert abs(got[g][name] - np.percentile(values, q)) < 1e-9
