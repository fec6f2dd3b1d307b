"""The distributed ordered operators against brute force on small rows the
test builds, odd ones included: ties, NULL keys and sort values, groups
spanning many buckets, zero-length and inverted outages, repeated ids."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from subscriber_analytics.operators.ordered import exact_quantiles, previous_in_group
from subscriber_analytics.plans.network_marts import recurrence_flags


def test_previous_in_group_matches_plain_lag(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        g = rnd.choice([1, 2, None])
        d = None if rnd.random() < 0.05 else dt.date(2022, 1, 1) + dt.timedelta(days=rnd.randint(0, 700))
        rows.append((i, g, d, rnd.randint(0, 5)))
    df = spark.createDataFrame(rows, "id long, g long, d date, v long")
    bucket = F.coalesce(F.year("d") * 12 + F.month("d"), F.lit(10**7))
    got = {r.id: r.prev_v for r in previous_in_group(df, ["g"], ["d", "id"], ["v"], bucket).collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g),
                         key=lambda r: (r[2] is None, r[2] or dt.date.min, r[0]))
        prev = None
        for r in members:
            expected[r[0]] = prev
            prev = r[3]
    assert got == expected


def test_exact_quantiles_match_numpy_with_ties_and_nulls(spark):
    rnd = random.Random(3)
    vals = [float(rnd.randint(0, 50)) for _ in range(3000)] + [None] * 40
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = {r.q: r.value for r in exact_quantiles(df, "x", (0.0, 0.25, 0.5, 0.95, 1.0), accuracy=100).collect()}
    arr = np.array([v for v in vals if v is not None])
    for q, v in got.items():
        assert abs(v - float(np.percentile(arr, q * 100))) < 1e-9, q


def test_recurrence_matches_pairwise_check(spark):
    rnd = random.Random(11)
    base = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(300):
        start = base + dt.timedelta(hours=rnd.randint(0, 24 * 500))
        # Made-up outages: some end before they start, some last no time at all.
        end = start + dt.timedelta(hours=rnd.choice([-3, 0, 1, 5, 48, 24 * 29, 24 * 31]))
        oid = rnd.randint(0, 250)  # repeated ids on purpose
        rows.append((oid, rnd.choice(["Weather", "Fiber Cut", None]), rnd.choice(["North", "East", None]),
                     start, end))
    df = spark.createDataFrame(rows, "outage_id long, cause string, region string, "
                                     "start_time timestamp_ntz, end_time timestamp_ntz")
    got = sorted((r.outage_id, r.start_time, r.end_time, r.cause, r.region, r.recurs)
                 for r in recurrence_flags(df).collect())
    expected = []
    for oid, cause, region, s, e in rows:
        hit = any(o2 != oid and c2 == cause and r2 == region and cause is not None and region is not None
                  and e <= s2 <= e + dt.timedelta(days=30) for o2, c2, r2, s2, _ in rows)
        expected.append((oid, s, e, cause, region, hit))
    assert got == sorted(expected)
