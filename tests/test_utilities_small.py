"""Small table utilities on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from subscriber_analytics.functions.dates import date_spine, round_timestamp
from subscriber_analytics.operators.reshape import (generate_series, haversine_distance, select_except,
                                                    union_by_pattern)


def test_date_spines(spark):
    days = [r[0] for r in date_spine(spark, "day", "2024-02-27", "2024-03-02").collect()]
    assert days == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    months = [r[0] for r in date_spine(spark, "month", "2024-01-01", "2024-04-01", inclusive=True).collect()]
    assert months == [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
    assert date_spine(spark, "day", "2024-03-02", "2024-02-27").count() == 0
    hours = date_spine(spark, "hour", "2024-01-01 00:00:00", "2024-01-01 05:00:00")
    assert hours.count() == 5


def test_round_timestamp_and_series(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 11, 59),), (dt.datetime(2024, 1, 1, 12, 0),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(round_timestamp("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)]
    assert [r[0] for r in generate_series(spark, 3).collect()] == [1, 2, 3]


def test_haversine_and_select_except(spark):
    df = spark.createDataFrame([(40.7128, -74.0060, 51.5074, -0.1278)], "a double, b double, c double, d double")
    miles = df.select(haversine_distance("a", "b", "c", "d")).first()[0]
    assert abs(miles - 3461) < 10
    assert select_except(df, ["A", "c"], prefix="x_").columns == ["x_b", "x_d"]


def test_union_by_pattern(spark):
    spark.createDataFrame([(1,)], "a long").createOrReplaceTempView("shard_one")
    spark.createDataFrame([(2, "z")], "a long, b string").createOrReplaceTempView("shard_two")
    spark.createDataFrame([(3,)], "a long").createOrReplaceTempView("shard_skip")
    out = union_by_pattern(spark, "shard_%", exclude="%skip")
    assert sorted((r.a, r._source_relation) for r in out.collect()) == [(1, "shard_one"), (2, "shard_two")]
    assert out.filter(F.col("b").isNull()).count() == 1
