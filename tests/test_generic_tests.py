"""Generic column and table tests on small rows built here, odd ones
included: NULLs, repeats, inverted and touching ranges, gaps."""

from __future__ import annotations

import datetime as dt

from subscriber_analytics.operators import generic_tests as G


def _ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_column_tests(spark):
    df = spark.createDataFrame(
        [(1, "a", 5, " "), (2, "b", -1, "x"), (3, None, 0, ""), (3, "zz", None, None)],
        "id long, code string, amount long, note string")
    assert _ids(G.not_null(df, "code")) == [3]
    assert [(r.id, r.n_records) for r in G.unique(df, "id").collect()] == [(3, 2)]
    assert _ids(G.accepted_values(df, "code", ["a", "b"])) == [3]
    assert [r.code for r in G.not_accepted_values(df, "code", ["zz"]).collect()] == ["zz"]
    assert _ids(G.positive_values(df, "amount")) == [2]
    assert _ids(G.accepted_range(df, "amount", 0, 4)) == [1, 2]
    assert _ids(G.accepted_range(df, "amount", 0, 5, inclusive=False)) == [1, 2, 3]
    assert _ids(G.expression_is_true(df, "amount >= 0")) == [2]
    assert G.not_empty_string(df, "note").count() == 2
    assert G.not_empty_string(df, "note", trim_whitespace=False).count() == 1
    assert G.at_least_one(df, "code").count() == 0
    assert G.at_least_one(df, "code", ["id"]).count() == 0
    assert G.not_constant(df, "id").count() == 0
    assert G.not_null_proportion(df, "code", at_least=0.9).count() == 1
    rule = G.business_rule_test(df, "non_negative", "amount >= 0").first()
    assert (rule.failures, rule.status) == (1, "FAIL")


def test_table_tests(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "k long, v string")
    b = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k long, v string")
    assert _ids(G.relationships(b, "k", a, "k"), "k") == [3]
    assert _ids(G.relationships_where(b, "k", a, "k", "v != 'z'"), "k") == []
    assert G.referential_integrity_test(b, a, "k", "k").first().orphans == 1
    assert {(r.value, r.num_rows, r.side) for r in G.cardinality_equality(a, "k", b, "k").collect()} == \
        {(1, 2, "a"), (1, 1, "b"), (3, 1, "b")}
    assert G.equal_rowcount(a, b).count() == 0
    assert [r.diff_count for r in G.equal_rowcount(a, b, ["k"]).collect()] == [1]
    assert [r.row_count_delta for r in G.fewer_rows_than(a, b).collect()] == [1]
    assert {(r.k, r.which_diff) for r in G.equality(a, b).collect()} == {(3, "b_minus_a")}
    assert [r.n_records for r in G.unique_combination_of_columns(a, ["k", "v"]).collect()] == [2]


def test_ranges_and_sequences(spark):
    d = dt.date
    ranges = spark.createDataFrame([
        (1, "p", d(2024, 1, 1), d(2024, 2, 1)), (2, "p", d(2024, 2, 1), d(2024, 3, 1)),
        (3, "p", d(2024, 2, 15), d(2024, 4, 1)), (4, "p", d(2024, 5, 1), d(2024, 5, 1)),
        (5, "q", d(2024, 1, 1), None), (6, "q", d(2024, 3, 1), d(2024, 2, 1))],
        "id long, g string, lo date, hi date")
    got = {r.id: r.violation for r in G.mutually_exclusive_ranges(ranges, "lo", "hi", ["g"]).collect()}
    assert got == {3: "gaps_allowed", 4: "lower_bound_less_than_upper_bound",
                   5: "upper_bound_not_null", 6: "lower_bound_less_than_upper_bound"}
    strict = {r.id: r.violation for r in G.mutually_exclusive_ranges(ranges, "lo", "hi", ["g"], gaps="not_allowed").collect()}
    assert strict[3] == "gaps_not_allowed" and 2 not in strict
    months = spark.createDataFrame([(d(2024, 1, 31),), (d(2024, 2, 29),), (d(2024, 4, 29),)], "m date")
    assert [r.m for r in G.sequential_values(months, "m", 1, "month").collect()] == [d(2024, 4, 29)]
    nums = spark.createDataFrame([(1,), (2,), (4,), (4,)], "n long")
    assert sorted(r.n for r in G.sequential_values(nums, "n").collect()) == [4, 4]


def test_recency_and_report(spark):
    df = spark.createDataFrame([("a", dt.datetime(2024, 6, 30)), ("b", dt.datetime(2024, 5, 1))],
                               "g string, t timestamp_ntz")
    assert [r.g for r in G.recency(df, "t", "day", 7, dt.datetime(2024, 7, 1), group_by=["g"]).collect()] == ["b"]
    assert G.recency(df.limit(0), "t", "day", 7, dt.datetime(2024, 7, 1)).count() == 0
    report = {r.test_name: (r.failures, r.warn, r.error)
              for r in G.check_report({"stale": G.recency(df, "t", "day", 7, dt.datetime(2024, 7, 1), group_by=["g"]),
                                       "nulls": G.not_null(df, "g")}).collect()}
    assert report == {"stale": (1, True, True), "nulls": (0, False, False)}
