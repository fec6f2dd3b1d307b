"""The refreshed customer-360 table equals a full rebuild and leaves other
files alone; the table comparison finds every difference."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.operators.comparison import differing_rows
from subscriber_analytics.operators.ordered import number_rows
from subscriber_analytics.plans import refresh
from subscriber_analytics.plans.customer_marts import customer_360
from subscriber_analytics.plans.star import build_star, read_bronze
from subscriber_analytics.streaming.parts import PartTable


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_refresh_equals_a_full_rebuild(spark, request, tmp_path, tables):
    sources = read_bronze(spark, request.getfixturevalue(tables))
    earlier = {name: source.filter(~refresh._is_new(refresh.SINCE)) for name, source in sources.items()}
    table = PartTable(spark, str(tmp_path / "c360"), "customer_id", parts=16)
    table.replace(customer_360(build_star(spark, earlier)))
    before = table.current()
    changed = refresh.refresh_customer_360(sources, table)
    full = customer_360(build_star(spark, sources))
    stored = table.read()
    assert stored.columns == full.columns
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, full.collect()))
    after = table.current()
    returned = {row.part for row in changed.select(table.part().alias("part")).distinct().collect()}
    assert {part for part in after if after[part] != before.get(part)} <= returned
    # Nothing has changed since, so a second run writes nothing.
    refresh.refresh_customer_360(sources, table)
    assert table.current() == after


def test_all_customers_change_since_the_beginning(spark, small_dir):
    import datetime as dt
    sources = read_bronze(spark, small_dir)
    everyone = sources["crm_customers"].filter("customer_id is not null").select("customer_id").distinct().count()
    assert refresh.changed_customers(sources, dt.datetime(1990, 1, 1)).count() == everyone


@pytest.mark.parametrize("ranges, direct_rows", [(4096, 1_000_000), (8, 10), (4, 0)])
def test_comparison_finds_every_difference(spark, ranges, direct_rows):
    schema = "id long, name string, amount double"
    rows = [(i, f"n{i}", i / 2 if i % 5 else None) for i in range(500)] + [(None, None, None), (None, "x", 1.0), (7, "n7", 3.5)]
    other = [r for r in rows if r[0] is None or not 100 <= r[0] < 108]
    other = [(i, name, None if i == 321 else amount) for i, name, amount in other if name != "x"]
    other += [(900, "new", 1.0), (900, "new", 1.0), rows[3]]
    a, b = (spark.createDataFrame(r, schema).repartition(3) for r in (rows, other))
    expected = {("a_minus_b", *r) for r in set(rows) - set(other)} | {("b_minus_a", *r) for r in set(other) - set(rows)}
    found = differing_rows(a, b, "id", ranges, direct_rows).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert differing_rows(a, a.union(a), "id", ranges, direct_rows).count() == 0
    assert differing_rows(a, a.limit(0), "id", ranges, direct_rows).count() == len(set(rows))
    assert differing_rows(a.limit(0), a.limit(0), "id", ranges, direct_rows).count() == 0


def test_rows_are_numbered_without_gaps(spark):
    rows = [("hot" if i % 3 else None, i * 7 % 100) for i in range(300)] + [("one", None)]
    numbered = number_rows(spark.createDataFrame(rows, "g string, v int").repartition(7), ["g"], ["v"], "nth", "size")
    found = numbered.collect()
    for group in ("hot", None, "one"):
        own = sorted((r.nth, r.v) for r in found if r.g == group)
        assert [nth for nth, _ in own] == list(range(len(own)))
        assert [v for _, v in own] == sorted((v for g, v in rows if g == group), key=lambda v: -1 if v is None else v)
    assert all(r.size == sum(g == r.g for g, _ in rows) for r in found)
    assert number_rows(numbered.select("g", "v"), [], ["g", "v"], "nth").agg(F.max("nth")).first()[0] == len(rows) - 1
