"""Tables that grow by loads: only touched months are written, the high-water
mark holds in any time zone, and a rerun adds no reject twice."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from subscriber_analytics.plans.quarantine import quarantine
from subscriber_analytics.sources.schemas import bronze_schema
from subscriber_analytics.streaming import jobs
from subscriber_analytics.streaming.tables import VersionedTable


@pytest.fixture
def new_york_process():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


def reads(spark, *rows):
    """Rows of (usage id, usage date, volume, created at)."""
    schema = bronze_schema("nwk_usage")
    full = [{"usage_id": i, "usage_date": d, "data_consumed": None, "usage_type": v, "created_at": c, "updated_at": c}
            for i, d, v, c in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in full], schema)


def test_merge_writes_touched_months_only(spark, tmp_path, new_york_process):
    target = str(tmp_path / "usage")
    noon, later = dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 3, 1, 14)
    january, february, march = dt.date(2024, 1, 5), dt.date(2024, 2, 5), dt.date(2024, 3, 5)
    first = [(1, january, "a", noon), (2, february, "a", noon), (3, None, "a", noon)]
    earlier = jobs.incremental_usage_merge(spark, reads(spark, *first), target)
    # The second read moves from February to March, which empties February.
    jobs.incremental_usage_merge(spark, reads(spark, *first, (2, march, "b", later)), target)
    now = {r.usage_id: (r.usage_date, r.usage_type) for r in jobs.usage_merge_result(spark, target).collect()}
    assert now == {1: (january, "a"), 2: (march, "b"), 3: (None, "a")}
    assert {r.usage_id: r.usage_type for r in earlier.collect()} == {1: "a", 2: "a", 3: "a"}
    written = {p.name for p in (tmp_path / "usage/table/version=000002").iterdir() if p.is_dir()}
    assert written == {"usage_month=2024-03"}
    # A load without new rows changes nothing.
    jobs.incremental_usage_merge(spark, reads(spark, *first), target)
    assert jobs.usage_merge_result(spark, target).count() == 3


def test_quarantine_adds_each_reject_once(spark, tmp_path):
    path = str(tmp_path / "rejects")
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y")], "id int, broken_columns string")
    more = rows.unionByName(spark.createDataFrame([(2, "x")], rows.schema))
    for batch, expected in ((rows, 3), (rows, 3), (more, 4), (rows, 4)):
        quarantine(spark, batch, path)
        assert VersionedTable(spark, path).latest().count() == expected
