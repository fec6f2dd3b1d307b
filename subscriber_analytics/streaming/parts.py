"""Tables of which single parts can be replaced.

A table is split by a hash of its key.  Each run writes only the parts it
changes, as a new version; an index names the version that holds each part's
current files.  The index is written last, so a stopped run leaves the table
as it was, and readers of an earlier index keep their files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.streaming.tables import VersionedTable

PARTS = 64


class PartTable:
    """Folder of versions, each holding the parts that one run replaced."""

    def __init__(self, spark: SparkSession, path: str, key: str, parts: int = PARTS):
        self.spark, self.key, self.parts = spark, key, parts
        self.data = VersionedTable(spark, f"{path.rstrip('/')}/data")
        self.index = VersionedTable(spark, f"{path.rstrip('/')}/index")

    def part(self) -> Column:
        """Number of the part that a row belongs to."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def current(self) -> dict[int, int]:
        """Version that holds the current files of each part that has rows."""
        index = self.index.latest()
        return {} if index is None else {row.part: row.version for row in index.collect()}

    def read(self, parts: Iterable[int] | None = None) -> DataFrame | None:
        """Current rows of all or some parts; none where these are empty."""
        current = self.current()
        wanted = current if parts is None else current.keys() & set(parts)
        if not wanted:
            return None
        return self.spark.read.parquet(*[f"{self.data.folder(current[part])}/part={part}" for part in sorted(wanted)])

    def replace(self, rows: DataFrame, parts: Iterable[int] | None = None) -> None:
        """Let ``rows`` take the place of all rows in the given parts (by default all)."""
        version = max([0, *self.data.versions(), *self.index.versions()]) + 1
        self.data.write(rows.withColumn("part", self.part()).repartition("part"), version, partition_by=["part"])
        written = self.spark.read.parquet(self.data.folder(version)).select("part").distinct().collect()
        replaced = set(range(self.parts)) if parts is None else set(parts)
        current = {part: held for part, held in self.current().items() if part not in replaced}
        current |= {row.part: version for row in written}
        self.index.write(self.spark.createDataFrame(list(current.items()), "part int, version int"), version)
