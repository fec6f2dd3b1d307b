"""Staging and sinks: publish views, write dimensions and facts.

Writes always fully replace their target, so a job that is rerun after a
lost executor or a failed attempt leaves the same table behind.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions.keys import id_key
from subscriber_analytics.sources.bronze import read_source
from subscriber_analytics.sources.schemas import CORE_SOURCES, bronze_schema


def stage(df: DataFrame, name: str) -> DataFrame:
    """Fixed projection of a source's declared columns, without a filter."""
    return df.select(*[f.name for f in bronze_schema(name).fields])


def stage_contacts(contacts: DataFrame) -> DataFrame:
    """Staged contacts plus ``contact_pk``, the key of contact and customer id."""
    from subscriber_analytics.functions.keys import surrogate_key
    return stage(contacts, "crm_contacts").withColumn(
        "contact_pk", surrogate_key("contact_id", "customer_id"))


def stage_ticket_notes(notes: DataFrame) -> DataFrame:
    """Staged ticket notes with the author replaced by its MD5 digest."""
    return stage(notes, "sup_ticket_notes").withColumn("note_author", F.md5("note_author"))


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish ``df`` as a temporary view, or fully replace a parquet table."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        if not path:
            raise ValueError("a table needs a path")
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)
    raise ValueError(f"unknown materialisation {kind!r}")


def write_dimension(df: DataFrame, path: str, unique_key: str,
                    sort_keys=None, dist_key: str | None = None) -> DataFrame:
    """Write a dimension hash-distributed by ``dist_key`` (else the key),
    sorted within each file so readers can skip by key ranges."""
    key = dist_key or unique_key
    sort_keys = list(sort_keys or [unique_key])
    (df.repartition(key).sortWithinPartitions(*sort_keys)
       .write.mode("overwrite").parquet(path))
    return df.sparkSession.read.parquet(path)


def write_fact(df: DataFrame, path: str, partition_by=None, cluster_by=None,
               dist_key: str | None = None) -> DataFrame:
    """Write a fact partitioned by ``partition_by`` and clustered within files.

    Rows are gathered by their partition columns, and adaptive execution splits
    large partitions over several tasks and joins small ones, by the sizes it
    measures: a month holding a third of the data is written by many tasks, and
    the input is read once.  Without ``partition_by``, rows are spread by
    ``dist_key``.
    """
    partition_by = list(partition_by or [])
    cluster_by = list(cluster_by or [])
    out = df
    if partition_by:
        out = out.hint("rebalance", *[F.col(c) for c in partition_by])
    elif dist_key:
        out = out.repartition(dist_key)
    if cluster_by:
        out = out.sortWithinPartitions(*partition_by, *cluster_by)
    # Static overwrite: the whole table is replaced, never merged with the
    # partitions of an earlier run.
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # An empty partitioned table has no file to take the schema from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bucket_table(path: str) -> str:
    return f"buckets_{hashlib.md5(path.encode('utf-8')).hexdigest()}"


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write a new table in hash buckets of ``key``, sorted within each.

    Spark joins and groups tables with the same number of buckets by their key
    without a shuffle.  All rows of a key share one file, so this layout suits
    tables with few rows a key.
    """
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
       .option("path", path).saveAsTable(_bucket_table(path)))
    return read_bucketed(df.sparkSession, path, key, buckets)


def read_bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """Read a bucketed table, also one that another session wrote."""
    name = _bucket_table(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def complete_copies(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the tables right under ``folder`` that were written to their end."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def stage_sources(spark: SparkSession, base_dir: str, names=CORE_SOURCES) -> DataFrame:
    """Read each raw source with its schema and publish it as ``stg_<name>``.

    Returns one row per source with its row and column counts; the counts
    run as one job over a union of per-table aggregates.
    """
    summaries = []
    for name in names:
        staged = stage(read_source(spark, base_dir, name), name)
        materialize(staged, f"stg_{name}")
        summaries.append(staged.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(f"stg_{name}").alias("table_name"),
                                 F.lit(name).alias("source_table"),
                                 F.col("row_count"),
                                 F.lit(len(staged.columns)).alias("column_count")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


__all__ = ["stage", "stage_contacts", "stage_ticket_notes", "materialize",
           "write_dimension", "write_fact", "write_bucketed", "read_bucketed", "complete_copies",
           "stage_sources", "id_key"]
