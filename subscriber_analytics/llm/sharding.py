"""Spread documents over shards of nearly equal size through fixed slots.

Records are hashed into thousands of slots, and a small table maps each slot to
a shard.  The map is chosen by the bytes in each slot and stored with a version
number.  To rebalance, or to add shards, only the map is edited: slots stay
where they are as long as their shard is not overfull, and the rest move to the
lightest shards.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.session import work_dir
from subscriber_analytics.streaming.tables import VersionedTable

SHARDS = 16
SLOTS = 4096


def sized_rows(docs: DataFrame, id_col: str, text_col: str, slots: int) -> DataFrame:
    """Id, size, checksum and slot of every row, without the text."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32")).withColumn(
        "virtual_slot", F.pmod(F.xxhash64(F.coalesce(F.col("id").cast("string"), F.col("text_crc32").cast("string"))),
                               F.lit(slots)).cast("int"))


def assign_slots(slot_bytes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """``(virtual_slot, shard)`` for every slot of ``slot_bytes``.

    A slot of the ``previous`` map keeps its shard while the slots ahead of it
    there, largest first, leave room for it.  The others go, largest first, to
    the shard that is lightest at that point.
    """
    sizes = slot_bytes.select("virtual_slot", "bytes")
    sizes = (sizes.join(previous.select("virtual_slot", "shard"), "virtual_slot", "left") if previous is not None
             else sizes.withColumn("shard", F.lit(None).cast("int")))
    ahead = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    total = sizes.agg(F.sum("bytes").alias("total"))
    stays = (F.col("shard") < shards) & (F.sum("bytes").over(ahead) * shards <= F.col("total"))
    sizes = sizes.join(F.broadcast(total)).withColumn("kept", F.when(stays, F.col("shard")))

    # The whole map is one small row from here on: its size is the number of slots.
    entry = F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "bytes", "kept")
    slots = F.array_sort(F.collect_list(entry))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.aggregate(
        F.filter("slots", lambda s: s.kept == shard), F.lit(0).cast("long"), lambda total, s: total + s.bytes))

    def place(state, slot):
        lightest = F.array_position(state.loads, F.array_min(state.loads)).cast("int") - 1
        return F.struct(
            F.transform(state.loads, lambda load, i: F.when(i == lightest, load + slot.bytes).otherwise(load))
            .alias("loads"),
            F.concat(state.placed, F.array(F.struct(slot.virtual_slot.alias("virtual_slot"), lightest.alias("shard"))))
            .alias("placed"))

    start = F.struct(F.col("loads"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))
    moved = F.aggregate(F.filter("slots", lambda s: s.kept.isNull()), start, place)
    kept = F.transform(F.filter("slots", lambda s: s.kept.isNotNull()),
                       lambda s: F.struct(s.virtual_slot.alias("virtual_slot"), s.kept.alias("shard")))
    return (sizes.agg(slots.alias("slots")).withColumn("loads", loads)
            .select(F.explode(F.concat(kept, moved.placed)).alias("slot")).select("slot.virtual_slot", "slot.shard"))


def shard_documents(docs: DataFrame, slot_map: VersionedTable, shards: int = SHARDS, slots: int = SLOTS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row, and store the next version of ``slot_map``.

    Returns ``(<id>, size, text_crc32, virtual_slot, shard, slot)``; ``slot``
    numbers the rows of a shard from 0.  The size of a row is its text's UTF-8
    bytes plus one; a null text has none.  The slot follows from the id, or
    from the text where the id is null.  An empty table gives an empty map.
    """
    work_dir(docs.sparkSession)
    rows = sized_rows(docs, id_col, text_col, slots).checkpoint()
    filled = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows")).checkpoint()
    versions = slot_map.versions()
    placed = slot_map.write(assign_slots(filled, shards, slot_map.latest()), versions[-1] + 1 if versions else 1)

    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    bases = (placed.join(filled, "virtual_slot")
             .select("virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("base")))
    within = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32")
    return (rows.withColumn("nth", F.row_number().over(within) - 1).join(F.broadcast(bases), "virtual_slot")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("base") + F.col("nth")).alias("slot")))


def run_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard of every document under a new slot map; shards are nearly equal in bytes."""
    slot_map = VersionedTable(spark, work_dir(spark, "slot_map", uuid4().hex))
    placed = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), slot_map)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
