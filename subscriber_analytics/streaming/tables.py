"""Versioned result tables for streaming and incremental jobs.

A table is a folder of numbered snapshots (``version=000042``), each a full
parquet table marked complete by Spark's ``_SUCCESS`` file.  A micro-batch
writes the snapshot numbered by its batch id from the latest complete
snapshot below that id.  If the query stops and the checkpoint replays the
batch, the complete snapshot is found and the batch is skipped; an
incomplete one is simply overwritten.  Readers always see the latest
complete snapshot, so results are updated in place without partial states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class VersionedTable:
    """Folder of complete, numbered snapshots of one table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version:06d}"

    def versions(self) -> list[int]:
        fs, p, jvm = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def has(self, version: int) -> bool:
        return version in self.versions()

    def latest(self, below: int | None = None) -> DataFrame | None:
        vs = [v for v in self.versions() if below is None or v < below]
        if not vs:
            return None
        return self.spark.read.parquet(self.folder(vs[-1]))

    def write(self, df: DataFrame, version: int, partition_by=None) -> DataFrame:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.folder(version))
        return self.spark.read.parquet(self.folder(version))


def stream_into(df: DataFrame, state: VersionedTable, step, checkpoint: str,
                result: VersionedTable | None = None, derive=None, trigger_once: bool = True):
    """Process every micro-batch of ``df`` into versioned tables.

    ``step(batch, previous_state) -> new_state`` folds the batch into the
    state; the new state is written as the snapshot numbered by the batch.
    ``derive(batch, new_state, previous_result) -> new_result`` then updates
    the published result from the written state (for example only the
    groups the batch touched) and writes it under the same number.  The
    last snapshot written marks the batch done, so a batch replayed after a
    stop is skipped.  With ``trigger_once`` the query processes what is
    available and stops (a scheduled run); otherwise it keeps running.
    Returns the started query.
    """
    marker = result if result is not None else state

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if marker.has(version):
            return
        batch = batch.persist()
        try:
            new_state = state.write(step(batch, state.latest(below=version)), version)
            if result is not None:
                result.write(derive(batch, new_state, result.latest(below=version)), version)
        finally:
            batch.unpersist()

    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
