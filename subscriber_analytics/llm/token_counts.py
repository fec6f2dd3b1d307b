"""Token totals by source, language and tokenizer, kept up to date by changes.

A batch of changes holds signed rows: +1 for a document that came, -1 for one
that went, and both for one that was revised.  The rows are counted and added
to the stored totals; documents that did not change are never read again.

Each batch has a number.  Its new totals are written as the table version of
that number, which counts only once it is complete, so a batch that is sent
again, or restarted after a stop, changes the totals once.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm.tokenizing import BlockTokenizer, read_tokenizer, token_blocks, tokenizer_version
from subscriber_analytics.session import work_dir
from subscriber_analytics.streaming.tables import VersionedTable

KEYS = ["source", "lang", "tokenizer_version"]
TOTALS = ["n_documents", "n_tokens"]


def signed_counts(changes: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Sum of a batch's changes by source, language and tokenizer version.

    ``changes`` has ``source``, ``lang``, ``text`` and ``sign`` (+1 or -1; null
    counts as +1).  Null sources and languages form groups of their own, a null
    text has no tokens.
    """
    content = read_tokenizer(tokenizer_file)
    shared = changes.sparkSession.sparkContext.broadcast(content)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BlockTokenizer(shared.value)
        for batch in batches:
            tokens = [np.zeros(0, dtype=np.int64),
                      *(np.diff(at) for _, at, _ in token_blocks(batch.column(3), tokenizer))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.concatenate(tokens))],
                                             names=["source", "lang", "sign", "tokens"])

    rows = changes.select(F.col("source").cast("string"), F.col("lang").cast("string"),
                          F.coalesce(F.col("sign").cast("long"), F.lit(1)).alias("sign"), "text")
    return (rows.mapInArrow(count, "source string, lang string, sign long, tokens long")
            .groupBy("source", "lang", F.lit(tokenizer_version(content)).alias("tokenizer_version"))
            .agg(F.sum("sign").alias("n_documents"), F.sum(F.col("sign") * F.col("tokens")).alias("n_tokens")))


def commit_batch(table: VersionedTable, batch: int, changes: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add a batch's changes to the stored totals and return the latest totals.

    Batches are numbered upwards from 0.  A number that is not above the last
    one committed has been counted already and changes nothing.  Groups whose
    documents have all gone leave the table.
    """
    version = batch + 1
    done = table.versions()
    if not done or version > done[-1]:
        totals = signed_counts(changes, tokenizer_file)
        if done:
            totals = totals.union(table.latest()).groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in TOTALS])
        table.write(totals.filter("n_documents <> 0 or n_tokens <> 0"), version)
    return table.latest()


def run_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Totals after all documents arrived as one batch of a new table."""
    table = VersionedTable(spark, work_dir(spark, "token_totals", uuid4().hex))
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return commit_batch(table, 0, documents.withColumn("sign", F.lit(1)))
