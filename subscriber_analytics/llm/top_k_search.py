"""Exact nearest vectors by inner product, for many queries at once.

Vectors become sparse rows of whole-number weights.  A block of queries goes to
every task; there each dimension's postings (the vectors with a weight in it)
are multiplied by the queries' weights and added to dense score arrays, one
dimension after the other.  A partial selection keeps the best few per query
and task, and those are merged.  Nothing is pruned, so the result is exact.

Queries go out in blocks of fixed size, each of which scans all vectors once;
no pairs of rows are ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import nsmallest
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
K = 5
# Queries sent to the tasks together (64 dimensions: 8 MB), and those scored
# together against one chunk of vectors (1 MB of scores, which stays in cache).
QUERY_BLOCK = 16_384
SCORED_QUERIES = 64
CHUNK = 4096
# Vectors with a weight of this size or more are scored in whole numbers of any
# length, which is slower: below it, scores of up to 32,768 dimensions fit in 64 bits.
WIDE_WEIGHT = 1 << 24
MOST = (1 << 63) - 1
FOUND = "query_id long, id long, score long, beyond binary"


def weights(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows that take part and their whole-number weights (absent dimensions zero), then the same for wide rows."""
    size = np.nan_to_num(vectors.value_lengths().to_numpy(zero_copy_only=False), nan=0).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    finite = np.isfinite(flat)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(SCALE * flat)
        large = finite & (np.abs(scaled) >= WIDE_WEIGHT)
    row = np.repeat(np.arange(len(size)), size)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False).copy()
    usable[row[~finite]] = False
    wide = np.zeros(len(size), dtype=bool)
    wide[row[large]] = True
    out = np.zeros((len(size), max(1, int(size.max(initial=0)))), dtype=np.int64)
    out[row, column] = np.where(finite & ~large, scaled, 0)
    rows, wide_rows = np.flatnonzero(usable & ~wide), np.flatnonzero(usable & wide)
    exact = out[wide_rows].astype(object)
    for i in np.flatnonzero(large & usable[row]).tolist():
        weight = int(scaled[i]) if np.isfinite(scaled[i]) else SCALE * int(flat[i])
        exact[np.searchsorted(wide_rows, row[i]), column[i]] = weight
    return rows, out[rows], wide_rows, exact


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, accumulated one dimension at a time."""
    terms = min(queries.shape[1], vectors.shape[1])
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * terms
    kind = np.int32 if most < 1 << 31 else np.int64
    queries, vectors = queries.astype(kind), np.asfortranarray(vectors, dtype=kind)
    total = np.zeros((len(queries), len(vectors)), dtype=kind)
    product = np.empty_like(total)
    for term in range(terms):
        asked, posted = np.flatnonzero(queries[:, term]), np.flatnonzero(vectors[:, term])
        if len(asked) == len(queries) and len(posted) == len(vectors):
            total += np.multiply(queries[:, term, None], vectors[None, :, term], out=product)
        elif len(asked) and len(posted):
            total[np.ix_(asked, posted)] += queries[asked, term, None] * vectors[None, posted, term]
    return total.astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best columns of each row, ties to the smaller id; ``ids`` ascend."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
    above, equal = scores > least, scores == least
    room = k - above.sum(axis=1, keepdims=True)
    tied = equal.sum(axis=1) > room[:, 0]
    equal[tied] &= np.cumsum(equal[tied], axis=1) <= room[tied]
    at = np.nonzero(above | equal)[1].reshape(len(scores), k)
    return np.take_along_axis(scores, at, axis=1), ids[at]


class _WideBest:
    """The ``k`` best vectors of each query by scores of any length."""

    def __init__(self, k: int):
        self.k, self.held = k, {}

    def add(self, query_ids: np.ndarray, wanted: np.ndarray, ids: np.ndarray, posted: np.ndarray) -> None:
        terms = min(wanted.shape[1], posted.shape[1])
        if not len(ids):
            return
        turned = posted[:, :terms].astype(object).T
        for q in range(0, len(query_ids), SCORED_QUERIES):
            scores = wanted[q:q + SCORED_QUERIES, :terms].astype(object) @ turned
            for query, own in zip(query_ids[q:q + SCORED_QUERIES].tolist(), scores.tolist()):
                new = ((-score, i) for score, i in zip(own, ids.tolist()) if i != query)
                self.held[query] = nsmallest(self.k, chain(self.held.get(query, ()), new))

    def rows(self) -> pa.RecordBatch:
        found = [(query, i, -score) for query, own in self.held.items() for score, i in own]
        return pa.RecordBatch.from_arrays(
            [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
             pa.array([max(-MOST, min(MOST, f[2])) for f in found], pa.int64()),
             pa.array([_order(f[2]) for f in found], pa.binary())], names=["query_id", "id", "score", "beyond"])


def _order(score: int) -> bytes | None:
    """Bytes that sort like scores of one sign that don't fit in 64 bits; none for others."""
    if abs(score) < MOST:
        return None
    size = (score.bit_length() + 7) // 8
    raw = size.to_bytes(2) + abs(score).to_bytes(size)
    return raw if score > 0 else bytes(255 - b for b in raw)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K, id_col: str = "vec_id",
          vector_col: str = "embedding", query_block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, <id>, score)``: the ``k`` best vectors for every query.

    Both tables hold ids and float arrays.  Components are scaled by 256 and
    rounded down; the score is their whole-number inner product, and ties go to
    the smaller id.  A query never finds vectors with its own id.  Fewer rows
    come back where fewer vectors exist.  Rows without an id, null vectors and
    vectors with a null or non-finite component take no part; missing dimensions
    count as zero.  Repeated ids are separate vectors.  A score beyond 64 bits is
    ranked by its true value and shown as the largest or smallest number.
    """
    spark = vectors.sparkSession
    asked = queries.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).filter("id is not null")
    asked = asked.filter("v is not null")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).filter("id is not null")

    def search(block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, wanted, wide_query_ids, wide_wanted = block.value
            wide = _WideBest(k)
            lowest = np.iinfo(np.int64).min
            held_scores = np.full((len(query_ids), k), lowest)
            held_ids = np.zeros((len(query_ids), k), dtype=np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, CHUNK):
                    part = batch.slice(at, CHUNK)
                    usable, posted, wide_usable, wide_posted = weights(part.column(1))
                    ids = part.column(0).to_numpy()
                    wide_ids, ids = ids[wide_usable], ids[usable]
                    wide.add(query_ids, wanted, wide_ids, wide_posted)
                    wide.add(wide_query_ids, wide_wanted, wide_ids, wide_posted)
                    wide.add(wide_query_ids, wide_wanted, ids, posted)
                    order = np.argsort(ids, kind="stable")
                    ids, posted = ids[order], posted[order]
                    if not len(ids):
                        continue
                    for q in range(0, len(query_ids), SCORED_QUERIES):
                        span = slice(q, q + SCORED_QUERIES)
                        scores = _scores(wanted[span], posted)
                        scores[query_ids[span, None] == ids[None, :]] = lowest
                        score, found = _best(scores, ids, k)
                        score = np.concatenate((held_scores[span], score), axis=1)
                        found = np.concatenate((held_ids[span], found), axis=1)
                        order = np.lexsort((found, -1 - score), axis=1)[:, :k]
                        held_scores[span] = np.take_along_axis(score, order, axis=1)
                        held_ids[span] = np.take_along_axis(found, order, axis=1)
            full = held_scores != lowest
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, k)[full.ravel()]), pa.array(held_ids[full]), pa.array(held_scores[full]),
                 pa.nulls(int(full.sum()), pa.binary())], names=["query_id", "id", "score", "beyond"])
            yield wide.rows()
        return rows.mapInArrow(run, FOUND)

    def blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held: list = []
        for row in asked.toLocalIterator(prefetchPartitions=True):
            held.append(row)
            if len(held) == query_block:
                yield held
                held = []
        if held:
            yield held

    found = []
    for held in blocks():
        usable, wanted, wide, wide_wanted = weights(pa.array([r.v for r in held], pa.list_(pa.float64())))
        ids = np.array([r.id for r in held], dtype=np.int64)
        found.append(search(spark.sparkContext.broadcast((ids[usable], wanted, ids[wide], wide_wanted))))
    if not found:
        found = [spark.createDataFrame([], FOUND)]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.desc("beyond"), "id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def run_top_k_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors for every fiftieth embedding."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"))
