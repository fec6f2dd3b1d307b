"""Exact ranked word search: the best documents for each of many queries.

A document is a vector with one impact per term, a query the set of its terms,
and the score the sum of their impacts.  Only terms of the queries matter, so
vectors hold nothing else.

Each task takes its documents from the longest vector to the shortest, in
buckets.  By the Cauchy-Schwarz inequality no document of a bucket can score
above the root of a query's number of terms times the bucket's greatest length:
once that is less than the query's k-th best score, the query skips this bucket
and all later ones.  Inside a bucket, the largest impact of each term bounds
what a document can gain from it.  Rare terms are added first, and common ones
only if they can still lift a document into the best k.  Scores are whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.llm.text_blocks import owners, text_blocks, word_bounds
from subscriber_analytics.session import work_dir

K = 50
# Terms of queries answered together; each such block of queries scans all documents once.
BLOCK_TERMS = 500_000
BUCKET = 10_000
# A term that at least one in this many documents of a bucket holds is common there; no more than so many are.
COMMON = 16
COLUMNS = 512
NO_TERM = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Lists of ``(id, terms)``, each list with at most ``BLOCK_TERMS`` terms or a single query."""
    terms = F.explode(F.split(F.translate(text_col, CAPITALS, SMALL), NO_TERM))
    grouped = (queries.select(F.col(id_col).alias("id"), terms.alias("term")).filter("term <> ''")
               .groupBy("id").agg(F.collect_set("term").alias("terms")))
    held, size = [], 0
    for row in grouped.toLocalIterator():
        if held and size + len(row.terms) > BLOCK_TERMS:
            yield held
            held, size = [], 0
        held.append((row.id, row.terms))
        size += len(row.terms)
    if held:
        yield held


def term_counts(docs: DataFrame, id_col: str, text_col: str, vocabulary: list[str]) -> DataFrame:
    """``(id, n, terms, counts)``: a document's number of words, and its words from the vocabulary with their counts."""
    known = docs.sparkSession.sparkContext.broadcast(pa.array([term.encode() for term in vocabulary], pa.large_binary()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(known.value)
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1)):
                lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
                start, end, first = word_bounds(lower, offsets, SEPARATOR)
                ends = np.concatenate(([0], np.cumsum(end - start)))
                words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends),
                                                                              pa.py_buffer(lower[~SEPARATOR[lower]])])
                term = pc.index_in(words, value_set=known.value)
                found = term.is_valid().to_numpy(zero_copy_only=False)
                key = owners(first)[found] * size + term.drop_null().to_numpy()
                key, times = np.unique(key, return_counts=True)
                at = pa.array(np.searchsorted(key // size, np.arange(len(first))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(first) - 1), pa.array(np.diff(first).astype(np.int64)),
                     pa.ListArray.from_arrays(at, pa.array((key % size).astype(np.int32))),
                     pa.ListArray.from_arrays(at, pa.array(times.astype(np.int32)))],
                    names=["id", "n", "terms", "counts"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


def impact_vectors(counts: DataFrame, weight: np.ndarray, documents: int, words: int) -> DataFrame:
    """``(id, length, terms, impacts)``: what each term adds to a document's score, and the vector's length."""
    weights = counts.sparkSession.sparkContext.broadcast(weight)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).offsets.to_numpy()
            term, times = batch.column(2).values.to_numpy(), batch.column(3).values.to_numpy().astype(np.int64)
            size = 50 + 50 * batch.column(1).to_numpy() * documents // words
            row = owners(at)
            impact = weights.value[term] * (1_000_000_000 * times // (1000 * times + 20 * size[row]))
            length = np.sqrt(np.bincount(row, weights=impact.astype(np.float64) ** 2, minlength=len(size)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(length), batch.column(2), pa.ListArray.from_arrays(pa.array(at), pa.array(impact))],
                names=["id", "length", "terms", "impacts"])

    return counts.filter("id is not null and size(terms) > 0").mapInArrow(
        weigh, "id long, length double, terms array<int>, impacts array<long>")


class BestDocuments:
    """The ``k`` best documents of every query among the buckets seen so far."""

    def __init__(self, queries: list[np.ndarray], k: int):
        self.k = k
        self.first = np.concatenate(([0], np.cumsum([len(terms) for terms in queries])))
        self.terms = np.concatenate(queries)
        self.root = np.sqrt(np.diff(self.first))
        self.least = np.zeros(len(queries), dtype=np.int64)
        self.ids = [np.zeros(0, dtype=np.int64)] * len(queries)
        self.scores = [np.zeros(0, dtype=np.int64)] * len(queries)

    def add(self, ids: np.ndarray, length: float, at: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Score one bucket; ``length`` is its longest vector's."""
        # Bounds are rounded up a little; whole numbers decide in the end.
        able = self.root * length * (1 + 1e-9) >= self.least
        if not able.any():
            return
        order = np.argsort(term, kind="stable")
        row, impact = owners(at)[order], impact[order]
        present, begin = np.unique(term[order], return_index=True)
        begin = np.append(begin, len(order))
        most = np.maximum.reduceat(impact, begin[:-1])
        place = np.minimum(np.searchsorted(present, self.terms), len(present) - 1)
        bound = np.where(present[place] == self.terms, most[place], 0)
        able &= np.add.reduceat(bound, self.first[:-1]) >= np.maximum(self.least, 1)
        # Common terms get a column with a place for every document: adding whole columns is many times faster.
        size = np.diff(begin)
        common = np.argsort(-size, kind="stable")[:COLUMNS]
        common = common[size[common] * COMMON >= len(ids)]
        column = np.full(len(present), -1)
        column[common] = np.arange(len(common))
        columns = np.zeros((len(common), len(ids)), dtype=np.int64)
        for i, t in enumerate(common.tolist()):
            columns[i, row[begin[t]:begin[t + 1]]] = impact[begin[t]:begin[t + 1]]
        score = np.zeros(len(ids), dtype=np.int64)
        for query in np.flatnonzero(able).tolist():
            own = slice(self.first[query], self.first[query + 1])
            terms, bounds = place[own][bound[own] > 0], bound[own][bound[own] > 0]
            at_column = column[terms]
            least = max(int(self.least[query]), 1)
            score[:] = 0
            for t in terms[at_column < 0].tolist():
                score[row[begin[t]:begin[t + 1]]] += impact[begin[t]:begin[t + 1]]
            if int(score.max()) + int(bounds[at_column >= 0].sum()) < least:
                continue
            for i in at_column[at_column >= 0].tolist():
                score += columns[i]
            self._keep(query, ids, score, np.flatnonzero(score >= least))

    def _keep(self, query: int, ids: np.ndarray, score: np.ndarray, rows: np.ndarray) -> None:
        if len(rows) > self.k:
            rows = rows[score[rows] >= np.partition(score[rows], -self.k)[-self.k]]
        if not len(rows):
            return
        ids, score = np.concatenate((self.ids[query], ids[rows])), np.concatenate((self.scores[query], score[rows]))
        best = np.lexsort((ids, -score))[:self.k]
        self.ids[query], self.scores[query] = ids[best], score[best]
        if len(best) == self.k:
            self.least[query] = score[best[-1]]


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = K, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``(<query id>, rank, <id>, score)``: the ``k`` highest-scoring documents for every query.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII; A-Z count as lower case.  Rare terms weigh more, repeats add
    less and less, and long documents count less for the same words.  Scores are
    whole numbers above 0, and equal scores ascend by id.  Document ids are whole
    numbers.  A null text has no words.  Rows without an id count in all
    statistics but are not returned; repeated rows are documents of their own.
    Rows of one query id form one query with all their terms.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "lexical_search", uuid4().hex)
    kind = queries.schema[query_id_col].dataType.simpleString()
    found = []
    for number, block in enumerate(query_blocks(queries, query_id_col, query_text_col)):
        vocabulary = sorted(set().union(*(terms for _, terms in block)))
        term_counts(docs, id_col, text_col, vocabulary).write.parquet(f"{folder}/{number}")
        counts = spark.read.parquet(f"{folder}/{number}")
        documents, words = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not words:
            continue
        frequency = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency.get(i, 0) + 1)))
                           for i in range(len(vocabulary))], dtype=np.int64)
        numbers = {term: i for i, term in enumerate(vocabulary)}
        asked = spark.sparkContext.broadcast(
            (pa.array([query for query, _ in block]), [np.array([numbers[t] for t in terms]) for _, terms in block]))

        def search(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            names, terms = asked.value
            best = BestDocuments(terms, k)
            for batch in batches:
                for begin in range(0, batch.num_rows, BUCKET):
                    part = batch.slice(begin, BUCKET)
                    at = part.column(2).offsets.to_numpy()
                    best.add(part.column(0).to_numpy(), part.column(1)[0].as_py(), at - at[0],
                             part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy())
            size = np.array([len(ids) for ids in best.ids])
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(np.repeat(np.arange(len(size)), size))), pa.array(np.concatenate(best.ids)),
                 pa.array(np.concatenate(best.scores))], names=["query", "id", "score"])

        vectors = impact_vectors(counts, weight, documents, words).sortWithinPartitions(F.desc("length"))
        found.append(vectors.mapInArrow(search, f"query {kind}, id long, score long"))
    if not found:
        found = [spark.createDataFrame([], f"query {kind}, id long, score long")]
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))


def run_lexical_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
