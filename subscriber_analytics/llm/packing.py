"""Pack documents into token sequences of one length with little padding.

Only the histogram of piece lengths decides how sequences are filled, so the
plan is as large as the sequence length, not the corpus.  Lengths are placed
from the longest down, each into the shortest sequences begun so far; equal
sequences are kept as one pattern with a count.  The n-th piece of a length
then takes the n-th place planned for that length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.llm.tokenizing import BlockTokenizer, read_tokenizer, token_blocks
from subscriber_analytics.session import work_dir

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# Pieces of one length are numbered in this many groups at once.
RANK_GROUPS = 256


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, as ``(length, first rank, count, first sequence, offset)``.

    Ranks ``first rank ... + count - 1`` of a length go to as many consecutive
    sequences, all at the same offset.
    """
    places = []
    begun: dict[int, list[tuple[int, int]]] = {}
    free_sizes: list[int] = []
    sequences = 0

    def put(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in begun:
                begun[free] = []
                heapq.heappush(free_sizes, -free)
            begun[free].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            free = -free_sizes[0] if free_sizes else 0
            if free >= length:
                first, count = begun[free].pop()
                if not begun[free]:
                    del begun[free]
                    heapq.heappop(free_sizes)
                used = min(left, count)
                places.append((length, rank, used, first, capacity - free))
                put(free - length, first, used)
                put(free, first + used, count - used)
                rank, left = rank + used, left - used
                continue
            # Nothing fits: open sequences and fill each with this length.
            each = capacity // length
            for count, pieces in ((left // each, each), (1, left % each)):
                if count and pieces:
                    for nth in range(pieces):
                        places.append((length, rank, count, sequences, nth * length))
                        rank += count
                    put(capacity - pieces * length, sequences, count)
                    sequences += count
            left = 0
    return places


def tokenized_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, capacity: int,
                     end_id: int) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens of every document."""
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BlockTokenizer(content.value)
        for batch in batches:
            for row, at, ids in token_blocks(batch.column(1), tokenizer, end_id):
                total = np.diff(at)
                pieces = -(-total // capacity)
                of = np.repeat(np.arange(len(total)), pieces)
                start = capacity * (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                length = np.minimum(capacity, total[of] - start)
                raw, begin = memoryview(ids.astype("<u4")).cast("B"), (4 * (at[of] + start)).tolist()
                crc = [zlib.crc32(raw[b:b + 4 * n]) for b, n in zip(begin, length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + of)),
                     *map(pa.array, (start, length, np.array(crc, dtype=np.int64), total[of]))],
                    names=["id", "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None,
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Where every piece of every document goes.

    Returns ``(<id>, start, length, ids_crc32, doc_tokens, sequence_id,
    offset)``.  A document is its token ids and ``end_id``; one longer than a
    sequence is cut every ``capacity`` tokens.  ``start`` counts the document's
    tokens before the piece, ``offset`` the tokens before it in its sequence.
    A null text is empty and consists of ``end_id`` alone.  Null and repeated
    ids are packed like any other row.  ``tokenizer_file`` defaults to
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    work_dir(spark)
    pieces = tokenized_pieces(docs, id_col, text_col, read_tokenizer(tokenizer_file), capacity, end_id)
    group = F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(RANK_GROUPS)).cast("int")
    pieces = pieces.withColumn("part", group).checkpoint()
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).checkpoint()
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = np.array(sorted(plan_packs(histogram, capacity)), dtype=np.int64).reshape(-1, 5)
    plan = spark.sparkContext.broadcast(places)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "part").orderBy("id", "start", "ids_crc32")
    ranked = (pieces.withColumn("nth", F.row_number().over(within) - 1).join(bases, ["length", "part"])
              .select("id", "start", "length", "ids_crc32", "doc_tokens", (F.col("base") + F.col("nth")).alias("rank")))
    columns = ranked.columns[:-1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, _, sequence, offset = plan.value.T
        key = length << 48 | first_rank
        for batch in batches:
            rank = batch.column(5).to_numpy()
            at = np.searchsorted(key, batch.column(2).to_numpy() << 48 | rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + rank - first_rank[at]), pa.array(offset[at])],
                names=[*columns, "sequence_id", "offset"])

    kind = pieces.schema["id"].dataType.simpleString()
    packed = ranked.mapInArrow(place, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                      "sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packing plan of all documents into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
