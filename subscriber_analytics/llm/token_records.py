"""Token sequences in length-delimited binary files, with an index for reads in any order.

Each record is framed like those of TFRecord files: the payload's length in
eight bytes, a masked CRC-32C of that length, the payload, and its masked
CRC-32C.  The payload is a document's token ids, lowest byte first: two bytes
each where the tokenizer's whole vocabulary fits, otherwise four.

Files follow the order of ids.  The index names file and offset of every
record, so any part of it can be read back in any order.  A task that runs
again after a loss writes a new file; only files named in the index count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.llm.tokenizing import BlockTokenizer, read_tokenizer, token_blocks
from subscriber_analytics.session import work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
# Records are handled as two-byte units. Around a payload: length (four), its checksum; the payload's checksum.
BEFORE, AFTER = 6, 2
# Bytes of neighbouring records read together.
READ_BYTES = 1 << 23


def _advance(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Apply a linear map on 32-bit values, given by a table for the low and one for the high half."""
    halves = values.astype("<u4", copy=False).view("<u2")
    return tables[0][halves[::2]] ^ tables[1][halves[1::2]]


@lru_cache(maxsize=40)
def _over_units(power: int) -> np.ndarray:
    """Tables that carry a CRC-32C register over ``2**power`` units of zeros."""
    if power:
        half = _over_units(power - 1)
        return np.array([_advance(half, part) for part in half])
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> 1 ^ np.where(table & 1, np.uint32(0x82F63B78), np.uint32(0))
    values = np.arange(1 << 16, dtype=np.uint32) << np.array([[0], [16]], dtype=np.uint32)
    for _ in range(2):
        values = values >> 8 ^ table[values & 255]
    return values


def masked_crc32c(units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of many runs of two-byte units.

    Neighbouring units are folded in pairs, then the pairs in pairs, for all
    runs at once; a run of odd length gets a zero in front, which changes nothing.
    """
    count = np.diff(offsets)
    items = units[offsets[0]:offsets[-1]].astype(np.uint32)
    items[(offsets[:-1] - offsets[0])[count > 0]] ^= np.uint32(0xFFFFFFFF)
    power = 0
    while count.max(initial=0) > 1:
        odd = count & 1
        even = np.zeros(int((count + odd).sum()), dtype=np.uint32)
        even[np.arange(len(items)) + np.repeat(np.cumsum(odd), count)] = items
        items = _advance(_over_units(power), np.ascontiguousarray(even[::2])) ^ even[1::2]
        count = (count + odd) // 2
        power += 1
    crc = np.zeros(len(count), dtype=np.uint32)
    crc[count == 1] = _advance(_over_units(0), items) ^ np.uint32(0xFFFFFFFF)
    return (crc >> 15 | crc << 17) + np.uint32(0xA282EAD8)


def _halves(values: np.ndarray) -> np.ndarray:
    """Two units, lowest first, for each 32-bit value."""
    return values.astype("<u4").view("<u2").reshape(-1, 2)


def frame(units: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Records of many payloads given in a row, and where each record begins; all in units."""
    size = np.diff(at)
    begin = at + np.arange(len(at)) * (BEFORE + AFTER)
    out = np.empty(begin[-1], dtype="<u2")
    length = np.concatenate((_halves(2 * size & 0xFFFFFFFF), _halves(2 * size >> 32)), axis=1)
    front = np.concatenate((length, _halves(masked_crc32c(length.ravel(), 4 * np.arange(len(size) + 1)))), axis=1)
    out[begin[:-1, None] + np.arange(BEFORE)] = front
    out[np.arange(len(units)) + np.repeat(begin[:-1] + BEFORE - at[:-1], size)] = units
    out[begin[1:, None] - np.arange(AFTER, 0, -1)] = _halves(masked_crc32c(units, at))
    return out, begin


def unframe(records: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Payloads of neighbouring records and their offsets, after all checksums held."""
    at = np.concatenate(([0], np.cumsum(size)))
    units = records[np.arange(at[-1]) + np.repeat(begin + BEFORE - at[:-1], size)]
    expected, _ = frame(units, at)
    if not np.array_equal(expected, records):
        raise ValueError("a token record does not match its length or checksum")
    return units, at


def _parts(docs: DataFrame, id_col: str, text_col: str, parts: int) -> DataFrame:
    """Deal rows to partitions so that ids ascend from one partition to the next.

    The bounds are taken from the ids alone, so texts are read once.  Rows of
    one id that fills several partitions are spread over them.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-1 << 63))
    shares = [i / parts for i in range(1, parts)]
    found = docs.agg(F.percentile_approx(key, shares, 20 * parts)).first()[0] if shares else []
    bounds = np.array(sorted(found or []), dtype=np.int64)

    @F.pandas_udf("int")
    def part(ids: pd.Series, spread: pd.Series) -> pd.Series:
        low, high = np.searchsorted(bounds, ids, side="left"), np.searchsorted(bounds, ids, side="right")
        return pd.Series(low + spread % (high - low + 1))

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        part(key, F.abs(F.hash(text_col) % 1_000_000)).alias("part"))
            .repartitionById(parts, "part").sortWithinPartitions(F.asc_nulls_first("id")))


def write_token_records(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                        tokenizer_file: str | None = None, end_id: int = END_OF_DOCUMENT,
                        files: int | None = None) -> DataFrame:
    """Write every document's token ids to ``<folder>/data`` and return the index in ``<folder>/index``.

    The index has ``(<id>, start, n_tokens, part, file, offset, id_bytes)``:
    ``start`` counts the tokens of all documents before, ``offset`` the bytes
    before the record in its file, ``id_bytes`` those of a token id.  Ids are whole numbers and ascend through the files;
    rows without an id come first, rows with equal ids stand together.  A null
    text is empty and consists of ``end_id`` alone.  ``files`` defaults to the
    session's shuffle partitions; ``folder`` must be new, and reachable from
    every executor.
    """
    spark = docs.sparkSession
    work_dir(spark)
    content = spark.sparkContext.broadcast(read_tokenizer(tokenizer_file, default=TOKENIZER_FILE))
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{base}/data")
        name = f"part-{part:06d}-{uuid4().hex}.tfrecord"
        tokenizer = BlockTokenizer(content.value)
        largest = max(end_id + 1, tokenizer.tokenizer.get_vocab_size())
        width = 2 if largest <= 1 << 16 else 4
        tokens = units = 0
        with store.open_output_stream(f"{base}/data/{name}") as out:
            for batch in batches:
                for row, at, ids in token_blocks(batch.column(1), tokenizer, end_id):
                    records, begin = frame(ids.astype(f"<u{width}").view("<u2"), at * (width // 2))
                    out.write(records)
                    n = len(at) - 1
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(row, n), pa.array(tokens + at[:-1]), pa.array(np.diff(at)),
                         pa.array(np.full(n, part, dtype=np.int32)), pa.array([name] * n),
                         pa.array(2 * (units + begin[:-1])), pa.array(np.full(n, width, dtype=np.int32))],
                        names=["id", "start", "n_tokens", "part", "file", "offset", "id_bytes"])
                    tokens, units = tokens + len(ids), units + len(records)

    written = (_parts(docs, id_col, text_col, files).select("id", "text")
               .mapInArrow(write, "id long, start long, n_tokens long, part int, file string, offset long, id_bytes int")
               .checkpoint())
    totals = sorted(map(tuple, written.groupBy("part").agg(F.sum("n_tokens")).collect()))
    bases = list(zip([part for part, _ in totals], accumulate([0, *[n for _, n in totals]])))
    base = spark.createDataFrame(bases, "part int, base long")
    index = written.join(F.broadcast(base), "part").select(
        F.col("id").alias(id_col), (F.col("start") + F.col("base")).alias("start"), "n_tokens", "part", "file", "offset",
        "id_bytes")
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Add ``ids`` to rows of an index, in the order and partitions they come in: token ids of four bytes each.

    Neighbouring records are read together.  A damaged record ends the job.
    """
    schema = T.StructType([f for f in index.schema.fields if f.name != "ids"] + [T.StructField("ids", T.BinaryType())])
    index = index.select(schema.fieldNames()[:-1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            file = batch.column("file").to_pylist()
            begin = batch.column("offset").to_numpy()
            count, width = batch.column("n_tokens").to_numpy(), batch.column("id_bytes").to_numpy()
            size = count * width // 2
            end = begin + 2 * (size + BEFORE + AFTER)
            first = 0
            while first < len(file):
                last = first + 1
                while (last < len(file) and file[last] == file[first] and begin[last] == end[last - 1]
                       and end[last] - begin[first] <= READ_BYTES):
                    last += 1
                with store.open_input_file(f"{base}/data/{file[first]}") as source:
                    raw = source.read_at(int(end[last - 1] - begin[first]), int(begin[first]))
                units, _ = unframe(np.frombuffer(raw, dtype="<u2"), (begin[first:last] - begin[first]) // 2,
                                   size[first:last])
                ids = units.view(f"<u{width[first]}").astype("<u4")
                at = np.concatenate(([0], np.cumsum(count[first:last])))
                packed = pa.Array.from_buffers(pa.large_binary(), last - first,
                                               [None, pa.py_buffer(4 * at), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, packed.cast(pa.binary())],
                                                 names=schema.fieldNames())
                first = last

    return index.mapInArrow(read, schema)


def run_token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token records, then read every record back and sum it up."""
    folder = work_dir(spark, "token_records", uuid4().hex)
    index = write_token_records(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder)
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = index.repartitionById(files, "part").sortWithinPartitions("file", "offset")
    return read_token_records(in_order, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
