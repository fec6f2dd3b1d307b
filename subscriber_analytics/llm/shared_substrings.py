"""Remove byte strings that already stand in an earlier document.

A byte goes when some string of ``length`` bytes that covers it also starts in
a document with a smaller id.  No machine could hold the suffix array of a
whole corpus, so the texts are first cut into fragments that meet where they
can match:

1. Every string of ``length`` bytes is filed under its smallest short phrase
   (by hash).  Equal strings have equal phrases, so they meet in one place.  A
   sketch of the phrase counts leaves out strings that can't be repeated.
   Where very many different fragments share a phrase, each of their strings is
   filed on its own, under a hash of all its bytes.
2. The fragments filed together are concatenated and their Burrows-Wheeler
   order is built.  Intervals of suffixes that share a prefix are then refined
   by backward extension: step k splits off the suffixes whose common prefix
   has k bytes, and the search stops at ``length``.  What is still together
   then shares a string, and the smallest document of each such interval keeps
   it.
3. Every document drops the strings that may repeat, except where step 2 told
   it that it is the first to hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.llm import repeat_sketch
from subscriber_analytics.llm.text_blocks import RollingHash, add_columns, cover, mix, text_blocks

LENGTH_BYTES = 50
PHRASE_BYTES = 20
# The sketch has two rows of 2**28 one-bit cells: 64 MB.
SKETCH_BITS = 28
# Starts in one fragment: its answer is a bit for each, in one 64-bit number.
FRAGMENT_STARTS = 62
# Fragment bytes ordered together, few enough for the arrays to stay in cache; all
# fragments of a phrase stay in one lot.
LOT_BYTES = 1 << 16
# Stands between fragments; no UTF-8 text contains this byte.
GAP = 0xFF
# Different fragment bytes under one phrase from which its strings are filed singly: a
# lot of this size takes about 300 MB.  Estimated from one document in ``SAMPLED``.
CROWD_BYTES = 1 << 22
SAMPLED = 64
FIRST = "_first_strings"


def _key(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


class _Strings:
    """Byte strings of a block of documents, filed into fragments."""

    def __init__(self, length: int, crowded: np.ndarray | None = None):
        self.length = length
        self.crowded = np.zeros(0, dtype=np.int32) if crowded is None else crowded
        self.phrase = min(PHRASE_BYTES, length)
        self.short, self.long = RollingHash(4), RollingHash(5)

    def read(self, offsets: np.ndarray, data: np.ndarray) -> None:
        grams = mix(self.short.grams(self.short.bytes[data], self.phrase))
        self.valid = np.zeros(max(0, len(data) - self.length + 1), dtype=bool)
        sizes = np.diff(offsets)
        for start, end in zip(offsets[:-1][sizes >= self.length], offsets[1:][sizes >= self.length]):
            self.valid[start:end - self.length + 1] = True
        self.least, self.counted = repeat_sketch.anchors(grams, self.length - self.phrase + 1, self.valid)

    def fragments(self, sketch: np.ndarray, bits: int, offsets: np.ndarray, data: np.ndarray) -> None:
        """Runs of starts with one phrase: where they begin, how many, whose they are, a hash of their bytes, and a key.

        Runs under a crowded phrase are cut into single strings.  Equal strings have equal keys.
        """
        change = np.ones(len(self.least), dtype=bool)
        change[1:] = (self.least[1:] != self.least[:-1]) | (self.valid[1:] != self.valid[:-1])
        inner = offsets[(offsets > 0) & (offsets < len(change))]
        change[inner] = True
        begin = np.flatnonzero(change)
        count = np.diff(np.append(begin, len(change)))
        hit = self.valid[begin]
        hit[hit] = repeat_sketch.maybe_repeated(sketch, self.least[begin[hit]], bits)
        begin, count = begin[hit], count[hit]
        phrase = _key(self.least[begin])
        single = np.isin(phrase, self.crowded)
        most = np.where(single, 1, FRAGMENT_STARTS)
        pieces = -(-count // most)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        most = np.repeat(most, pieces)
        self.begin = np.repeat(begin, pieces) + nth * most
        self.count = np.minimum(np.repeat(count, pieces) - nth * most, most)
        self.row = np.searchsorted(offsets, self.begin, side="right") - 1
        self.hash = self.name(data, self.begin, self.begin + self.count + self.length - 1)
        self.key = np.where(np.repeat(single, pieces), _key(self.hash), np.repeat(phrase, pieces))

    def name(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of fragments by their bytes and length."""
        sums = self.long.sums(self.long.bytes[data])
        return mix(self.long.slices(sums, start, end) + (end - start).astype(np.uint64))


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` ordered by their first ``depth`` bytes or more (prefix doubling)."""
    n = len(text)
    padded = np.concatenate((text, np.zeros(8, dtype=np.uint8)))
    key = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k:k + n]
    known = 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = np.cumsum(np.append(np.uint64(1), (ordered[1:] != ordered[:-1]).astype(np.uint64)))
        if known >= depth:
            return order
        later = np.zeros(n, dtype=np.uint64)
        later[:n - known] = rank[known:]
        key = rank << np.uint64(32) | later
        known *= 2


def shared_intervals(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Where, in suffix order, a suffix shares fewer than ``length`` bytes with the one before.

    ``text`` ends with a gap, and gaps match nothing.  Two neighbours ``c·x``
    and ``c·y`` share one byte more than ``x`` and ``y`` do, so the splits at
    common prefixes of k bytes follow from those at k - 1 by extending every
    interval backwards by one byte.
    """
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    after = place[np.minimum(order + 1, len(order) - 1)]
    first = text[order]
    split = np.ones(len(order), dtype=bool)
    split[1:] = (first[1:] != first[:-1]) | (first[1:] == GAP)
    together = np.flatnonzero(~split)
    for _ in range(length - 1):
        interval = np.cumsum(split)
        new = interval[after[together]] != interval[after[together - 1]]
        if not new.any():
            break
        split[together[new]] = True
        together = together[~new]
    return split


def first_holders(fragments: list[bytes], docs: np.ndarray, length: int) -> np.ndarray:
    """For each fragment, a bit for every start whose string has no smaller document."""
    text = np.frombuffer(bytes([GAP]).join(fragments) + bytes([GAP]), dtype=np.uint8)
    sizes = np.fromiter(map(len, fragments), dtype=np.int64, count=len(fragments)) + 1
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(fragments)), sizes)
    order = suffix_order(text, length)
    split = np.flatnonzero(shared_intervals(text, order, length))
    doc = docs[owner[order]]
    least = np.repeat(np.minimum.reduceat(doc, split), np.diff(np.append(split, len(order))))
    first = np.empty(len(text), dtype=bool)
    first[order] = least == doc
    at = np.arange(len(text)) - begin[owner]
    first &= at <= sizes[owner] - 1 - length
    bits = np.where(first, np.uint64(1) << np.minimum(at, 63).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduceat(bits, begin)


def crowded_phrases(texts: DataFrame, sketch: Broadcast, length: int, bits: int, crowd_bytes: int) -> np.ndarray:
    """Keys of phrases that about ``crowd_bytes`` or more of different fragments share."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = _Strings(length)
        for batch in batches:
            for _, offsets, data in text_blocks(batch.column(0)):
                strings.read(offsets, data)
                strings.fragments(sketch.value, bits, offsets, data)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(strings.key), pa.array(strings.hash.view(np.int64)), pa.array(strings.count + length - 1)],
                    names=["phrase", "hash", "size"])

    found = (texts.select("text").sample(1 / SAMPLED, seed=1).mapInArrow(weigh, "phrase int, hash long, size long")
             .distinct().groupBy("phrase").agg(F.sum("size").alias("size"))
             .filter(F.col("size") * SAMPLED >= crowd_bytes).select("phrase").toArrow())
    return np.sort(found.column(0).to_numpy())


def file_strings(texts: DataFrame, sketch: Broadcast, crowded: Broadcast, length: int, bits: int) -> DataFrame:
    """``(phrase, fragment, doc)``: all strings that may repeat; equal ones stand under one phrase key."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = _Strings(length, crowded.value)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, offsets, data in text_blocks(batch.column(1)):
                strings.read(offsets, data)
                strings.fragments(sketch.value, bits, offsets, data)
                if not len(strings.begin):
                    continue
                doc = ids[row + strings.row]
                order = np.lexsort((doc, strings.hash))
                new = np.append(True, strings.hash[order][1:] != strings.hash[order][:-1])
                order = order[new]
                raw, begin = data.tobytes(), strings.begin[order]
                end = begin + strings.count[order] + length - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(strings.key[order]),
                     pa.array([raw[s:e] for s, e in zip(begin.tolist(), end.tolist())], pa.binary()),
                     pa.array(doc[order])], names=["phrase", "fragment", "doc"])

    return texts.mapInArrow(cut, "phrase int, fragment binary, doc long")


def remove_shared_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = LENGTH_BYTES, sketch_bits: int = SKETCH_BITS,
                             crowd_bytes: int = CROWD_BYTES) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining UTF-8 bytes).

    ``kept`` is binary: a removed string may begin or end inside a character.
    Strings are judged on the texts as given and never cross documents; repeats
    within one document stay.  A null text is empty.  A row without an id is
    neither changed nor a source of removals, and rows that share an id count
    as one document.  Input columns named like an added one are replaced.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")

    def phrases(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        strings = _Strings(length)
        for _, offsets, data in text_blocks(batch.column(1)):
            strings.read(offsets, data)
            yield strings.counted

    sketch = spark.sparkContext.broadcast(repeat_sketch.build(texts, phrases, sketch_bits))
    crowded = spark.sparkContext.broadcast(crowded_phrases(texts, sketch, length, sketch_bits, crowd_bytes))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = _Strings(length)

        def lot(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts)
            doc, fragments = rows.column("doc").to_numpy(), rows.column("fragment").to_pylist()
            bits = first_holders(fragments, doc, length)
            size = np.fromiter(map(len, fragments), dtype=np.int64, count=len(fragments))
            end = np.cumsum(size)
            name = strings.name(np.frombuffer(b"".join(fragments), dtype=np.uint8), end - size, end)
            tell = np.flatnonzero(bits)
            return pa.RecordBatch.from_arrays([pa.array(doc[tell]), pa.array(name[tell].view(np.int64)),
                                               pa.array(bits[tell].view(np.int64))], names=["doc", "hash", "starts"])

        held, size = [], 0
        for batch in batches:
            phrase = batch.column(0).to_numpy()
            ends = np.append(np.flatnonzero(phrase[1:] != phrase[:-1]) + 1, len(phrase))
            sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64))
            begin = 0
            if held and held[-1].column(0)[-1].as_py() != phrase[0] and size >= LOT_BYTES:
                yield lot(held)
                held, size = [], 0
            for end in ends.tolist():
                now = size + int(sizes[end - 1]) - (int(sizes[begin - 1]) if begin else 0)
                if now >= LOT_BYTES and end < len(phrase):
                    yield lot([*held, batch.slice(begin, end - begin)])
                    held, size, begin = [], 0, end
            if begin < len(phrase):
                held.append(batch.slice(begin))
                size += int(sizes[-1]) - (int(sizes[begin - 1]) if begin else 0)
        if held:
            yield lot(held)

    first = (file_strings(texts, sketch, crowded, length, sketch_bits)
             .repartition("phrase").groupBy("phrase", "fragment").agg(F.min("doc").alias("doc"))
             .sortWithinPartitions("phrase")
             .mapInArrow(judge, "doc long, hash long, starts long")
             .groupBy(F.col("doc").alias("_first_doc")).agg(F.collect_list(F.struct("hash", "starts")).alias(FIRST)))

    def clean(batch: pa.RecordBatch) -> list[pa.Array]:
        strings = _Strings(length, crowded.value)
        known = batch.column(id_at).is_valid().to_numpy(zero_copy_only=False)
        firsts = batch.column(first_at)
        n_bytes, n_removed, n_spans, kept = [], [], [], []
        for row, offsets, data in text_blocks(batch.column(text_at)):
            strings.read(offsets, data)
            strings.fragments(sketch.value, sketch_bits, offsets, data)
            rows = len(offsets) - 1
            own = firsts.slice(row, rows)
            count = np.nan_to_num(own.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            told = own.flatten()
            salt = mix(np.arange(rows, dtype=np.uint64))
            key = told.field("hash").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) \
                ^ np.repeat(salt, count)
            order = np.argsort(key)
            key = np.append(key[order], np.uint64(0xFFFFFFFFFFFFFFFF))
            starts = np.append(told.field("starts").to_numpy(zero_copy_only=False).astype(np.int64)[order], 0)
            want = strings.hash ^ salt[strings.row]
            at = np.minimum(np.searchsorted(key, want), len(key) - 1)
            keep = np.where(key[at] == want, starts[at], 0).view(np.uint64)
            nth = np.arange(strings.count.sum()) - np.repeat(np.cumsum(strings.count) - strings.count, strings.count)
            repeat = np.repeat(keep, strings.count) >> nth.astype(np.uint64) & np.uint64(1) == 0
            repeat &= np.repeat(known[row + strings.row], strings.count)
            gone = cover(len(data), (np.repeat(strings.begin, strings.count) + nth)[repeat], length)
            sums = np.concatenate(([0], np.cumsum(gone)))
            span = gone.copy()
            span[1:] &= ~gone[:-1]
            edges = offsets[:-1][np.diff(offsets) > 0]
            span[edges] = gone[edges]
            n_bytes.append(np.diff(offsets))
            n_removed.append(np.diff(sums[offsets]))
            n_spans.append(np.diff(np.concatenate(([0], np.cumsum(span)))[offsets]))
            left = data[~gone].tobytes()
            at = offsets - sums[offsets]
            kept += [left[s:e] for s, e in zip(at[:-1].tolist(), at[1:].tolist())]
        return [pa.array(np.concatenate(x)) for x in (n_bytes, n_removed, n_spans)] + [pa.array(kept, pa.binary())]

    joined = docs.drop("n_bytes", "n_removed", "n_spans", "kept", FIRST)
    joined = joined.join(first, F.col(id_col) == F.col("_first_doc"), "left").drop("_first_doc")
    id_at, text_at, first_at = (joined.columns.index(c) for c in (id_col, text_col, FIRST))
    counts = [T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    return add_columns(joined, clean, [*counts, T.StructField("kept", T.BinaryType())], drop=(FIRST,))


def run_shared_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes removed from every document, with a digest of the bytes kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return (remove_shared_substrings(docs)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
