"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit for each bit that is set in over half the
hashes of its word shingles.  Documents whose fingerprints differ in few bits
are linked, and linked documents form groups.

Links are searched in ``2**(radius + 1) - 1`` tables, each keyed by the bits
under one mask.  The masks come from a linear code: bit i carries a small
non-zero vector, and mask v takes the bits whose vector has an odd product
with v.  Any ``radius`` differing bits leave some v whose products with them
are all even, so the two fingerprints agree under that mask: no pair within
the radius is missed.

Equal fingerprints are merged first, so exact copies add no work.  Within one
key of a table only a link to a common root is kept per fingerprint, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.llm.components import connected_components
from subscriber_analytics.llm.text_blocks import WHITE_SPACE, add_columns, text_blocks, word_bounds

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Keys with up to this many fingerprints are compared by shifting; fuller ones
# by looking up every fingerprint within reach.
SMALL_KEY = 64


def fingerprints(offsets: np.ndarray, data: np.ndarray, shingle: int) -> np.ndarray:
    """64-bit SimHash of every document of a block (zero without words)."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    start, end, word_offsets = word_bounds(lower, offsets, WHITE_SPACE)
    words = np.diff(word_offsets)
    out = np.zeros(len(words), dtype=np.uint64)
    if not len(start):
        return out
    # The words again, with one space after each.
    size = end - start + 1
    place = np.cumsum(size) - size
    source = np.arange(size.sum()) + np.repeat(start - place, size)
    spaced = lower[np.minimum(source, len(lower) - 1)]
    spaced[place + size - 1] = 32
    raw = spaced.tobytes()
    count = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    first = np.arange(count.sum()) + np.repeat(word_offsets[:-1] - (np.cumsum(count) - count), count)
    last = np.minimum(first + shingle, np.repeat(word_offsets[1:], count)) - 1
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.fromiter((digest(raw[s:e], seed) for s, e in
                          zip(place[first].tolist(), (place[last] + size[last] - 1).tolist())),
                         dtype=np.uint64, count=len(first))
    filled = np.flatnonzero(count)
    begin = (np.cumsum(count) - count)[filled]
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int32), begin)
        out[filled] |= np.where(2 * ones > count[filled], np.uint64(1 << bit), np.uint64(0))
    return out


def add_fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = SHINGLE_WORDS,
                     name: str = "fingerprint", keep_text: bool = True) -> DataFrame:
    """Append the SimHash of a text column as a signed 64-bit number."""
    text_at = docs.drop(name).columns.index(text_col)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = [fingerprints(offsets, data, shingle) for _, offsets, data in text_blocks(batch.column(text_at))]
        return [pa.array(np.concatenate(parts).view(np.int64))]

    return add_columns(docs, compute, [T.StructField(name, T.LongType())], drop=() if keep_text else (text_col,))


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` of 64 bits are all left out by one of them."""
    vectors = (1 << radius + 1) - 1
    return [sum(1 << bit for bit in range(64) if (bit % vectors + 1 & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _roots(prints: np.ndarray, key: np.ndarray, free: int, radius: int) -> np.ndarray:
    """Index of a common root for fingerprints that are linked within one key.

    ``prints`` is ordered by key, then value; ``free`` holds the bits that may
    differ within a key.
    """
    n = len(prints)
    cut = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    size = np.diff(np.append(cut, n))
    root = np.arange(n)
    small = np.repeat(size <= SMALL_KEY, size)
    pairs = []
    for lag in range(1, int(min(size.max(), SMALL_KEY))):
        near = (key[lag:] == key[:-lag]) & small[lag:]
        near[near] = np.bitwise_count(prints[lag:][near] ^ prints[:-lag][near]) <= radius
        at = np.flatnonzero(near)
        if len(at):
            pairs.append((at, at + lag))

    def settle(steps) -> None:
        while True:
            before = root.copy()
            for one, other in steps():
                least = np.minimum(root[one], root[other])
                np.minimum.at(root, root[one], least)
                np.minimum.at(root, root[other], least)
                root[:] = root[root]
            if (before == root).all():
                return

    settle(lambda: pairs)
    bits = [1 << bit for bit in range(64) if free >> bit & 1]
    flips = [np.uint64(sum(c)) for k in range(1, radius + 1) for c in combinations(bits, k)]
    for begin, count in zip(cut[size > SMALL_KEY].tolist(), size[size > SMALL_KEY].tolist()):
        own = prints[begin:begin + count]

        def reach(own=own, begin=begin, count=count):
            for flip in flips:
                other = own ^ flip
                at = np.minimum(np.searchsorted(own, other), count - 1)
                hit = np.flatnonzero(own[at] == other)
                if len(hit):
                    yield hit + begin, at[hit] + begin

        settle(reach)
    return root


def link_fingerprints(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``radius`` bits of each other.

    ``prints`` has one column of distinct 64-bit fingerprints.  Not every pair
    within reach is returned, but each is connected through the links.
    """
    masks = covering_masks(radius)
    name = prints.columns[0]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col(name).bitwiseAND(F.lit(mask)).alias("key"))
                                 for i, mask in enumerate(signed)]))
    filed = prints.select(F.col(name).alias("print"), tables.alias("t")).select("t.mask", "t.key", "print")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(parts)
            mask = rows.column("mask").to_numpy()
            key = rows.column("key").to_numpy()
            value = rows.column("print").to_numpy().view(np.uint64)
            for i in np.unique(mask).tolist():
                own = np.flatnonzero(mask == i)
                own = own[np.lexsort((value[own], key[own]))]
                root = _roots(value[own], key[own], ~masks[i] & (1 << 64) - 1, radius)
                linked = np.flatnonzero(root != np.arange(len(own)))
                yield pa.RecordBatch.from_arrays([pa.array(value[own[linked]].view(np.int64)),
                                                  pa.array(value[own[root[linked]]].view(np.int64))], names=["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            # Rows come ordered by table and key; the last key may go on in the next batch.
            mask, key = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            change = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1]))
            if held:
                last = held[-1]
                if (last.column(0)[-1].as_py(), last.column(1)[-1].as_py()) != (mask[0], key[0]):
                    yield from links(held)
                    held = []
            if len(change):
                end = int(change[-1]) + 1
                yield from links([*held, batch.slice(0, end)])
                held = [batch.slice(end)]
            else:
                held.append(batch)
        if held:
            yield from links(held)

    return (filed.repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInArrow(search, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(<id>, fingerprint, component_id)`` for every row; fingerprint as a signed number.

    ``component_id`` is the smallest id that can be reached over links, the
    row's own included.  Letters A-Z count as lower case.  A text with fewer
    words than a shingle has one shingle; a null text or one without words has
    fingerprint zero and is linked like any other.  Rows without an id keep
    their fingerprint and take the smallest id of their group, null if there
    is none.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = add_fingerprints(texts, shingle=shingle, keep_text=False).checkpoint()
    groups = _fingerprint_groups(marked, max_distance).select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def _fingerprint_groups(marked: DataFrame, max_distance: int) -> DataFrame:
    """``(fingerprint, root, component_id)``: linked fingerprints share a root; the smallest id among them."""
    owners = marked.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(link_fingerprints(owners.select("fingerprint"), max_distance))
    rooted = (owners.join(groups, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(least, "root").select("fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep exactly one row of every group of near copies: the one with the smallest id.

    Rows without an id come last.  Among rows of one id, and among repeated
    rows, any one stays; a different text under the same id is judged on its own.
    """
    # Two hashes of the whole row stand for it, so texts are not shuffled to find the copies.
    row = {"row_a": F.xxhash64(*docs.columns), "row_b": F.xxhash64(F.lit(1), *docs.columns)}
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[h.alias(n) for n, h in row.items()])
    marked = add_fingerprints(texts, shingle=shingle, keep_text=False).checkpoint()
    rows = (marked.groupBy("row_a", "row_b", "fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("times"))
            .join(_fingerprint_groups(marked, max_distance).select("fingerprint", "root"), "fingerprint"))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row_a", "row_b").alias("place")
    kept = rows.groupBy("root").agg(F.min(place).alias("kept"))
    judged = rows.select("root", "times", place).join(kept, "root").withColumn("stays", F.col("place") == F.col("kept"))
    # Only rows that go, and repeated rows of which one stays, have to be looked up.
    found = judged.filter(~F.col("stays") | (F.col("times") > 1)).select("place.row_a", "place.row_b", "stays").checkpoint()
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), *[h.alias(n) for n, h in row.items()])
    single = keyed.join(found, ["row_a", "row_b"], "left_anti")
    one_of_many = keyed.join(found.filter("stays"), ["row_a", "row_b"], "left_semi").dropDuplicates(["row_a", "row_b"])
    return single.union(one_of_many).select("doc.*")


def run_simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
