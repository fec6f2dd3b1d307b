"""A count-min sketch that tells which hashed phrases may occur more than once.

Every task counts its own phrases; the partial counts are merged cell by cell
in the cluster.  A cell's count is never below the count of any phrase in it,
so a phrase that occurs twice is always reported, and one reported in error
only costs work later.  Counts above two need no distinction, so each cell
ends as one bit and the merged sketch has a fixed size: ``ROWS * 2**bits / 8``
bytes, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from subscriber_analytics.llm.text_blocks import mix, sliding

ROWS = 2
SEGMENT_BITS = 16
# Phrases a task gathers before it sends their cells on.
FLUSH = 4_000_000
# Each merging task holds this part of the sketch, a byte for each cell.
MERGE_TASKS = 48


def cells(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """One cell number for each row of the sketch; rows follow one another."""
    shift = np.uint64(64 - bits)
    first = mix(hashes)
    return [first >> shift, (mix(first + np.uint64(0x51ED27)) >> shift) + np.uint64(1 << bits)]


def _segments(hashes: list[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """Cells that hold phrases, twice where a cell has more than one, by segment."""
    for at in cells(np.concatenate(hashes), bits):
        at = np.sort(at)
        third = np.zeros(len(at), dtype=bool)
        third[2:] = at[2:] == at[:-2]
        at = at[~third]
        segment = (at >> np.uint64(SEGMENT_BITS)).astype(np.int32)
        low = at.astype(np.uint16)
        cut = np.flatnonzero(np.diff(segment, prepend=-1))
        offsets = np.append(cut, len(low)).astype(np.int32) * 2
        packed = pa.Array.from_buffers(pa.binary(), len(cut), [None, pa.py_buffer(offsets), pa.py_buffer(low)])
        yield pa.RecordBatch.from_arrays([pa.array(segment[cut]), packed], names=["segment", "cells"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            held = counts.setdefault(segment, np.zeros(1 << SEGMENT_BITS, dtype=np.uint8))
            low = np.frombuffer(part.as_buffer(), dtype=np.uint16)
            again = np.zeros(len(low), dtype=bool)
            again[1:] = low[1:] == low[:-1]
            held[low[~again]] = np.minimum(held[low[~again]] + 1, 2)
            held[low[again]] = 2
    for segment, held in counts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([segment], pa.int32()),
             pa.array([np.packbits(held > 1, bitorder="little").tobytes()], pa.binary())],
            names=["segment", "repeated"])


def build(docs: DataFrame, phrases: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """Sketch of all phrase hashes that ``phrases`` finds in the batches of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for found in phrases(batch):
                held.append(found)
                n += len(found)
                if n >= FLUSH:
                    yield from _segments(held, bits)
                    held, n = [], 0
        if n:
            yield from _segments(held, bits)

    merged = (docs.mapInArrow(count, "segment int, cells binary")
              .repartition(MERGE_TASKS, "segment").mapInArrow(_merge, "segment int, repeated binary"))
    sketch = np.zeros((ROWS << bits) // 8, dtype=np.uint8)
    width = (1 << SEGMENT_BITS) // 8
    for segment, repeated in merged.collect():
        sketch[segment * width:(segment + 1) * width] = np.frombuffer(repeated, dtype=np.uint8)
    return sketch


def maybe_repeated(sketch: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """True for every phrase that occurs at least twice, and for a few others."""
    out = np.ones(len(hashes), dtype=bool)
    for at in cells(hashes, bits):
        out &= (sketch[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return out


def anchors(grams: np.ndarray, width: int, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest phrase hash of each window, and all phrases that are smallest somewhere.

    A window covers ``width`` consecutive phrases.  Equal windows have equal
    smallest phrases, and a window that occurs twice makes its smallest phrase
    occur twice, so counting these few phrases bounds the count of every window.
    ``valid`` tells which windows lie within one document.
    """
    least = sliding(np.minimum, grams, width)[:len(valid)]
    seen = np.zeros(len(least) + 2 * (width - 1), dtype=np.uint64)
    seen[width - 1:width - 1 + len(least)] = np.where(valid, least, np.uint64(0))
    chosen = sliding(np.maximum, seen, width)[:len(grams)] == grams
    return least, grams[chosen]
