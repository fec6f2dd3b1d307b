"""Byte-level views of Arrow text columns and the hashes taken from them.

Tasks receive texts as Arrow columns.  The helpers here look at the column's
own buffers with numpy, so a block of documents is split into words and hashed
without creating a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Text bytes looked at together; a longer document forms a block of its own.
# The arrays behind a block take up to 100 times as much.
BLOCK_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (one-to-one)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


class RollingHash:
    """Hash of any slice of a sequence, from one running sum.

    The hash of items ``s..e`` is ``sum(item[i] * base**(i - s))`` modulo 2**64,
    so equal slices hash alike wherever they stand.
    """

    def __init__(self, seed: int):
        self.base = (0x9E3779B97F4A7C15 * (2 * seed + 1) & 0xFFFFFFFFFFFFFFF8) | 5
        self.inverse = pow(self.base, -1, 1 << 64)
        self.bytes = mix(np.arange(256, dtype=np.uint64) + np.uint64(1000 * seed + 1))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) <= n:
            size = max(2 * len(self.up), n + 1)
            for name, base in (("up", self.base), ("down", self.inverse)):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))

    def sums(self, items: np.ndarray) -> np.ndarray:
        self._powers(len(items))
        out = np.zeros(len(items) + 1, dtype=np.uint64)
        np.cumsum(items * self.up[:len(items)], out=out[1:])
        return out

    def slices(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (sums[end] - sums[start]) * self.down[start]

    def grams(self, items: np.ndarray, n: int) -> np.ndarray:
        """Hashes of all runs of ``n`` consecutive items."""
        if len(items) < n:
            return np.zeros(0, dtype=np.uint64)
        sums = self.sums(items)
        return (sums[n:] - sums[:-n]) * self.down[:len(items) - n + 1]


def sliding(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``ufunc`` (minimum or maximum) over every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    out, size = values, 1
    while 2 * size <= width:
        out = ufunc(out[:-size], out[size:])
        size *= 2
    n = len(values) - width + 1
    return ufunc(out[:n], out[width - size:width - size + n])


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, offsets, bytes)`` for runs of rows; null texts are empty.

    ``offsets`` has one entry more than the block has rows.
    """
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + block_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield first, at[first:last + 1] - at[first], raw[at[first]:at[last]]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte bounds of all words, and for each document where its words start.

    ``separator`` marks the byte values that stand between words.
    """
    inside = ~separator[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Row number of every item, given where each row's items start."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def cover(n: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``n`` items lie in a run of ``width`` items from one of ``starts``."""
    change = np.zeros(n + width + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:n]) > 0


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns that an operator is about to add itself."""
    return df.drop(*names)


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], fields: list[T.StructField],
                drop: tuple[str, ...] = ()) -> DataFrame:
    """Append columns computed from Arrow batches; same-named input columns give way.

    Columns in ``drop`` are available to ``compute`` but left out of the result.
    """
    df = without(df, *[f.name for f in fields if f.name.lower() not in {d.lower() for d in drop}])
    keep = [i for i, f in enumerate(df.schema.fields) if f.name not in drop]
    schema = T.StructType([df.schema.fields[i] for i in keep] + fields)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                added = compute(batch)
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in keep] + added, names=names)

    return df.mapInArrow(run, schema)
