"""Remove passages of words that already stand earlier in the corpus.

A window is a run of consecutive words of one document.  A word goes when a
window that covers it also starts earlier: in a document with a smaller id, or
further up in the same one.  Three scans of the texts find those windows:

1. a count-min sketch bounds how often each window can occur,
2. windows that may occur twice are grouped exactly, keeping the place of the
   first occurrence of each,
3. every document drops the windows that may repeat and are not first.

Only step 2 moves data between machines, one row per distinct window and block
of documents, so a window that a third of all documents share is no heavier
than another.  If the corpus outgrows the sketch, more windows reach step 2;
the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.llm import repeat_sketch
from subscriber_analytics.llm.text_blocks import (WHITE_SPACE, RollingHash, add_columns, cover, mix, owners,
                                                  text_blocks, word_bounds)

WINDOW_WORDS = 20
# The sketch has two rows of 2**27 one-bit cells: 32 MB.
SKETCH_BITS = 27
FIRST = "_first_windows"


class _Windows:
    """Word windows of a block of documents and the phrases that stand for them."""

    def __init__(self, window: int):
        self.window = window
        self.phrase = max(1, window // 2)
        self.letters, self.words, self.check = RollingHash(1), RollingHash(2), RollingHash(3)

    def read(self, offsets: np.ndarray, data: np.ndarray) -> None:
        start, end, self.word_offsets = word_bounds(data, offsets, WHITE_SPACE)
        sums = self.letters.sums(self.letters.bytes[data])
        self.word = mix(self.letters.slices(sums, start, end) + (end - start).astype(np.uint64))
        self.owner = owners(self.word_offsets)
        n = max(0, len(self.word) - self.window + 1)
        self.valid = self.owner[:n] == self.owner[len(self.owner) - n:]
        grams = mix(self.words.grams(self.word, self.phrase))
        self.least, self.counted = repeat_sketch.anchors(grams, self.window - self.phrase + 1, self.valid)

    def candidates(self, sketch: np.ndarray, bits: int) -> np.ndarray:
        """Starts of the windows that may occur more than once."""
        at = np.flatnonzero(self.valid)
        return at[repeat_sketch.maybe_repeated(sketch, self.least[at], bits)]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` (kept words, one space between).

    Windows are judged on the texts as given, not on what is left of them.
    A null text has no words.  A row without an id is neither changed nor a
    source of removals.  Rows that share an id count as one document, so exact
    repeats of a row leave each other alone.  Texts shorter than a window stay
    whole.  Input columns named like an added one are replaced.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")

    def phrases(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        windows = _Windows(window)
        for _, offsets, data in text_blocks(batch.column(1)):
            windows.read(offsets, data)
            yield windows.counted

    sketch = spark.sparkContext.broadcast(repeat_sketch.build(texts, phrases, sketch_bits))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(window)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, offsets, data in text_blocks(batch.column(1)):
                windows.read(offsets, data)
                at = windows.candidates(sketch.value, sketch_bits)
                if not len(at):
                    continue
                key = windows.words.slices(windows.words.sums(windows.word), at, at + window)
                check = windows.check.slices(windows.check.sums(windows.word), at, at + window)
                doc = ids[first + windows.owner[at]]
                start = (at - windows.word_offsets[windows.owner[at]]).astype(np.int32)
                order = np.lexsort((start, doc, check, key))
                key, check = key[order], check[order]
                new = np.ones(len(order), dtype=bool)
                new[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
                order = order[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[new].view(np.int64)), pa.array(check[new].view(np.int64)),
                     pa.array(doc[order]), pa.array(start[order])], names=["key", "check", "doc", "start"])

    first = (texts.mapInArrow(occurrences, "key long, check long, doc long, start int")
             .groupBy("key", "check").agg(F.min(F.struct("doc", "start")).alias("at"))
             .groupBy(F.col("at.doc").alias("_first_doc")).agg(F.collect_list("at.start").alias(FIRST)))

    def clean(batch: pa.RecordBatch) -> list[pa.Array]:
        windows = _Windows(window)
        known = batch.column(id_at).is_valid().to_numpy(zero_copy_only=False)
        firsts = batch.column(first_at)
        n_words, n_removed, kept = [], [], []
        for row, offsets, data in text_blocks(batch.column(text_at)):
            windows.read(offsets, data)
            rows = len(offsets) - 1
            at = windows.candidates(sketch.value, sketch_bits)
            at = at[known[row + windows.owner[at]]]
            repeats = np.zeros(len(windows.word) + 1, dtype=bool)
            repeats[at] = True
            own = firsts.slice(row, rows)
            count = np.nan_to_num(own.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            repeats[own.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                    + np.repeat(windows.word_offsets[:-1], count)] = False
            gone = cover(len(windows.word), np.flatnonzero(repeats), window)
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[windows.word_offsets])
            n_words.append(np.diff(windows.word_offsets))
            n_removed.append(removed)
            raw = data.tobytes()
            for i in range(rows):
                words = raw[offsets[i]:offsets[i + 1]].split()
                if removed[i]:
                    keep = ~gone[windows.word_offsets[i]:windows.word_offsets[i + 1]]
                    words = [words[k] for k in np.flatnonzero(keep)]
                kept.append(b" ".join(words))
        return [pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_removed)),
                pa.array(kept, pa.binary()).cast(pa.string())]

    joined = docs.drop("n_words", "n_removed", "kept_text", FIRST)
    joined = joined.join(first, F.col(id_col) == F.col("_first_doc"), "left").drop("_first_doc")
    id_at, text_at, first_at = (joined.columns.index(c) for c in (id_col, text_col, FIRST))
    return add_columns(joined, clean, [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                                       T.StructField("kept_text", T.StringType())], drop=(FIRST,))


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from every document, with a digest of the words kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return (remove_repeated_passages(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
