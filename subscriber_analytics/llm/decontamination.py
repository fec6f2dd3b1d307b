"""Find benchmark passages in training documents and take them out.

All benchmark items form one generalised suffix automaton over words.  A
document's words stream through it; the automaton always knows the longest run
of words up to here that also stands in some item.  Runs of ``window`` words
or more are hits, and an item shorter than a window counts as one window.

Most of a document never reaches the automaton: a word that no item contains
ends every match, so only stretches of known words that are long enough for
the shortest window are streamed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.llm.text_blocks import RollingHash, add_columns, mix, text_blocks, word_bounds

WINDOW_WORDS = 13
# A document is contaminated when at least one word in this many is a hit.
WORDS_PER_HIT = 20
# Words in one automaton (about 0.5 kB each).  A larger benchmark is split over
# several automata, which the documents pass one after the other.
AUTOMATON_WORDS = 200_000

# Words are runs of digits, letters and all characters beyond ASCII.
SEPARATOR = np.ones(256, dtype=bool)
SEPARATOR[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
HITS = "_hit_words"
ITEMS = "_hit_items"


def _words(offsets: np.ndarray, data: np.ndarray, letters: RollingHash) -> tuple[np.ndarray, ...]:
    """Hash, start and end of every lower-cased word, and where each document's words start."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    start, end, word_offsets = word_bounds(lower, offsets, SEPARATOR)
    words = mix(letters.slices(letters.sums(letters.bytes[lower]), start, end) + (end - start).astype(np.uint64))
    return words, start, end, word_offsets


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items behind each match."""

    def __init__(self, items: list[tuple[int, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[int]] = [set()]
        whole: list[tuple[int, int]] = []
        for number, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
                ends += [set() for _ in range(len(self.next) - len(ends))]
                ends[last].add(number)
            if 0 < len(words) < window:
                whole.append((number, len(words)))
        # An item stands wherever one of its suffix states does; longer states first.
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True)
        for state in order:
            if self.link[state] > 0:
                ends[self.link[state]] |= ends[state]
        # The state of the last ``window`` words of a match, and the items that hold them.
        self.at_window = [0] * len(self.next)
        for state in reversed(order):
            above = self.link[state]
            self.at_window[state] = self.at_window[above] if self.length[above] >= window else state
        self.window_items = [frozenset(found) if size >= window else frozenset()
                             for found, size in zip(ends, self.length)]
        # Short items that end in a state: their own, and those of its suffixes.
        self.short: list[tuple[tuple[int, int], ...]] = [()] * len(self.next)
        by_number = dict(items)
        for number, size in whole:
            state = 0
            for word in by_number[number]:
                state = self.next[state][word]
            self.short[state] += ((size, number),)
        for state in reversed(order):
            self.short[state] += self.short[self.link[state]]
        self.shortest = min([size for _, size in whole], default=window)
        self.vocabulary = np.unique(np.array([w for _, words in items for w in words], dtype=np.uint64))

    def _state(self, length: int) -> int:
        self.next.append({})
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, parent: int, word: int) -> int:
        """State reached by ``word`` whose longest string is one word longer than the parent's."""
        child = self.next[parent][word]
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = self._state(self.length[parent] + 1)
        self.next[copy] = dict(self.next[child])
        self.link[copy], self.link[child] = self.link[child], copy
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        self.link[new] = 0 if last < 0 else self._split(last, word)
        return new

    def hits(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit spans ``(first word, end)`` of a word sequence, and the items they come from."""
        spans, items = [], set()
        state = matched = 0
        step, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        for i, word in enumerate(words, 1):
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            if word not in step[state]:
                continue
            state = step[state][word]
            matched += 1
            if matched >= window:
                spans.append((i - window, i))
                items |= self.window_items[self.at_window[state]]
            for size, number in short[state]:
                if size <= matched:
                    spans.append((i - size, i))
                    items.add(number)
        return spans, items


def _matches(batch: pa.RecordBatch, columns: list[str], text_col: str, found: ItemAutomaton,
             names: list[str]) -> tuple[list[list[int]], list[list[str]]]:
    """This automaton's hits (word spans and items) of every row, added to those found before."""
    letters = RollingHash(1)
    hits, items = (batch.column(columns.index(c)).to_pylist() if c in columns else [[] for _ in range(batch.num_rows)]
                   for c in (HITS, ITEMS))
    for row, offsets, data in text_blocks(batch.column(columns.index(text_col))):
        words, _, _, word_offsets = _words(offsets, data, letters)
        at = np.minimum(np.searchsorted(found.vocabulary, words), max(0, len(found.vocabulary) - 1))
        known = found.vocabulary[at] == words if len(found.vocabulary) else np.zeros(len(words), dtype=bool)
        edge = np.zeros(len(words) + 1, dtype=bool)
        edge[word_offsets] = True
        begin, end = known.copy(), known.copy()
        begin[1:] &= ~known[:-1] | edge[1:-1]
        end[:-1] &= ~known[1:] | edge[1:-1]
        begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
        long = end - begin >= found.shortest
        owner = np.searchsorted(word_offsets, begin, side="right") - 1
        for s, e, doc in zip(begin[long].tolist(), end[long].tolist(), owner[long].tolist()):
            spans, numbers = found.hits(words[s:e].tolist())
            first = s - int(word_offsets[doc])
            for one, other in spans:
                hits[row + doc] += (one + first, other + first)
            items[row + doc] += [names[n] for n in numbers]
    return hits, [sorted(set(x)) for x in items]


def _find(docs: DataFrame, text_col: str, automaton, names: list[str]) -> DataFrame:
    """Keep this automaton's hits beside the documents, for the next automaton."""
    columns = docs.columns
    fields = [T.StructField(HITS, T.ArrayType(T.IntegerType())), T.StructField(ITEMS, T.ArrayType(T.StringType()))]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        hits, items = _matches(batch, columns, text_col, automaton.value, names)
        return [pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]

    return add_columns(docs, compute, fields, drop=(HITS, ITEMS) if HITS in columns else ())


def _hit_mask(n: int, hits: list[int]) -> np.ndarray:
    change = np.zeros(n + 1, dtype=np.int32)
    spans = np.array(hits, dtype=np.int64)
    np.add.at(change, spans[0::2], 1)
    np.add.at(change, spans[1::2], -1)
    return np.cumsum(change[:n]) > 0


def _automata(benchmark: DataFrame, item_col: str, text_col: str, window: int, limit: int):
    """Automata over all items, each with the ids of its items."""
    letters = RollingHash(1)
    items: list[tuple[int, list[int]]] = []
    names: list[str] = []
    held = 0
    texts = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).filter(f"`{text_col}` is not null")
    for name, text in texts.toLocalIterator():
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        words = _words(np.array([0, len(raw)]), raw, letters)[0].tolist()
        if held and held + len(words) > limit:
            yield ItemAutomaton(items, window), names
            items, names, held = [], [], 0
        items.append((len(names), words))
        names.append(name or "")
        held += len(words)
    yield ItemAutomaton(items, window), names


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW_WORDS, words_per_hit: int = WORDS_PER_HIT,
                  max_span_words: int | None = None, automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_items``, ``contaminated`` and ``clean_text``.

    A word is hit when an occurrence of a benchmark window covers it.  A
    document is contaminated when ``words_per_hit`` times its hit words reach
    its word count.  ``clean_text`` lacks all hit spans of a contaminated
    document, and in any document the spans of over ``max_span_words`` words
    (none by default).  Letters A-Z count as lower case.  A null text has no
    words and stays null; an item without words, or null, hits nothing; an item
    without an id is reported as an empty id.  Input columns named like an
    added one are replaced.
    """
    spark = docs.sparkSession
    found = docs.drop(HITS, ITEMS, "n_words", "n_hit", "hit_items", "contaminated", "clean_text")
    last = None
    for automaton, names in _automata(benchmark, item_col, item_text_col, window, automaton_words):
        if last:
            found = _find(found, text_col, *last).checkpoint()  # one automaton in memory at a time
        last = spark.sparkContext.broadcast(automaton), names
    automaton, names = last
    columns = found.columns

    # The last automaton's hits are judged where they are found, so each task has one Python worker, not two.
    def judge(batch: pa.RecordBatch) -> list[pa.Array]:
        letters = RollingHash(1)
        texts = batch.column(columns.index(text_col))
        hits, items = _matches(batch, columns, text_col, automaton.value, names)
        n_words, n_hit, clean = [], [], []
        for row, offsets, data in text_blocks(texts):
            _, start, end, word_offsets = _words(offsets, data, letters)
            for i in range(len(offsets) - 1):
                first, last = int(word_offsets[i]), int(word_offsets[i + 1])
                n = last - first
                n_words.append(n)
                own = hits[row + i]
                if not own:
                    n_hit.append(0)
                    clean.append(texts[row + i].as_py())
                    continue
                hit = _hit_mask(n, own)
                count = int(hit.sum())
                n_hit.append(count)
                raw = data[offsets[i]:offsets[i + 1]].tobytes()
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
                limit = 0 if words_per_hit * count >= n else max_span_words
                parts, at = [], 0
                for one, other in zip(edges[0::2].tolist(), edges[1::2].tolist()):
                    if limit is not None and other - one > limit:
                        parts.append(raw[at:int(start[first + one] - offsets[i])])
                        at = int(end[first + other - 1] - offsets[i])
                clean.append(b"".join([*parts, raw[at:]]).decode())
        total, hit_words = np.array(n_words, dtype=np.int64), np.array(n_hit, dtype=np.int64)
        return [pa.array(total), pa.array(hit_words), pa.array(items, pa.list_(pa.string())),
                pa.array((hit_words > 0) & (words_per_hit * hit_words >= total)), pa.array(clean, pa.string())]

    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
              T.StructField("hit_items", T.ArrayType(T.StringType())), T.StructField("contaminated", T.BooleanType()),
              T.StructField("clean_text", T.StringType())]
    return add_columns(found, judge, fields, drop=(HITS, ITEMS) if HITS in columns else ())


def run_benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark overlap of every document: hit words, items behind them, verdict."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("hit_items")), 256).alias("items_sha256"), "contaminated")
