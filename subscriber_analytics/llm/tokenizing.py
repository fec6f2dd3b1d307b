"""Token ids of whole texts, each distinct word tokenized once.

Works with any tokenizer file of the ``tokenizers`` library.  Most tokenizers
never join characters across white space, so a text's ids are the ids of its
words in a row.  Whether that holds is probed when a tokenizer is loaded; where
it doesn't, or where a text contains special tokens, whole texts are tokenized.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subscriber_analytics.llm.text_blocks import text_blocks

TOKENIZER_FILE = "word_bpe_49k.json"
# Text bytes whose words are collected together; the arrays behind take up to 20 times as much.
BLOCK_BYTES = 1 << 22
# Words tokenized in one call.
CALL_WORDS = 500
# Words remembered from earlier blocks (about 40 bytes each).
MAX_WORDS = 1_000_000


def _bytes(*values: int) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


ASCII_LETTER = _bytes(*range(65, 91), *range(97, 123))
VISIBLE = _bytes(*range(0x21, 0x7F))
MARK = VISIBLE & ~ASCII_LETTER & ~_bytes(*range(48, 58))
# First bytes of characters that are never white space.
TEXT_BEGINS = VISIBLE | _bytes(*range(0xC3, 0xE1), *range(0xE4, 0xF5))
# Letters that stay one letter when a text is normalised and lower-cased.
PLAIN = re.compile("[ A-Za-zÀ-ÖØ-öø-į][A-Za-zÀ-ÖØ-öø-į]*").fullmatch


def read_tokenizer(path: str | None = None, default: str = TOKENIZER_FILE) -> str:
    """Content of a tokenizer file, to be handed to tasks; by default from ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default), encoding="utf-8") as file:
        return file.read()


def tokenizer_version(content: str) -> str:
    """Short name that changes with the tokenizer's content."""
    return sha256(content.encode()).hexdigest()[:12]


class BlockTokenizer:
    """Token ids for blocks of texts given as bytes and offsets.

    Made from a tokenizer file's content.  Each task makes its own (a quarter
    of a second), so that workers hold no words once a task has ended.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(content)
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = self._composes("Ab c'd, x\nY  1é\n  .", ["Ab", " c'd,", " x", "\n", "Y ", " 1é\n ", " ."])
        self.marks_apart = self._composes("Ab., cd'", ["Ab", ".,", " cd", "'"])
        self.folds_case = self._composes("ABÉ", ["abé"])
        self.drops_space = self._composes(" ab \n", ["ab"])
        # The same model without the rules that only matter beyond plain letters.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split("\n", "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.line = self.letters.encode("\n", add_special_tokens=False).ids
        probe = [" ab", "énorme", " straße", "unquestionable"]
        self.by_letters = len(self.line) == 1 and (
            np.array_equal(np.concatenate(self._plain_ids(probe)[:1]), np.concatenate([*map(self.encode, probe)])))

        self._forget()

    def _forget(self) -> None:
        """Start with no words: their names, all their ids, and each word's first id and number of ids."""
        self.words = pa.array([], pa.large_string())
        self.ids, self.first, self.count = np.zeros(0, dtype=np.uint32), *np.zeros((2, 0), dtype=np.int64)

    def _composes(self, text: str, parts: list[str]) -> bool:
        return np.array_equal(self.encode(text), np.concatenate([*map(self.encode, parts)]))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text tokenized as a whole."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _plain_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of plain letters, and how many each has; many words a call take half the time."""
        if self.drops_space:
            words = [word.lstrip() for word in words]
        lines = ["\n".join([*words[at:at + CALL_WORDS], ""]) for at in range(0, len(words), CALL_WORDS)]
        if self.folds_case:
            lines = [line.lower() for line in lines]
        found = self.letters.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, dtype=np.uint32), *(np.array(f.ids, dtype=np.uint32) for f in found)])
        ends = np.flatnonzero(ids == self.line[0])
        return ids[ids != self.line[0]], np.diff(ends, prepend=-1) - 1

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of a list of words, and where each word's ids begin and how many there are."""
        plain = np.array([self.by_letters and PLAIN(word) is not None for word in words], dtype=bool)
        other = np.flatnonzero(~plain).tolist()
        count = np.zeros(len(words), dtype=np.int64)
        begin = np.zeros(len(words), dtype=np.int64)
        ids, count[plain] = self._plain_ids([word for word, simple in zip(words, plain) if simple])
        begin[plain] = np.cumsum(count[plain]) - count[plain]
        found = [np.array(f.ids, dtype=np.uint32) for f in
                 self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)]
        count[other] = [len(f) for f in found]
        begin[other] = len(ids) + np.cumsum(count[other]) - count[other]
        return np.concatenate([ids, *found]), begin, count

    def _cuts(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Where words begin: at each text, at a space before a word, around a line end, before final marks."""
        cut = np.zeros(len(data) + 1, dtype=bool)
        if self.by_word:
            text_follows = np.append(TEXT_BEGINS[data[1:]], False)
            text_follows[offsets[1:-1] - 1] = False
            cut[:-1] = (data == 32) & text_follows
            line = np.flatnonzero((data[1:] == 10) & VISIBLE[data[:-1]] & text_follows[1:]) + 1
            cut[line] = cut[line + 1] = True
        cut[offsets] = True
        if self.by_word and self.marks_apart:
            begin = np.flatnonzero(cut)
            last = np.maximum.accumulate(np.where(MARK[data], np.int32(-1), np.arange(len(data), dtype=np.int32)))[begin[1:] - 1]
            apart = (last >= begin[:-1]) & (last < begin[1:] - 1) & ASCII_LETTER[data[last]]
            cut[last[apart] + 1] = True
        return cut

    def block(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and for each text where its ids begin (one entry more than texts)."""
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        cut = self._cuts(offsets, data)
        lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        # A capital keeps its case where a mark that may join it follows.
        joined = np.append(data[1:] >= 0xC6, False)
        words = np.where(joined, data, lower) if self.folds_case else data
        raw = lower.tobytes()
        if any(mark in raw for mark in self.special):
            words = words.copy()
            for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                if any(raw.find(mark, begin, end) >= 0 for mark in self.special):
                    cut[begin + 1:end] = False
                    words[begin:end] = data[begin:end]
        begin = np.flatnonzero(cut)
        column = pa.Array.from_buffers(pa.large_string(), len(begin) - 1, [None, pa.py_buffer(begin), pa.py_buffer(words)])
        coded = column.dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.words)
        new = coded.dictionary.filter(place.is_null())
        place = place.fill_null(-1).to_numpy().copy()
        place[place < 0] = len(self.words) + np.arange(len(new))
        ids, first, count = self._word_ids(new.to_pylist())
        self.first = np.concatenate((self.first, first + len(self.ids)))
        self.ids, self.count = np.concatenate((self.ids, ids)), np.concatenate((self.count, count))
        self.words = pa.concat_arrays([self.words, new])
        word = place[coded.indices.to_numpy()]
        size = self.count[word]
        ends = np.concatenate(([0], np.cumsum(size)))
        ids = self.ids[np.repeat(self.first[word] - ends[:-1], size) + np.arange(ends[-1])]
        if len(self.words) > MAX_WORDS:
            self._forget()
        return ids, ends[np.searchsorted(begin, offsets)]


def token_blocks(texts: pa.Array, tokenizer: BlockTokenizer,
                 end_id: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, offsets, ids)`` for runs of texts; each text's ids end with ``end_id`` if there is one.

    A null text is empty.
    """
    for row, offsets, data in text_blocks(texts, BLOCK_BYTES):
        ids, at = tokenizer.block(offsets, data)
        if end_id is not None:
            ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
        yield row, at, ids
