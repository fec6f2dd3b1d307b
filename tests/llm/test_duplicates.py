"""Repeated passages, shared substrings and near copies against plain pairwise code."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from corpus import SCHEMA, frame, odd_rows, words
from pyspark.sql import functions as F

from subscriber_analytics.llm import components, repeated_passages, shared_substrings, simhash

SKETCH_BITS = 20


def documents() -> dict[int, str]:
    return {doc: text or "" for doc, text, *_ in odd_rows() if doc is not None}


@pytest.mark.parametrize("window", [5, 20])
def test_words_covered_by_an_earlier_window_go(spark, window):
    docs, first, expected = documents(), {}, {}
    split = {doc: re.findall(r"[^\x20\x09-\x0D]+", text) for doc, text in docs.items()}
    for doc in sorted(split):
        for i in range(len(split[doc]) - window + 1):
            first.setdefault(tuple(split[doc][i:i + window]), (doc, i))
    for doc, own in split.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i:i + window])] < (doc, i):
                gone.update(range(i, i + window))
        expected[doc] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    out = repeated_passages.remove_repeated_passages(frame(spark), window=window, sketch_bits=SKETCH_BITS)
    assert "kept_text" in out.columns and "N_WORDS" not in out.columns
    rows = out.select("doc_id", "n_words", "n_removed", "kept_text", "text").collect()
    assert len(rows) == len(odd_rows())
    for doc, *found, text in rows:
        if doc is None:
            assert found == [len((text or "").split()), 0, " ".join((text or "").split())]
        else:
            assert tuple(found) == expected[doc]


@pytest.mark.parametrize("length", [20, 50])
def test_bytes_shared_with_an_earlier_document_go(spark, length):
    docs, first, expected = {doc: text.encode() for doc, text in documents().items()}, {}, {}
    for doc in sorted(docs):
        text, gone = docs[doc], bytearray(len(docs[doc]))
        for i in range(len(text) - length + 1):
            if first.setdefault(text[i:i + length], doc) < doc:
                gone[i:i + length] = b"\1" * length
        expected[doc] = (len(text), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]),
                         bytes(b for b, out in zip(text, gone) if not out))
    out = shared_substrings.remove_shared_substrings(frame(spark), length=length, sketch_bits=SKETCH_BITS)
    rows = out.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept", "text").collect()
    assert len(rows) == len(odd_rows())
    for doc, *found, text in rows:
        found[-1] = bytes(found[-1])
        raw = (text or "").encode()
        assert tuple(found) == (expected[doc] if doc is not None else (len(raw), 0, 0, raw))


def test_a_common_passage_with_different_surroundings_is_spread(spark):
    passage = words(8, 50)[:45]
    rows = [(i, f"{words(12, 1000 + i % 5500)} {passage} {words(12, 9000 + i % 5200)}", None, None, None)
            for i in range(6000)]
    docs, limit, length = frame(spark, rows), 60_000, 50
    texts = docs.selectExpr("doc_id id", "text")
    share = spark.sparkContext.broadcast
    sketch = share(np.full(2 << SKETCH_BITS >> 3, 255, dtype=np.uint8))
    crowded = shared_substrings.crowded_phrases(texts, sketch, length, SKETCH_BITS, limit)

    def fullest(phrases):
        filed = shared_substrings.file_strings(texts, sketch, share(phrases), length, SKETCH_BITS).distinct()
        return filed.groupBy("phrase").agg(F.sum(F.length("fragment")).alias("n")).agg(F.max("n")).first()[0]

    assert fullest(crowded[:0]) > 2 * limit
    assert fullest(crowded) < 2 * limit
    results = [sorted(shared_substrings.remove_shared_substrings(docs, sketch_bits=SKETCH_BITS, crowd_bytes=size)
                      .select("doc_id", "n_removed", "n_spans", F.hex("kept")).collect()) for size in (limit, 1 << 40)]
    assert results[0] == results[1]
    assert sum(r.n_removed for r in results[0]) > 100 * length


def test_backward_extension_finds_the_common_prefixes():
    pick = random.Random(3)
    text = np.array([*pick.choices(b"ab", k=400), shared_substrings.GAP, *pick.choices(b"ab", k=300),
                     shared_substrings.GAP], dtype=np.uint8)
    order = shared_substrings.suffix_order(text, 12)
    split = shared_substrings.shared_intervals(text, order, 12)
    raw = text.tobytes()
    for i in range(1, len(order)):
        one, other = raw[order[i - 1]:][:12], raw[order[i]:][:12]
        together = one == other and len(one) == 12 and b"\xff" not in one
        assert split[i] == (not together)


def plain_fingerprint(text: str | None) -> int:
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 3]).encode(), 42) for i in range(max(1, len(own) - 2)) if own]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_form_groups(spark):
    base = words(400, 9).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 400, 7)]
    rows = odd_rows() + [(100 + i, text, None, None, None) for i, text in enumerate(near)]
    prints = [(doc, plain_fingerprint(text)) for doc, text, *_ in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, one) in enumerate(prints):
        for j, (_, other) in enumerate(prints[:i]):
            if (one ^ other).bit_count() <= 2:
                root[find(i)] = find(j)
    groups = {}
    for i, (doc, _) in enumerate(prints):
        groups.setdefault(find(i), []).append(doc)
    expected = sorted((str(doc), mark, str(min((d for d in groups[find(i)] if d is not None), default=None)))
                      for i, (doc, mark) in enumerate(prints))
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), str(r.component_id)) for r in found) == expected
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(d for d in g if d is not None) for g in groups.values())


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    for i in range(64):
        for j in range(64):
            assert any(not mask >> i & 1 and not mask >> j & 1 for mask in masks)


def test_full_keys_find_the_same_links(monkeypatch):
    pick = random.Random(5)
    prints = np.unique(np.array([sum(1 << pick.randrange(12) for _ in range(3)) for _ in range(300)], dtype=np.uint64))
    key = np.zeros(len(prints), dtype=np.int64)
    monkeypatch.setattr(simhash, "SMALL_KEY", 1000)
    shifted = simhash._roots(prints, key, 0xFFFF, 2)
    monkeypatch.setattr(simhash, "SMALL_KEY", 2)
    assert (simhash._roots(prints, key, 0xFFFF, 2) == shifted).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(5, 5), (70, 71), (None, 3)], "a long, b long")
    found = dict(map(tuple, components.connected_components(links).collect()))
    assert found == {**{i: 0 for i in range(1, 61)}, 71: 70}


def test_empty_table(spark):
    none = frame(spark, [])
    assert repeated_passages.remove_repeated_passages(none, sketch_bits=SKETCH_BITS).count() == 0
    assert shared_substrings.remove_shared_substrings(none, sketch_bits=SKETCH_BITS).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0


def test_one_row_of_each_group_stays(spark):
    copied, other = words(80, 21), words(80, 22)
    rows = [(5, copied, "en", "s", None), (5, copied, "en", "s", None), (7, copied + " end", "en", "s", None),
            (None, copied, "en", "s", None), (7, other, "en", "s", None), (None, words(80, 23), None, None, None),
            (9, None, None, None, None), (10, "", None, None, None)]
    docs = frame(spark, rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(5, copied), (7, other), (None, rows[5][1]), (9, None)], key=str)
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
