"""Decontamination, search, packing, totals, sharding, languages and personal data on small tables."""

from __future__ import annotations

import os
import random
import re
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
from corpus import frame, odd_rows, words
from pyspark.sql import functions as F

from subscriber_analytics.llm import (decontamination, language_id, packing, personal_data, sharding, token_counts,
                                      tokenizing, top_k_search)
from subscriber_analytics.streaming.tables import VersionedTable

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("automaton_words", [200_000, 30])
def test_benchmark_words_are_hit(spark, automaton_words):
    shared = words(60, 1)
    items = [(1, shared[20:200]), (2, "one"), (3, None), (4, "!?"), (10, words(13, 7) + " " + words(5, 8)),
             (11, " ".join(shared.split()[3:8])), (12, "a a a"), (12, words(13, 7))]
    windows: dict[tuple, set] = {}
    for name, text in items:
        own = WORD.findall((text or "").lower())
        size = min(13, len(own))
        for i in range(len(own) - size + 1) if size else ():
            windows.setdefault(tuple(own[i:i + size]), set()).add(str(name))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = decontamination.decontaminate(frame(spark), benchmark, automaton_words=automaton_words).collect()
    assert len(out) == len(odd_rows())
    for row in out:
        own = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), row.text or ""))
        hit, names = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    names |= found
        assert (row.n_words, row.n_hit, set(row.hit_items)) == (len(own), len(hit), names)
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(own))
        left = WORD.findall((row.clean_text or "").lower())
        if row.contaminated:
            assert len(left) == len(own) - len(hit)
        else:
            assert row.clean_text == row.text


def test_top_k_is_exact_with_ties_and_odd_vectors(spark):
    pick = np.random.default_rng(1)
    rows = [(i, [float(x) for x in pick.integers(-2, 3, 6) / 4]) for i in range(120)]
    rows += [(200, None), (201, [None, 1.0]), (202, [float("nan")]), (203, [float("inf")]), (204, [0.5]), (205, []),
             (None, [1.0]), (50, rows[50][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    usable = [(i, [int(np.floor(256 * x)) for x in v] + [0] * (6 - len(v))) for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    expected = []
    for query, own in sorted(usable):
        if query % 50 == 0:
            best = sorted((-int(np.dot(own, v)), i) for i, v in usable if i != query)[:5]
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    queries = vectors.filter("vec_id % 50 = 0").dropDuplicates(["vec_id"])
    found = top_k_search.top_k(vectors.repartition(3), queries, query_block=2)
    assert sorted(map(tuple, found.collect())) == sorted(set(expected))
    assert top_k_search.top_k(vectors.limit(0), queries).count() == 0
    assert top_k_search.top_k(vectors, vectors.limit(0)).count() == 0


def test_large_components_take_part(spark):
    pick = np.random.default_rng(2)
    sizes = [1.0, 5e3, 3e4, 1e6, 1e15, 1e30, 1e300]
    rows = [(i, [float(x) * sizes[i % 7] for x in pick.integers(-3, 4, 4)]) for i in range(140)]
    whole = {i: [int(np.floor(256 * x)) if abs(x) < 1e300 else 256 * int(x) for x in v] for i, v in rows}
    most, expected = (1 << 63) - 1, []
    for query in range(0, 140, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:5]
        expected += [(query, rank, i, max(-most, min(most, -score))) for rank, (score, i) in enumerate(best, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k_search.top_k(vectors.repartition(3), vectors.filter("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == expected
    moderate = vectors.filter("vec_id % 7 < 3")
    assert {r.vec_id % 7 for r in top_k_search.top_k(moderate, moderate).collect()} >= {1, 2}


def test_packs_hold_every_token_once(spark):
    known = tokenizer()
    rows = [*odd_rows(), *[(100 + i, "The  end. <|endoftext|> L'eau, Ünïcode… H̱!", None, None, None)
                           for i in range(30)]]
    out = packing.pack_documents(frame(spark, rows), capacity=256).toPandas()
    texts = {doc: text for doc, text, *_ in rows if doc is not None}
    expected = {doc: np.array(known.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
                for doc, text in texts.items()}
    for piece in out[out.doc_id.notna()].itertuples():
        ids = expected[piece.doc_id]
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(ids[piece.start:piece.start + piece.length].tobytes())
    starts = out.groupby(["doc_id", "doc_tokens"]).length.sum().reset_index()
    copies = {doc: sum(r[0] == doc for r in rows) for doc in texts}
    assert all(r.length == r.doc_tokens * copies[r.doc_id] for r in starts.itertuples())
    packs = out.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (out.sort_values(["sequence_id", "offset"]).offset == packs.cumsum() - packs.transform(lambda s: s)).all()
    assert packs.sum().max() <= 256 and packs.ngroups == out.sequence_id.max() + 1
    assert packing.pack_documents(frame(spark, [])).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_blocks_have_the_ids_of_whole_texts(name):
    pick = random.Random(1)
    parts = ["a", "B", "É", "İ", "क़", "\u0301", "\u0331", " ", " ", " ", "\n", "\t", "\xa0", "\x01", ".", ",", "'", "s", "1", "😀",
             "ß", "<|endoftext|>", "…"]
    texts = [None, "", "don't STOP!!", *("".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(5000))]
    letters = [chr(c) for c in range(0x21, 0x3100) if unicodedata.category(chr(c))[0] in "LMN"]
    texts += [f"x {letter}., {letter}" for letter in letters]
    content = tokenizing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    known = tokenizing.BlockTokenizer(content)
    expected = [found.ids + [7] for found in known.tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    found = []
    for row, at, ids in tokenizing.token_blocks(pa.array(texts), known, end_id=7):
        assert row == len(found)
        found += [ids[begin:end].tolist() for begin, end in zip(at[:-1], at[1:])]
    assert found == expected


def test_plan_fills_sequences():
    histogram = {4096: 3, 3000: 10, 900: 40, 100: 500, 7: 1000}
    places = packing.plan_packs(histogram, 4096)
    for length, n in histogram.items():
        ranks = sorted((first, count) for own, first, count, _, _ in places if own == length)
        assert [first for first, _ in ranks] == [sum(c for _, c in ranks[:i]) for i in range(len(ranks))]
        assert sum(count for _, count in ranks) == n
    sequences = 1 + max(first + count - 1 for _, _, count, first, _ in places)
    assert sequences <= -(-sum(k * v for k, v in histogram.items()) // 4096) + 1


def test_totals_follow_inserts_revisions_and_deletes(spark, tmp_path):
    def changes(*rows):
        return spark.createDataFrame(rows, "source string, lang string, text string, sign int")

    def totals(table):
        return {(r.source, r.lang): (r.n_documents, r.n_tokens) for r in table.collect()}

    table = VersionedTable(spark, str(tmp_path / "totals"))
    size = {text: len(tokenizer().encode(text, add_special_tokens=False).ids) for text in ("one two", "a much longer text")}
    first = changes(("a", "en", "one two", 1), ("a", "en", "one two", None), ("b", None, None, 1), (None, "en", "", 1))
    expected = {("a", "en"): (2, 2 * size["one two"]), ("b", None): (1, 0), (None, "en"): (1, 0)}
    assert totals(token_counts.commit_batch(table, 0, first)) == expected
    assert totals(token_counts.commit_batch(table, 0, first)) == expected
    second = changes(("a", "en", "one two", -1), ("a", "en", "a much longer text", 1), ("b", None, None, -1))
    expected = {("a", "en"): (2, sum(size.values())), (None, "en"): (1, 0)}
    assert totals(token_counts.commit_batch(table, 1, second)) == expected
    assert totals(token_counts.commit_batch(table, 1, second)) == expected


def test_shards_are_even_and_rebalancing_moves_little(spark, tmp_path):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('é', cast(id % 97 as int))").alias("text"))
    slot_map = VersionedTable(spark, str(tmp_path / "map"))
    before = sharding.shard_documents(docs, slot_map, shards=4, slots=512).toPandas()
    assert (before["size"] == 2 * (before.doc_id % 97) + 1).all()
    assert before.text_crc32.tolist() == [zlib.crc32(("é" * (i % 97)).encode()) for i in before.doc_id]
    loads = before.groupby("shard")["size"].sum()
    assert len(loads) == 4 and loads.max() - loads.min() < 0.01 * loads.mean()
    assert all(sorted(own) == list(range(len(own))) for _, own in before.groupby("shard").slot)
    after = sharding.shard_documents(docs, slot_map, shards=5, slots=512).toPandas()
    loads = after.groupby("shard")["size"].sum()
    assert len(loads) == 5 and loads.max() - loads.min() < 0.02 * loads.mean()
    both = before.merge(after, on="doc_id")
    assert (both.shard_x != both.shard_y).mean() < 0.3
    assert slot_map.versions() == [1, 2]
    odd = sharding.shard_documents(frame(spark), VersionedTable(spark, str(tmp_path / "odd")), shards=3, slots=8)
    assert odd.count() == len(odd_rows()) and odd.filter("shard is null or slot is null").count() == 0
    assert sharding.shard_documents(frame(spark, []), VersionedTable(spark, str(tmp_path / "none"))).count() == 0


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = language_id.run_language_id(spark, sf_dir).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.count() > 100
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count()
    model = language_id.fit_language_model(docs)
    odd = language_id.predict_language(frame(spark), model).collect()
    assert len(odd) == len(odd_rows())
    for row in odd:
        known = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in model.languages) if known else (row.lang_pred, row.score) == ("und", 0.0)
        assert 0 <= row.score <= 1
    blank = language_id.predict_language(frame(spark), language_id.fit_language_model(frame(spark, [])))
    assert {r.lang_pred for r in blank.collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    greek = str.maketrans("abcdefghijklmnop", "αβγδεζηθικλμνξοπ")
    rows = [(i, words(12, i), "en" if i % 2 else "fr", None, None) for i in range(6000)]
    rows += [(10_000 + i, words(12, i).translate(greek), "el", None, None) for i in range(8)]
    model = language_id.fit_language_model(frame(spark, rows), sample_documents=300)
    assert model.languages == ["el", "en", "fr"]
    unseen = frame(spark, [(1, words(12, 77).translate(greek), None, None, None)])
    assert language_id.predict_language(unseen, model).first().lang_pred == "el"


# Made-up addresses and numbers.
PERSONAL = ("Ask jo.doe@mail.example.com or +1 (555) 010-9999, not x@y, from 10.0.0.1 or 999.1.1.1.\n"
            "Cards 4111 1111 1111 1111 and 4111111111111112; é a@b.co@c.de 1.2.3.4.5 +12+3456789012")


def test_rules_find_personal_data():
    found = [(personal_data.KINDS[k], PERSONAL[s:e]) for s, e, k, _ in
             personal_data.find_spans(PERSONAL, personal_data.SpanModel(), 0.9)]
    assert found == [("email", "jo.doe@mail.example.com"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.1"),
                     ("card", "4111 1111 1111 1111"), ("email", "a@b.co"), ("ip", "1.2.3.4"), ("phone", "+3456789012")]


def test_model_adds_mistyped_numbers_and_keeps_the_rules(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = personal_data.fit_span_model(docs)
    assert model.trees
    out = personal_data.redact_personal_data(docs, model).filter("size(personal_data) > 0").collect()
    assert out and all(row.redacted_text != row.text for row in out)
    odd = personal_data.redact_personal_data(frame(spark), model).collect()
    assert len(odd) == len(odd_rows()) and all(row.redacted_text == row.text for row in odd)
    assert personal_data.fit_span_model(frame(spark, [])).trees == []
    assert personal_data.redact("from a@b.co to", [(5, 11, 0, True), (5, 9, 3, False)]) == "from [EMAIL] to"


def test_cards_among_other_digits_are_found():
    # Made-up numbers; the one tree accepts spans of 16 digits.
    one, two = "4111 1111 1111 1111", "5500 0000 0000 0004"
    model = personal_data.SpanModel([(2, 15.5, -1.0, (2, 16.5, 1.0, -1.0))], [1.0], 10.0, 0.0)
    for text, cards in ((f"Pay {one} {two} now", [one, two]), (f"Pay {one} 1227 123 now", [one]),
                        (f"Pay 77 {one} 99 now", [one]), (f"Pay {one}{two} now".replace(" ", ""), [one, two])):
        found = personal_data.find_spans(text, model, 0.9)
        wanted = cards if " " in text else [card.replace(" ", "") for card in cards]
        assert [(text[s:e], k, strict) for s, e, k, strict in found] == [(card, 2, False) for card in wanted]


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "+1 " * 100_000, "@" * 300_000, "1.1" * 100_000):
        personal_data.find_spans(text, personal_data.SpanModel(), 0.9)


def test_decontamination_has_one_python_worker_a_task(spark):
    items = spark.createDataFrame([("a", "one two three")], "item_id string, text string")
    found = decontamination.decontaminate(spark.createDataFrame([(1, "x one two three")], "doc_id long, text string"), items)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    row = found.first()
    assert (row.n_words, row.n_hit, row.hit_items, row.contaminated, row.clean_text) == (4, 3, ["a"], True, "x ")
