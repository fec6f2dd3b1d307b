"""Token records, word search and manifests against plain code on small tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from corpus import SCHEMA, frame, odd_rows, words
from pyspark.sql import functions as F

from subscriber_analytics.llm import lexical_search, manifest, token_records

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums_match_the_bytewise_definition():
    assert plain_crc32c(b"123456789") == 0xE3069283
    values = np.random.default_rng(1).integers(0, 1 << 16, 300, dtype=np.uint16)
    at = np.array([0, 0, 1, 3, 10, 11, 11, 80, 300])
    crc = [plain_crc32c(values[begin:end].astype("<u2").tobytes()) for begin, end in zip(at[:-1], at[1:])]
    masked = [((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF for c in crc]
    assert token_records.masked_crc32c(values, at).tolist() == masked


def test_token_records_come_back_in_any_order(spark, tmp_path):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    folder = str(tmp_path / "records")
    index = token_records.write_token_records(frame(spark), folder, files=5)
    assert index.columns == ["doc_id", "start", "n_tokens", "part", "file", "offset", "id_bytes"]
    found = token_records.read_token_records(index.orderBy(F.rand(3)), folder).collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == Counter(
        (doc, np.array(known.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4").tobytes())
        for doc, text, *_ in odd_rows())
    found.sort(key=lambda r: r.start)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=lambda doc: -1 if doc is None else doc)
    assert [(r.part, r.offset) for r in found] == sorted((r.part, r.offset) for r in found)
    # Change one byte of a copy of the first file: made-up damage that the checksums must report.
    name = found[0].file
    data = bytearray((tmp_path / "records" / "data" / name).read_bytes())
    data[12] ^= 1
    damaged = tmp_path / "damaged" / "data"
    damaged.mkdir(parents=True)
    (damaged / name).write_bytes(data)
    with pytest.raises(Exception, match="checksum"):
        token_records.read_token_records(index.filter(F.col("file") == name), str(tmp_path / "damaged")).collect()
    assert token_records.write_token_records(frame(spark, []), str(tmp_path / "none")).count() == 0


def test_rows_of_one_id_are_spread_over_files(spark, tmp_path):
    rows = [(7, words(5, i), None, None, None) for i in range(300)] + [(i, "x", None, None, None) for i in range(20)]
    index = token_records.write_token_records(frame(spark, rows), str(tmp_path / "records"), files=8)
    sizes = [r["count"] for r in index.groupBy("part").count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) < 150


def plain_ranking(docs: list[tuple], queries: dict, k: int) -> list[tuple]:
    split = [(doc, Counter(TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or "")))) for doc, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in split), sum(c.total() for _, c in split)
    out = []
    for query, text in queries.items():
        terms = set(TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or "")))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in split) + 1))) for t in terms}
        scored = []
        for doc, counts in split:
            size = 50 + 50 * counts.total() * n_docs // n_words
            score = sum(weight[t] * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * size)) for t in terms & counts.keys())
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("bucket, block_terms", [(4096, 500_000), (7, 40)])
def test_search_ranks_like_scoring_every_document(spark, monkeypatch, bucket, block_terms):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    few = words(60, 9).split()
    pick = np.random.default_rng(4)
    rows = odd_rows() + [(100 + i, " ".join(pick.choice(few, pick.integers(1, 60))), None, None, None) for i in range(400)]
    queries = {1: " ".join(few[:12]), 2: words(60, 1).upper(), 3: None, 4: " .!", 5: "absent", 6: few[0], 7: "é ü one"}
    table = spark.createDataFrame([*queries.items(), (6, few[0])], "item_id long, text string")
    found = lexical_search.rank_documents(frame(spark, rows), table, k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking([r[:2] for r in rows], queries, 10)
    assert lexical_search.rank_documents(frame(spark, []), table).count() == 0
    assert lexical_search.rank_documents(frame(spark, rows), table.limit(0)).count() == 0


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_fold(nodes: list[str], fan: int) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + fan]) for i in range(0, len(nodes), fan)]
    return nodes[0]


@pytest.mark.parametrize("fan", [2, 3])
def test_manifest_roots_and_proofs(spark, fan):
    rows = [(i * 7 % 50, f"text\n{i}", "en", "hot", None) for i in range(50)] + odd_rows()
    rows += [(1, "lone", None, "Ä", None), (3, "", None, "", ""), (3, None, None, "", None)]
    names = ("doc_id", "text", "lang", "source", "N_WORDS")
    groups: dict = {}
    for row in rows:
        leaf = digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
        groups.setdefault(row[3], []).append((-1 if row[0] is None else row[0], leaf))
    order = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    subroots = {name: plain_fold([leaf for _, leaf in sorted(groups[name])], fan) for name in order}
    root = plain_fold([subroots[name] for name in order], fan)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.build_manifest(docs, names, fan=fan).withColumn("folded", manifest.fold(F.col("leaf"), F.col("steps")))
    found = found.withColumn("other", manifest.fold(F.sha2("leaf", 256), F.col("steps"))).collect()
    assert Counter((r.source, r.leaf) for r in found) == Counter(
        (name, leaf) for name, leaves in groups.items() for _, leaf in leaves)
    assert all((r.subroot, r.root, r.folded) == (subroots[r.source], root, root) for r in found)
    assert all(r.other != root for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    docs = frame(spark, [(1, "a", None, None, None)])
    only = manifest.build_manifest(docs, ("text",)).first()
    assert only.leaf == only.subroot == only.root == digest("1:a") and only.steps == []
    assert manifest.build_manifest(docs.limit(0), ("text",)).count() == 0


def test_a_small_level_is_joined_in_one_task(spark):
    nodes = spark.range(100).selectExpr("'a' as tree", "id as nth", "100L as size", "sha2(string(id), 256) as digest")
    level = manifest._with_siblings(nodes.coalesce(1), 3)
    assert "Exchange" not in level._jdf.queryExecution().executedPlan().toString()
    found = {r.nth: (r.before, r.after) for r in level.collect()}
    leaves = [digest(str(i)) for i in range(100)]
    assert found == {i: ("".join(leaves[i - i % 3:i]), "".join(leaves[i + 1:i - i % 3 + 3])) for i in range(100)}


def test_common_words_count_in_full_beyond_the_columns(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "COLUMNS", 3)
    few = words(30, 9).split()
    pick = np.random.default_rng(5)
    rows = [(i, " ".join(pick.choice(few, pick.integers(1, 60))), None, None, None) for i in range(500)]
    queries = {i: " ".join(few[i:i + 8]) for i in range(20)}
    table = spark.createDataFrame(list(queries.items()), "item_id long, text string")
    found = lexical_search.rank_documents(frame(spark, rows), table, k=10)
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking([r[:2] for r in rows], queries, 10)
