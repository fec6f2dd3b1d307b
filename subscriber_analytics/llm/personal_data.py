"""Find and redact e-mail addresses, IP addresses, card and phone numbers.

Strict rules find what is well formed.  Beside them, loose generators propose
every span that looks at all like personal data, overlapping ones included.
Gradient-boosted trees score the proposals by their format and surroundings.
The trees learn from the strict rules' verdicts but never see the deciding
test (check digit, leading plus, number range, dotted domain), so they also
recognise mistyped and unusual forms.  Calibrated probabilities above a
threshold add spans to those of the rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.llm.text_blocks import add_columns
from subscriber_analytics.session import work_dir

KINDS = ("email", "ip", "card", "phone")
# Documents that the trees learn from (about this many, chosen by a hash of the text).
SAMPLE_DOCUMENTS = 20_000
# Probability from which a proposed span is redacted.
THRESHOLD = 0.9
TREES, DEPTH = 20, 3
CONTEXT = 24

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*")
NUMBERS = re.compile(r"[+0-9][0-9 ().+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
GROUP = re.compile(r"[0-9]+")
# Lengths of the cards looked for in an unbroken run that is too long for one.
CARD_WINDOWS = (16, 15)
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE_PHONE = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![0-9])")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[0::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def proposals(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """``(kind, start, end, strict)`` of all spans that may be personal data."""
    at = text.find("@")
    free = 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        free = at + 1
        if domain and start < at:
            strict = "." in domain.group()
            yield 0, start, domain.end(), strict
            free = domain.end() if strict else free
        at = text.find("@", free)
    for area in NUMBERS.finditer(text):
        begin, end = area.span()
        if end - begin < 7:
            continue
        if text.count(".", begin, end) >= 3:
            for found in IP.finditer(text, begin, end):
                parts = found.group().split(".")
                yield 1, *found.span(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
        for found in CARD.finditer(text, begin, end):
            if found.end() - found.start() >= 12:
                digits = _digits(found.group())
                if 12 <= len(digits) <= 19:
                    yield 2, *found.span(), luhn(digits)
        strict_phone = []
        if "+" in area.group():
            for found in PHONE.finditer(text, begin, end):
                if 9 <= len(_digits(found.group())) <= 15:
                    strict_phone.append(found.span())
                    yield 3, *found.span(), True
        for found in LOOSE_PHONE.finditer(text, begin, end):
            if not any(s < found.end() and found.start() < e for s, e in strict_phone):
                yield 3, *found.span(), False


def card_parts(text: str) -> Iterator[tuple[int, int, int, int]]:
    """``(start, end, left, right)`` of parts of digit runs that may be cards among other digits.

    A part consists of whole groups, and its surroundings are those of the run:
    what stands before ``left`` and from ``right``.  In an unbroken run only the
    check digit tells where a card may stand.
    """
    for run in CARD.finditer(text):
        left, right = run.span()
        if right - left <= 12:
            continue
        digits = _digits(run.group())
        if len(digits) <= 12 or len(digits) <= 19 and luhn(digits):
            continue
        groups = [group.span() for group in GROUP.finditer(text, left, right)]
        for i, (start, end) in enumerate(groups):
            if end - start > 19:
                for size in CARD_WINDOWS:
                    for at in range(start, end - size + 1):
                        if luhn(text[at:at + size]):
                            yield at, at + size, at, at + size
            size = 0
            for first, last in groups[i:i + 19]:
                size += last - first
                if size > 19:
                    break
                if size >= 12 and (start, last) != (left, right):
                    yield start, last, left, right


def features(text: str, kind: int, start: int, end: int, left: int | None = None,
             right: int | None = None) -> list[float]:
    """Format and surroundings of a span, without what its strict rule tests.

    The surroundings end at ``left`` and begin at ``right``, by default the span's own bounds.
    """
    left, right = start if left is None else left, end if right is None else right
    body = text[start:end].lstrip("+")
    groups = re.findall(r"[0-9]+", body)
    digits = "".join(groups)
    before, after = text[max(0, left - CONTEXT):left], text[right:right + CONTEXT]
    near = before + after
    letters = sum(map(str.isalpha, near))
    return [kind, len(body), len(digits), len(groups), max(map(len, groups), default=0), len(set(digits)),
            float("(" in body), float("-" in body), float(" " in body), float(before[-1:].isspace() or not before),
            float(after[:1].isalnum()), sum(map(str.isdigit, near)), letters,
            sum(map(str.isupper, near)) / max(1, letters), int(digits[:1] or -1)]


@dataclass
class SpanModel:
    """Boosted trees as nested tuples ``(feature, threshold, left, right)`` or values, and their calibration."""

    trees: list = field(default_factory=list)
    tree_weights: list[float] = field(default_factory=list)
    slope: float = 0.0
    offset: float = -50.0

    def probability(self, row: list[float]) -> float:
        margin = 0.0
        for tree, weight in zip(self.trees, self.tree_weights):
            while isinstance(tree, tuple):
                tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
            margin += weight * tree
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50))))


def _tree(node):
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


# Texts redacted at once in a task.
ROWS_AT_ONCE = 64


def fit_span_model(docs: DataFrame, text_col: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> SpanModel:
    """Learn from a sample of documents; without good and bad examples no spans are ever added."""
    work_dir(docs.sparkSession)
    total = docs.count()
    share = int((1 << 20) * min(1.0, sample_documents / max(1, total)))
    texts = docs.select(F.col(text_col).alias("text")).filter("text is not null")
    texts = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(features(text, kind, start, end), float(strict)) for text in batch.column(0).to_pylist()
                    for kind, start, end, strict in proposals(text)]
            yield pa.RecordBatch.from_arrays([pa.array([r for r, _ in rows], pa.list_(pa.float64())),
                                              pa.array([s for _, s in rows], pa.float64())], names=["row", "label"])

    known = texts.mapInArrow(examples, "row array<double>, label double").checkpoint()
    known = known.withColumn("features", array_to_vector("row"))
    aside = F.pmod(F.xxhash64("row"), F.lit(4)) == 0
    learn, calibrate = known.filter(~aside), known.filter(aside)
    if any(part.select("label").distinct().count() < 2 for part in (learn, calibrate)):
        return SpanModel()
    boosted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(learn)
    margin = array_to_vector(F.slice(vector_to_array("rawPrediction"), 2, 1))
    scored = boosted.transform(calibrate).select("label", margin.alias("margin"))
    platt = LogisticRegression(featuresCol="margin", regParam=1e-4).fit(scored)
    trees = [_tree(tree._java_obj.rootNode()) for tree in boosted.trees]
    return SpanModel(trees, list(boosted.treeWeights), float(platt.coefficients[0]), float(platt.intercept))


def find_spans(text: str, model: SpanModel, threshold: float) -> list[tuple[int, int, int, bool]]:
    """``(start, end, kind, strict)`` in order: all strict spans, and likely ones that overlap none before them.

    Parts of digit runs come after whole spans, unless the run is too long for
    one card and the part's check digit is right.
    """
    chosen, likely = [], []
    for kind, start, end, strict in proposals(text):
        if strict:
            chosen.append((start, end, kind, True))
        elif model.trees and (chance := model.probability(features(text, kind, start, end))) >= threshold:
            likely.append((1, -chance, start, end, kind))
    for start, end, left, right in card_parts(text) if model.trees else ():
        if (chance := model.probability(features(text, 2, start, end, left, right))) >= threshold:
            # A run of up to 19 digits has at most 37 characters.
            short = end - start < right - left <= 37 and len(_digits(text[left:right])) <= 19
            likely.append((2 if short or not luhn(_digits(text[start:end])) else 0, -chance, start, end, 2))
    if likely:
        taken = bytearray(len(text))
        for start, end, _, _ in chosen:
            taken[start:end] = b"\1" * (end - start)
        for _, _, start, end, kind in sorted(likely):
            if taken.find(1, start, end) < 0:
                chosen.append((start, end, kind, False))
                taken[start:end] = b"\1" * (end - start)
    return sorted(chosen, key=lambda s: (s[0], s[2]))


def redact(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """Text with each run of overlapping spans replaced by the kind of its first, such as ``[EMAIL]``."""
    parts, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            parts += text[at:start], f"[{KINDS[kind].upper()}]"
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text",
                         threshold: float = THRESHOLD) -> DataFrame:
    """Add ``personal_data`` (spans in characters, end exclusive) and ``redacted_text``.

    ``strict`` tells the spans of the rules from those the model added.  A null
    text has no spans and stays null.  Input columns named like an added one
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at = docs.drop("personal_data", "redacted_text").columns.index(text_col)
    names = ("kind", "start", "end", "strict")
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])

    def some(texts: list) -> tuple[pa.Array, pa.Array]:
        found = [find_spans(text, shared.value, threshold) if text else [] for text in texts]
        spans = [[dict(zip(names, (KINDS[k], s, e, strict))) for s, e, k, strict in own] for own in found]
        return (pa.array(spans, pa.list_(span)),
                pa.array([redact(t, own) if own else t for t, own in zip(texts, found)], pa.string()))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        # Few texts at a time are held as Python strings.
        texts = batch.column(text_at)
        parts = [some(texts.slice(at, ROWS_AT_ONCE).to_pylist()) for at in range(0, len(texts), ROWS_AT_ONCE)]
        return [pa.concat_arrays(column) for column in zip(*parts)]

    kind = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                     T.StructField("end", T.IntegerType()), T.StructField("strict", T.BooleanType())]))
    return add_columns(docs, compute, [T.StructField("personal_data", kind), T.StructField("redacted_text", T.StringType())])


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    spans = redact_personal_data(docs, fit_span_model(docs)).select("doc_id", "personal_data")
    strict = F.filter("personal_data", lambda s: s.strict)

    def listed(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    kinds = F.transform(strict, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return spans.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"),
                        listed("personal_data").alias("spans"))
