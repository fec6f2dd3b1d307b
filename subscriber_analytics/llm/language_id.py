"""Predict the language of whole texts from their character n-grams.

A sparse multinomial logistic regression on hashed TF-IDF features of one to
three characters.  Document frequencies are counted over all labelled texts.
The weights are learned from a bounded sample of every language by the
follow-the-regularised-leader rule with elastic-net penalties, which leaves
most weights at exactly zero.  A temperature fitted on texts set aside turns
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.llm.text_blocks import add_columns, text_blocks

FEATURES = 1 << 16
ORDERS = (1, 2, 3)
# Labelled documents that the weights are learned from (about this many, chosen by a hash).
SAMPLE_DOCUMENTS = 4000
# Rare languages are sampled more densely, up to about this many documents each, or all they have.
LANGUAGE_DOCUMENTS = 50
UNKNOWN = "und"
# Frequencies are small fractions; this brings feature values near one.
VALUE_SCALE = 20.0
# Learning rate, its softening, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
EPOCHS = 3


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, and a space for any other character."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngrams(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Character offsets of a block's documents, which characters are letters, and a feature per n-gram.

    The n-gram at a character ends there; near a document's start it reaches
    into nothing, as if spaces stood before the text.
    """
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    codes = _letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)]
    position = np.arange(len(codes)) - np.repeat(starts[:-1], np.diff(starts))
    features = []
    key = np.zeros(len(codes), dtype=np.uint32)
    for order in range(1, max(ORDERS) + 1):
        back = np.full(len(codes), 32, dtype=np.uint32)
        if order - 1 < len(codes):
            back[order - 1:] = codes[:len(codes) - order + 1]
        back[position < order - 1] = 32
        key = key * np.uint32(0x01000193) + back * np.uint32(0x9E3779B1)
        features.append((key + np.uint32(order * 0x85EBCA6B % (1 << 32))) * np.uint32(0xC2B2AE35) >> np.uint32(16))
    return starts, codes != 32, features


@dataclass
class LanguageModel:
    """Languages, weights by feature and language (IDF included), offsets and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language (-1 without letters) and its probability."""
        starts, letter, features = ngrams(offsets, data)
        n = len(starts) - 1
        best, score = np.full(n, -1), np.zeros(n)
        letters = np.diff(np.concatenate(([0], np.cumsum(letter)))[starts])
        filled = np.flatnonzero(np.diff(starts))
        if not self.languages or not len(filled):
            return best, score
        size = np.diff(starts)[filled]
        logits = np.empty((len(filled), len(self.languages)))
        for i in range(len(self.languages)):
            column = np.ascontiguousarray(self.weights[:, i])
            value = column[features[0]]
            for feature in features[1:]:
                value += column[feature]
            logits[:, i] = np.add.reduceat(value, starts[:-1][filled]) * (VALUE_SCALE / size) + self.bias[i]
        chance = softmax(logits / self.temperature)
        usable = letters[filled] > 0
        best[filled[usable]] = chance.argmax(axis=1)[usable]
        score[filled[usable]] = chance.max(axis=1)[usable]
        return best, score


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def learn(samples: list[tuple[int, np.ndarray, np.ndarray]], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by follow-the-regularised-leader, one document at a time."""
    pull = np.zeros((FEATURES + 1, classes))
    energy = np.zeros((FEATURES + 1, classes))

    def current(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        rate = (BETA + np.sqrt(energy[at])) / ALPHA + L2
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / rate)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(samples)):
            label, at, value = samples[i]
            weight = current(at)
            error = softmax(value @ weight)
            error[label] -= 1
            gradient = value[:, None] * error
            more = energy[at] + gradient ** 2
            pull[at] += gradient - (np.sqrt(more) - np.sqrt(energy[at])) / ALPHA * weight
            energy[at] = more
    weights = current(np.arange(FEATURES + 1))
    return weights[:-1], weights[-1]


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                       sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from all rows with a text and a language; without any, the model knows no language.

    Every language that labels a text is learned.  The sample has about
    ``sample_documents`` rows, and at most about ``LANGUAGE_DOCUMENTS`` more for
    each rare language.
    """
    labelled = docs.select(F.col(id_col).cast("string").alias("id"), F.col(lang_col).alias("lang"),
                           F.col(text_col).alias("text")).filter("lang is not null and text is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FEATURES, dtype=np.int64)
        seen = np.empty(FEATURES, dtype=bool)
        for batch in batches:
            for _, offsets, data in text_blocks(batch.column(0)):
                starts, _, features = ngrams(offsets, data)
                for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                    seen[:] = False
                    for feature in features:
                        seen[feature[begin:end]] = True
                    counts += seen
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], names=["feature", "n"])

    sizes = {row.lang: row.n for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    if not total:
        return LanguageModel([], np.zeros((FEATURES, 0), dtype=np.float32), np.zeros(0), 1.0)
    frequency = np.zeros(FEATURES)
    counted = labelled.select("text").mapInArrow(frequencies, "feature int, n long").groupBy("feature").agg(F.sum("n"))
    for feature, n in counted.collect():
        frequency[feature] = n
    rarity = np.log((1 + total) / (1 + frequency)) + 0.1

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, counts = [], []
            for _, offsets, data in text_blocks(batch.column(1)):
                starts, _, features = ngrams(offsets, data)
                for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                    own, n = np.unique(np.concatenate([f[begin:end] for f in features]), return_counts=True)
                    at.append(own.astype(np.uint16).tobytes())
                    counts.append((n / max(1, end - begin)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(at, pa.binary()), pa.array(counts, pa.binary())],
                                             names=["lang", "features", "shares"])

    rates = [(lang, min(1.0, max(sample_documents / total, LANGUAGE_DOCUMENTS / n))) for lang, n in sizes.items()]
    rates = docs.sparkSession.createDataFrame(rates, "lang string, rate double")
    place = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 40)) / float(1 << 40)
    sample = (labelled.join(F.broadcast(rates), "lang").filter(place < F.col("rate")).select("lang", "text")
              .mapInArrow(describe, "lang string, features binary, shares binary").collect())
    languages = sorted({row.lang for row in sample})
    samples = []
    for row in sample:
        at = np.frombuffer(row.features, dtype=np.uint16).astype(np.int64)
        value = np.frombuffer(row.shares, dtype=np.float32) * rarity[at] * VALUE_SCALE
        samples.append((languages.index(row.lang), np.append(at, FEATURES), np.append(value, 1.0)))
    # Every fifth text of a language is set aside, so even one with few texts is learned.
    used, aside, seen = [], [], [0] * len(languages)
    for one in samples:
        seen[one[0]] += 1
        (used if seen[one[0]] % 5 else aside).append(one)
    if len(samples) < 50:
        used = aside = samples
    weights, bias = learn(used, len(languages))
    scores = np.array([value[:-1] @ weights[at[:-1]] + bias for _, at, value in aside]).reshape(-1, len(languages))
    labels = np.array([label for label, _, _ in aside], dtype=np.int64)
    loss = {t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() if len(labels) else 0
            for t in np.geomspace(0.2, 5, 60)}
    return LanguageModel(languages, (weights * rarity[:, None]).astype(np.float32), bias, min(loss, key=loss.get))


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language.

    A null text and one without a letter get ``und`` and score 0, and so does
    every text if the model knows no language.  Input columns named like an
    added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at = docs.drop("lang_pred", "score").columns.index(text_col)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        parts = [model.predict(offsets, data) for _, offsets, data in text_blocks(batch.column(text_at))]
        best, score = (np.concatenate(x) for x in zip(*parts))
        return [pa.array(names[best], pa.string()), pa.array(score)]

    return add_columns(docs, compute, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def held_out(id_col: str = "doc_id"):
    """Condition for the quarter of all documents that models must not learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_language_model(docs.filter(~held_out()))
    return (predict_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
