"""Small made-up document tables for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, N_WORDS string"


def words(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Texts that are null, empty, blank, very long, repeated, periodic and not ASCII; columns with clashing names."""
    shared, long = words(60, 1), words(40_000, 2)
    texts = [None, "", " \t\n", shared, f"{words(30, 3)} {shared} {words(30, 4)}", shared + "\n" + words(25, 5),
             long, "x" + long[1000:90_000], "a " * 200, "é" * 300, "ü " + "é" * 300, "A b  C\x0bd", "one", shared.upper(),
             "😀 " + shared, words(19, 6), words(20, 7), words(20, 7)]
    rows = [(i * 3 % 19, text, "en", "s", "kept out") for i, text in enumerate(texts)]
    return [*rows, rows[4], (None, shared, None, None, None), (None, None, None, None, None)]


def frame(spark, rows=None):
    return spark.createDataFrame(odd_rows() if rows is None else rows, SCHEMA).repartition(3)
