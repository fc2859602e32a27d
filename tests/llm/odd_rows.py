"""Made-up documents with the cases that tables in the wild hold."""

from __future__ import annotations

import random

VOCABULARY = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru", "sa", "tü", "vo") for b in ("ra", "shi", "ten", "", "q,", "X")]


def prose(words: int, seed: int) -> str:
    """Random words on lines of about ten."""
    draw = random.Random(seed)
    return "".join(draw.choice(VOCABULARY) + ("\n" if draw.random() < 0.1 else " ") for _ in range(words))


def documents(spark, extra: list = (), partitions: int = 3):
    """Nulls, empty and very long texts, ties, repeated rows, and columns with clashing names."""
    shared = prose(80, 1)
    rows = [
        (1, shared), (2, shared), (2, shared), (3, shared.upper()), (4, None), (5, ""), (6, " \n\t "),
        (7, "one"), (8, "ONE"), (None, shared), (None, None), (9, prose(40, 2) + shared + prose(30, 3)),
        (10, shared + prose(15, 4)), (11, "x" * 5000 + " " + shared), (12, "la " * 400), (13, prose(20_000, 5)),
        (14, prose(20_000, 5) + " end"), (15, "é # $ | <b>\n\nsame line here\nsame line here\n"), (16, shared + " "),
        *extra,
    ]
    rows = [(i, t, "en" if (i or 0) % 2 else None, "s", len(t or ""), 1.5, "x", 0, "q", i, t, "g") for i, t in rows]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, "
              "component_id string, block int, quality_score string, kept_id bigint, kept_text string, gone string").repartition(partitions)


def empty(spark):
    return documents(spark).limit(0)
