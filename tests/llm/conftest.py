"""Small document tables with the rows that real corpora hold now and then."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, ids string, kept int, label int"
_WORDS = "time year people way day man thing woman life child world school state family student group".split()


def prose(seed: int, words: int) -> str:
    """Made-up text for the tests."""
    rng = random.Random(seed)
    text = " ".join(rng.choice(_WORDS) + rng.choice(["", "s", "ly", "ing"]) for _ in range(words))
    return text.replace("years ", "years.\n")


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, long ones, equal ones, one long word and mixed scripts."""
    long = prose(1, 30_000)
    return [
        None,
        "",
        " \n\t ",
        "word",
        prose(2, 300),
        prose(2, 300),
        long,
        "x" * 50_000,
        "Ünï cödé 中文 текст 🙂   é   don't  STOP\r\n\r\n42% ▁",
        None,
        "...",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [
        (i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s{i % 2}", None, "clash", 1, 2)
        for i, t in enumerate(odd_texts)
    ]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
