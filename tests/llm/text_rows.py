"""Fixtures of the text operators' tests: small tables of documents."""

from __future__ import annotations

import random

import pytest

from capcost.session import ensure_importable


@pytest.fixture(scope="session", autouse=True)
def importable(spark):
    ensure_importable(spark)


def prose(seed: int, words: int) -> list[str]:
    """Made-up words, different for every seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(words)]


@pytest.fixture(scope="session")
def document_rows() -> list[tuple]:
    """Made-up documents: copies, near copies, a shared passage, odd and empty texts, repeated rows."""
    base, passage = prose(1, 120), prose(2, 60)
    edited = [*base[:60], "changed", *base[61:]]
    rows = [(i, " ".join(prose(100 + i, 80))) for i in range(20)]
    rows += [(30, " ".join(base)), (31, " ".join(base).upper()), (32, " ".join(edited)), (33, "\n".join(base))]
    rows += [(40 + i, " ".join(prose(200 + i, 70) + passage + prose(300 + i, 40))) for i in range(3)]
    rows += [(50, None), (51, ""), (52, " \n\t "), (53, "one two"), (54, "One  two"), (55, "é" * 3000), (56, "x " * 5000)]
    return [*rows, rows[0], (None, " ".join(base)), (None, None)]


@pytest.fixture(scope="session")
def documents(spark, document_rows):
    """The rows with columns whose names operators use themselves."""
    rows = [(*row, 1, "x") for row in document_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id int, kept string")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
