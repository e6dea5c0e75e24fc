"""Small tables that hold nulls, empty and long texts, ties, repeats and clashing names."""

from __future__ import annotations

import random

import pytest

#: Columns beside the text are named like those that operators use inside.
SCHEMA = "doc_id long, text string, row string, row_id long, fingerprint string, component long, shard int"


def prose(seed: int, words: int) -> str:
    """Made-up sentences of nonsense words."""
    rng = random.Random(seed)
    out = []
    while len(out) < words:
        n = rng.randint(6, 12)
        out += ["".join(rng.choice(["an", "er", "ti", "on", "sh", "le", "qu"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
        out[-1] += "."
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_docs(spark):
    copy = prose(1, 60)
    texts = [copy, copy, copy + " More.", None, "", "  \n ", "one", "Größe \U0001f600 ñ", prose(2, 5000), *[prose(i, 40) for i in range(3, 12)]]
    rows = [(i, t, "r", 1, "f", 2, 3) for i, t in enumerate(texts)]
    rows += [rows[0], (None, prose(50, 30), None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
