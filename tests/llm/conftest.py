"""Small made-up texts shared by the tests of the text operators."""

from __future__ import annotations

import os
import random

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH")])
)


@pytest.fixture(scope="session")
def words() -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(3000)]


ODD_ROWS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "x"), (5, "word " * 4000), (6, "Tie tie TIE"), (6, "Tie tie TIE"),
    (None, "no id here"), (8, "é ü 日本語 😀   a  b\r\n\n c"), (9, "a" * 30_000),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, a repeated row, and columns named like the operators' own."""
    rows = [(i, text, "s", "l", 0, "b", "h") for i, text in ODD_ROWS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string, score int, bands string, digest string"
    )
