"""Exact duplicates against grouping the whole texts in Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightlake.llm import exact_dedup


def _lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts(words):
    rng = random.Random(3)
    long = " ".join(rng.choices(words, k=2000))
    rows = ["Straße ÄÖ", "STRASSE äö", "STRAßE ÄÖ", "straße ÄÖ", None, "", " ", long, long.upper(), long + "x", long[:-1] + "X", "İI", "İi"]
    rows += [rng.choice(["hot text", "Hot Text", "HOT TEXT"]) for _ in range(400)]
    return rows + [" ".join(rng.choices(words, k=rng.randint(1, 3))) for _ in range(400)]


@pytest.mark.parametrize("bound", [exact_dedup.BROADCAST_GROUPS, 0])
def test_equal_texts_keep_the_largest_id(spark, texts, monkeypatch, bound):
    monkeypatch.setattr(exact_dedup, "BROADCAST_GROUPS", bound)
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[_lower(text)].append(k)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {k: (max(own), len(own), k == max(own)) for own in groups.values() for k in own}


def test_only_a_to_z_is_lowered(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = docs.select("text", exact_dedup.normalised(F.col("text")).alias("low")).collect()
    assert all(r.low == _lower(r.text) for r in rows)


def test_odd_rows(spark, odd_docs):
    found = exact_dedup.exact_duplicates(odd_docs, keep=["digest", "lang"])
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "digest", "lang"]
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()}
    assert found.count() == odd_docs.count()
    assert {(1, 2, 2, False), (2, 2, 2, True), (6, 6, 2, True), (None, None, 1, True)} <= rows
    assert exact_dedup.exact_duplicates(odd_docs.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, "a"), (None, "A"), (4, "a")], "doc_id long, text string")
    assert sorted(r.kept for r in exact_dedup.exact_duplicates(nameless).collect()) == [False, False, True]
