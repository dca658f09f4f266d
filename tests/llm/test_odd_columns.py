"""Operators and the whole pipeline on tables with clashing column names, no labels or no rows.

All texts and credentials here are made up for the tests."""

import random

import pytest

import corpus_pipeline
from lookback.llm import credentials, quality

WORDS = ("river heron village evening bell water stone light garden window paper market winter summer "
         "bread letter music forest bridge corner").split()
TAKEN = ["_text", "_words", "_found", "_votes", "_k1", "__text", "secrets_", "chunk"]


def _text(seed):
    draw = random.Random(seed)
    return " ".join(" ".join(draw.choices(WORDS, k=9)).capitalize() + "." for _ in range(12))


@pytest.fixture(scope="module")
def documents(spark):
    texts = [(i, _text(i)) for i in range(20)] + [(20, _text(3)), (21, None), (22, ""), (23, "##$$ " * 50),
                                                  (24, _text(24) + ' password: "hunter2hunter2"')]
    rows = [(i, t, None, "made up", len(t or ""), *[f"{name} of {i}" for name in TAKEN]) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{name} string" for name in TAKEN))


def test_clashing_columns_are_carried(documents):
    for result in (quality.judge(documents), credentials.scan(documents)):
        rows = result.collect()
        assert len(rows) == 25
        assert all(r[name] == f"{name} of {r.doc_id}" for r in rows for name in TAKEN)


def test_pipeline_without_language_labels(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {*range(20), 24}


def test_pipeline_without_documents(spark, documents, tmp_path):
    documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("shift", [0, 1, 240, 255, 511])
def test_links_depend_on_distance_only(spark, shift):
    """Every weak part is reported exactly if a complementary one begins within the scope."""
    draw = random.Random(7)
    parts = [("login", "user=maria99"), ("key", "Ab1+" * 10), ("address", "redis://cache.invalid")]
    text, placed = "." * shift, []
    for _ in range(60):
        kind, value = draw.choice(parts)
        text += " " * draw.choice([1, 90, 300, 470, 700])
        placed.append((kind, len(text), len(text) + len(value)))
        text += value
    expected = [p for p in placed if any((p[0] == "key") != (q[0] == "key") and abs(p[1] - q[1]) <= credentials.SCOPE
                                         for q in placed)]
    found = credentials.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().secrets
    assert 0 < len(expected) < len(placed)
    assert [(s.kind, s.start, s.end) for s in found] == expected
