"""The similarity join against a comparison of all pairs.  All texts are made up."""

import re

import numpy as np
import pytest

from lookback.llm import similarity_join
from lookback.llm.storage import read


def _expected(rows):
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label, ids = {i: i for i in sets}, sorted(i for i in sets if sets[i])
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            a, b = sets[i], sets[j]
            if 100 * min(len(a), len(b)) >= 85 * max(len(a), len(b)) and label[i] != label[j] and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def _found(docs):
    rows = similarity_join.join_similar(docs).collect()
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(out) == len(rows)
    return out


def _copies():
    """Edited copies at all distances around the limit, among texts with common passages."""
    random = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage, rows = random.choice(vocabulary, 60).tolist(), []
    for family in range(6):
        base = random.choice(vocabulary, random.integers(30, 200)).tolist()
        for _ in range(40):
            text = list(base)
            for _ in range(random.integers(0, 1 + len(base) // 25)):
                text[random.integers(len(text))] = random.choice(vocabulary)
            rows.append(" ".join(text if family % 2 else passage + text).title())
    rows += [" ".join(passage + random.choice(vocabulary, 20).tolist()) for _ in range(100)]
    rows += [None, "", " \n ", "one", "One", "one two", "a b c d", "A B C D", "long text " * 20_000, "x" * 100_000, *rows[:5]]
    return list(enumerate(rows, 7))


@pytest.mark.parametrize("members", [1024, 3])
def test_equals_all_pairs(spark, monkeypatch, members):
    monkeypatch.setattr(similarity_join, "GROUP_MEMBERS", members)
    monkeypatch.setattr(similarity_join, "GROUP_SHINGLES", 50 * members)
    rows = _copies()
    docs = spark.createDataFrame([(i, t, 0, "id") for i, t in rows], "doc_id long, text string, id int, token string")
    expected = _expected(rows)
    assert _found(docs) == expected
    assert 20 < len({c for _, c in expected.values()}) < len(rows) - 50


def test_equals_all_pairs_on_stored_documents(spark, small_dir):
    docs = read(spark, small_dir, "documents")
    assert _found(docs) == _expected([(r.doc_id, r.text) for r in docs.collect()])


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, "a b c d e")], "doc_id long, text string")
    assert sorted(map(tuple, similarity_join.join_similar(docs).collect())) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert similarity_join.join_similar(docs.limit(0)).count() == 0
