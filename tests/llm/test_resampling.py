"""Resampling against a plain Python version.  All texts are made up."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lookback.llm import resampling

WORDS = "river stone évident market 2024 quiet lantern 漢字 harvest theory x".split()


def _texts(n, seed, favoured=()):
    random = np.random.default_rng(seed)
    texts = [" ".join(random.choice([*WORDS, *favoured * 4], random.integers(1, 60))) for _ in range(n)]
    return [t.title() if i % 5 == 0 else t.replace(" ", ", ", 2) for i, t in enumerate(texts)]


def _runs(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _expected(docs, target):
    def counts(texts):
        return Counter(zlib.crc32(r.encode()) % 10000 for t in texts for r in _runs(t)[1])
    source, aim = counts(t for _, t in docs), counts(target)
    all_source, all_aim = sum(source.values()), sum(aim.values())
    out = {}
    for i, text in docs:
        n, runs = _runs(text)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * (all_source + 10000) / ((source[b] + 1) * (all_aim + 10000))))
                 for b in (zlib.crc32(r.encode()) % 10000 for r in runs)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [n, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    order = sorted((i for i, x in out.items() if x[0] >= 20), key=lambda i: (-out[i][3], i))
    ranks = {i: k + 1 for k, i in enumerate(order[:25 * len(order) // 100])}
    return {i: (*x[1:], ranks.get(i)) for i, x in out.items()}


def test_equals_plain_python(spark):
    texts = [*_texts(400, 1), *_texts(100, 2, ("lantern", "theory")), None, "", " .. ", "w" * 5000 + " end", "long words " * 9000]
    docs = list(enumerate(texts))
    target = [*_texts(30, 3, ("lantern", "theory")), None]
    rows = [(i, t, i, 1.0) for i, t in docs]
    table = spark.createDataFrame(rows, "doc_id long, text string, rank long, score double")  # clashing extra columns
    found = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _expected(docs, target) and len(found) == len(docs)
    assert found[0].__fields__ == ["doc_id", "n_features", "weight", "score", "rank"]


def test_rows_without_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, PROSE := "a b c d " * 9), (1, PROSE), (None, PROSE), (2, PROSE), (3, PROSE), (4, PROSE)],
                                 "doc_id long, text string")
    target = docs.select("text")
    rows = resampling.resample(docs, target, percent=60).collect()
    assert len(rows) == 6 and sorted(r.rank for r in rows if r.rank) == [1, 2, 3]
    assert all(r.score is None and r.rank is None for r in rows if r.doc_id is None)
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == 6


@pytest.mark.parametrize("values", [range(3000), [5] * 3000, [0] * 2900 + list(range(100))])
@pytest.mark.parametrize("bracket", [1e-9, 0.002])
def test_cutoff_is_exact_whatever_the_bracket(spark, values, bracket):
    scored = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "score long, doc_id long")
    order = sorted((-v, i) for i, v in enumerate(values))
    for wanted in (1, 700, 3000):
        v, i = order[wanted - 1]
        assert resampling.cutoff(scored, wanted, 3000, bracket) == (-v, i)


def test_long_and_short_words_have_the_right_checksum():
    counter = resampling.RunCounter(1 << 31)
    text = " ".join(["é" * n for n in (1, 20, 24, 25, 400)] + ["Ab9"] * 3)
    (_, n, found, _), = counter.runs(pa.array([text]))
    assert n.tolist() == [8]
    assert found.tolist() == [zlib.crc32(r.encode()) % (1 << 31) for r in _runs(text)[1]]
