"""Hard negatives against a brute-force version on small random vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lookback.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def _expected(rows):
    usable = [(i, np.floor(256 * np.array(v, "float32").astype(float)).astype(np.int64), label) for i, v, label, _ in rows
              if None not in (i, v, label) and None not in v and np.isfinite(v).all()]
    out = set()
    for a, x, label in usable:
        if a % 100:
            continue
        scored = [(-int(x @ y), i, other == label) for i, y, other in usable if i != a and len(x) == len(y)]
        for p, positive, _ in sorted(s for s in scored if s[2])[:5]:
            inside = sorted(s for s in scored if not s[2] and 30 * -p <= 100 * -s[0] <= 90 * -p)[:10]
            out |= {(a, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(inside)}
    return out


@pytest.mark.parametrize("anchors_at_once", [4096, 3])
def test_equals_brute_force(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", anchors_at_once)
    random = np.random.default_rng(5)
    centres = random.standard_normal((6, 24))
    rows = []
    for i in range(1500):
        v = centres[i % 6] + random.standard_normal(24)
        rows.append((i, np.round(v / np.linalg.norm(v), 2).tolist(), i % 6 if i % 5 else (i + 1) % 6, 0.0))  # rounded: ties
    rows += [(2000 + i, rows[0][1], i % 2, 0.0) for i in range(300)]  # one vector many times
    rows += [(3000, None, 1, 0.0), (3100, [float("nan")] * 24, 1, 0.0), (3200, [None] * 24, 1, 0.0), (3300, rows[1][1], None, 0.0),
             (3400, [0.0] * 24, 2, 0.0), (3500, [1.0, 2.0], 1, 0.0), (3501, [1.5, 2.0], 1, 0.0), (3502, [0.5, 1.0], 2, 0.0),
             (None, rows[1][1], 1, 0.0), (3600, [], 1, 0.0)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).collect()
    assert {tuple(r) for r in found} == _expected(rows) and len(found) == len(_expected(rows)) > 500


def test_tables_without_rows_or_anchors(spark):
    one = spark.createDataFrame([(1, [1.0], 1, 0.0)], SCHEMA)
    assert hard_negatives.mine(one, F.col("vec_id") == 0).count() == 0
    assert hard_negatives.mine(one.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(one, F.lit(True)).count() == 0
