"""The as-of operator against a brute-force search on random inputs."""

import random

from pyspark.sql import functions as F

from lookback.operators.asof import LONG_MAX, LONG_MIN, asof_last


def _brute(versions, key, t, o1):
    best = None
    for k, vt, vo1, value in versions:
        if k == key and (vt, vo1) <= (t, o1):
            if best is None or (vt, vo1) > best[0]:
                best = ((vt, vo1), value)
    return best[1] if best else None


def test_asof_matches_brute_force(spark):
    rng = random.Random(7)
    versions, probes = [], []
    keys = ["a", "b", "c", "d", None]
    for i in range(400):
        versions.append((rng.choice(keys), rng.randint(-50, 5000), i, f"v{i}"))
    for j in range(600):
        # probes either after every version of the same time or before them
        probes.append((j, rng.choice(keys), rng.randint(-60, 5100),
                       rng.choice([LONG_MAX, LONG_MIN, rng.randint(0, 400)])))
    vdf = spark.createDataFrame(versions, "_k string, _t long, _o1 long, v string") \
        .withColumn("_o2", F.lit(0).cast("long"))
    pdf = spark.createDataFrame(probes, "pid long, _k string, _t long, _o1 long") \
        .withColumn("_o2", F.lit(0).cast("long"))
    for width in (1, 37, 1000, 100000):
        got = {r.pid: r.v for r in asof_last(pdf, vdf, key="_k", value="v", bucket_ms=width)
               .select("pid", "v").collect()}
        assert len(got) == len(probes)
        for pid, key, t, o1 in probes:
            want = None if key is None else _brute(
                [v for v in versions if v[0] is not None], key, t, o1)
            assert got[pid] == want, (width, pid, key, t, o1)


def test_later_versions_match_brute_force(spark):
    """Also across the edges of buckets, with equal times and whichever keys count as busy."""
    rng = random.Random(11)
    keys = ["a", "b", "c", None]
    versions = [(rng.choice(keys), rng.randint(-50, 5000) // 3 * 3, i, f"v{i}") for i in range(300)]
    probes = [(j, rng.choice(keys), rng.randint(-60, 5100)) for j in range(600)]
    vdf = spark.createDataFrame(versions, "_k string, _t long, _o1 long, v string").withColumn("_o2", F.lit(0).cast("long"))
    pdf = spark.createDataFrame(probes, "pid long, _k string, _t long").withColumns(
        {"_o1": F.lit(LONG_MAX), "_o2": F.lit(LONG_MAX)})
    known = [v for v in versions if v[0] is not None]
    for width, within, busy in ((7, 20, None), (100, 30, ["a"]), (100_000, 9, []), (50, 50, ["a", "b", "c"])):
        got = {r.pid: (r.v, r.later) for r in asof_last(
            pdf, vdf, key="_k", value="v", bucket_ms=width, busy=busy, within_ms=within).select("pid", "v", "later").collect()}
        assert len(got) == len(probes) and any(later for _, later in got.values())
        for pid, key, t in probes:
            now, then = _brute(known, key, t, LONG_MAX), _brute(known, key, t + within, LONG_MAX)
            assert got[pid] == (now, None if then == now else then), (width, pid, key, t)


def test_rows_looked_up_a_fixed_time_back_match_brute_force(spark):
    rng = random.Random(13)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randint(-300, 3000)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, _k string, _t long").withColumn("_o2", F.lit(0).cast("long"))
    versions = df.select("_k", "_t", F.col("id").alias("_o1"), "_o2", F.col("id").alias("v"))
    known = [(k, t, i, i) for i, k, t in rows if k is not None]
    for width, lag in ((10, 10), (10, 200), (100, 400), (50, 0)):
        probes = df.select("id", "_k", (F.col("_t") - lag).alias("_t"), F.lit(LONG_MAX).alias("_o1"), F.lit(LONG_MAX).alias("_o2"))
        got = asof_last(probes, versions, key="_k", value="v", bucket_ms=width, lag_ms=lag).select("id", "v").collect()
        assert sorted(map(tuple, got)) == [(i, _brute(known, k, t - lag, LONG_MAX)) for i, k, t in rows]
