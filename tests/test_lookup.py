from pyspark.sql import functions as F
from lookback.operators.lookup import enrich, resolve_lookups
from tests.fixtures import build_case_tables


def test_join_cases_through_both_lookups(spark):
    trx, cust, expected = build_case_tables(spark)
    got = {r.seq: r for r in resolve_lookups(trx, cust).select(
        "seq", F.col("src_version.cif").alias("cif"), F.col("src_version.name").alias("src_name"),
        F.col("dest_version.name").alias("dest_name"), "emitted_ms").collect()}
    assert len(got) == len(expected)
    for seq, case, src_name, dest_name, emitted in expected:
        row = got[seq]
        assert (row.src_name, row.dest_name, row.emitted_ms) == (src_name, dest_name, emitted), case
        if src_name is not None:
            assert row.cif.endswith("010"), case


def test_bucket_width_does_not_change_results(spark):
    trx, cust, _ = build_case_tables(spark)
    cols = ["seq", "cif", "src_name", "dest_name"]
    base = sorted(enrich(trx, cust).select(cols).collect())
    for width in (1, 7, 5_000, 10_000_000):
        assert sorted(enrich(trx, cust, bucket_ms=width).select(cols).collect()) == base
