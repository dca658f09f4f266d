"""Rows that share a key, or have none, must not meet in one task."""

import pytest
from pyspark.sql import functions as F
from lookback.operators.lookup import lookup_outcomes
from lookback.plans import enrichment

ROWS = 4_000


@pytest.fixture
def plain_shuffles(spark):
    """Eight shuffle partitions that stay as they are."""
    held = {"spark.sql.shuffle.partitions": "8", "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in held}
    for key, value in held.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _feeds(spark):
    """Transactions of one hour, half from one account and most without a receiver."""
    seq = F.col("id")
    trx = spark.range(ROWS).select(
        seq.alias("seq"), (1_772_409_600_000 + seq).alias("arrival_ms"),
        F.when(seq % 2 == 0, F.lit("busy")).otherwise(F.concat(F.lit("a"), seq)).alias("src_acct"),
        F.when(seq % 10 == 0, F.concat(F.lit("a"), seq + 1)).alias("dest_acct"), F.lit("TRANSFER").alias("trx_type"),
        F.lit(1.0).alias("amount"), F.timestamp_seconds(F.lit(1_772_409_600)).alias("trx_timestamp"))
    accounts = trx.select(F.col("src_acct").alias("acct_number")).distinct()
    cust = accounts.select(
        F.xxhash64("acct_number").alias("seq"), F.lit(1_772_409_000_000).alias("arrival_ms"), F.lit("c").alias("op"),
        F.col("acct_number").alias("cif"), "acct_number", F.lit("A").alias("first_name"), F.lit("B").alias("last_name"),
        F.lit("C").alias("city"))
    return trx, cust


def _largest_part(df):
    counts = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert sum(r["count"] for r in counts) >= ROWS
    return max(r["count"] for r in counts) / sum(r["count"] for r in counts)


@pytest.mark.parametrize("job", [lookup_outcomes])
def test_lookups_deal_out_busy_and_missing_accounts(spark, plain_shuffles, job):
    assert _largest_part(job(*_feeds(spark))) < 0.3


def test_accounts_of_one_hour_do_not_meet_in_one_task(spark, plain_shuffles, tmp_path):
    trx, cust = _feeds(spark)
    trx = trx.withColumn("dest_acct", F.concat(F.lit("b"), "seq"))
    trx.write.parquet(f"{tmp_path}/trx_rows.parquet")
    cust.write.parquet(f"{tmp_path}/customer_versions.parquet")
    assert _largest_part(enrichment.busy_account_profile(spark, str(tmp_path))) < 0.3
