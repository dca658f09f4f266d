"""Customer-state jobs over ``customer_versions`` (and ``trx_rows`` for arrival lag)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookback.operators import customers as ops
from lookback.session import work_dir
from lookback.sources.tables import customer_changes, transactions

# 2026-03-05 12:00 UTC, the default instant of the point-in-time view.
DEFAULT_AS_OF_MS = 1_772_712_000_000


def customer_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current customer row per account number as the lookups keep it."""
    return ops.latest_by_account(customer_changes(spark, base_dir))


def customer_as_of(spark: SparkSession, base_dir: str,
                   as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Customer row per account number as the lookups saw it at ``as_of_ms``."""
    return ops.latest_by_account(customer_changes(spark, base_dir), as_of_ms=as_of_ms)


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each account's customer versions."""
    return ops.validity_intervals(customer_changes(spark, base_dir))


def customer_table_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mirror the customers table by merging the change log into it, deletes applied.

    The mirror is a parquet table under the shared checkpoint folder; its live rows are
    returned.
    """
    path = work_dir(spark, "customer-mirror")
    ops.merge_into_mirror(ops.empty_mirror(spark), customer_changes(spark, base_dir)).write.parquet(path)
    return ops.live_mirror_rows(spark.read.parquet(path))


def account_number_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers who moved to a new account number; old numbers still resolve."""
    return ops.account_number_changes(customer_changes(spark, base_dir))


def customer_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after an account's first use its customer record arrived."""
    return ops.customer_arrival_lag(transactions(spark, base_dir),
                                    customer_changes(spark, base_dir))
