"""Reports on the typed transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookback.operators import feed_quality
from lookback.sources.tables import transactions


def redelivered_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions the capture feed delivered more than once."""
    return feed_quality.redelivered_transactions(transactions(spark, base_dir))


def capture_lag_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily approximate percentiles of capture lag per transaction type."""
    return feed_quality.capture_lag_percentiles(transactions(spark, base_dir))
