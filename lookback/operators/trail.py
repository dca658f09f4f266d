"""Transfers that pass money on from one account, step by step.

Whether an account may pass money on depends on a span of time before each transfer.  Time
is cut into windows as long as that span, so only the first and the last receipt of an
account in a window matter: a later transfer in the same window follows the first, and one
in the next window is near enough to the last.  Each step is therefore a join on account and
window with one small row per pair, however busy the account is.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback.operators.asof import LONG_MAX, LONG_MIN


def _reached(trail: DataFrame, step: int, hold_us: int) -> DataFrame:
    """Windows of accounts that receive money in ``step``.  Transfers sent later than ``after``
    or not later than ``until`` pass it on; ``old_after`` and ``old_until`` hold the same for
    the steps before."""
    def window(start: Column, after: Column, until: Column) -> Column:
        return F.struct(start.alias("window"), after.cast("long").alias("after"), until.cast("long").alias("until"))

    receipts = trail.select(F.col("dest_acct").alias("acct"), "step", F.inline(F.array(
        window(F.col("window"), F.col("at"), F.lit(LONG_MIN)),
        window(F.col("window") + hold_us, F.lit(LONG_MAX), F.col("at") + hold_us))))
    before = F.col("step") < step
    return receipts.groupBy("acct", "window").agg(
        F.min("after").alias("after"), F.max("until").alias("until"),
        F.coalesce(F.min(F.when(before, F.col("after"))), F.lit(LONG_MAX)).alias("old_after"),
        F.coalesce(F.max(F.when(before, F.col("until"))), F.lit(LONG_MIN)).alias("old_until"),
    ).where((F.col("after") < F.col("old_after")) | (F.col("until") > F.col("old_until")))


def follow(transfers: DataFrame, start_acct: str, hold_ms: int, folder: str, keep: Sequence[str] = ()) -> DataFrame:
    """``seq`` and ``step`` of every transfer on the trail of ``start_acct``: those it sent
    (step 1), and those whose sender received one on the trail before, at most ``hold_ms``
    earlier (one more than the least such step).  ``keep`` names columns to return besides.

    ``transfers`` (``seq``, ``src_acct``, ``dest_acct``, ``trx_timestamp``, none null) are
    stored under ``folder`` in buckets of account and window, so they are shuffled once and
    not with every step.  Each step is written there too; the trail ends with the first step
    that finds nothing.
    """
    spark, hold_us = transfers.sparkSession, 1000 * hold_ms
    at = F.unix_micros("trx_timestamp")
    columns = list(dict.fromkeys(["seq", "src_acct", "dest_acct", *keep]))
    timed = transfers.select(*columns, at.alias("at"), (at - F.pmod(at, F.lit(hold_us))).alias("window"))
    partitions, table = "spark.sql.shuffle.partitions", f"transfers_{uuid.uuid4().hex}"
    before = spark.conf.get(partitions)
    buckets = min(int(before), 8 * spark.sparkContext.defaultParallelism)
    # Spark shuffles stored buckets again if they are fewer than its shuffle partitions.
    spark.conf.set(partitions, str(buckets))
    try:
        (timed.repartition(buckets, "src_acct", "window").write.bucketBy(buckets, "src_acct", "window")
         .option("path", f"{folder}/transfers").saveAsTable(table))
        steps = _follow(spark.table(table), start_acct, hold_us, f"{folder}/steps")
    finally:
        spark.conf.set(partitions, before)
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # The name alone; the files belong to the folder.
    return steps.select("seq", *[c for c in columns[1:] if c in keep], F.col("step").cast("int").alias("step"))


def _follow(timed: DataFrame, start_acct: str, hold_us: int, folder: str) -> DataFrame:
    """The stored steps of the trail through ``timed``."""
    spark = timed.sparkSession
    from_start = F.col("src_acct") == start_acct
    found, others, step = timed.where(from_start), timed.where(~from_start), 1
    while True:
        found.select(timed.columns).write.parquet(f"{folder}/step={step}")
        trail = spark.read.parquet(folder)
        if trail.where(F.col("step") == step).isEmpty():
            return trail
        reached = _reached(trail, step, hold_us).withColumnRenamed("acct", "src_acct")
        now = (F.col("at") > F.col("after")) | (F.col("at") <= F.col("until"))
        earlier = (F.col("at") > F.col("old_after")) | (F.col("at") <= F.col("old_until"))
        found, step = others.join(reached, ["src_acct", "window"]).where(now & ~earlier), step + 1
