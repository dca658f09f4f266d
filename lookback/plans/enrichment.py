"""Enrichment jobs over the typed feeds: the flagship enrichment, each lookup on its
own, and the reports built from lookup outcomes.

Each job takes ``(spark, base_dir)``, reads ``trx_rows`` and ``customer_versions``
from ``base_dir`` and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.functions.columns import timestamp_to_ms, utc_day, utc_hour
from lookback.operators import corrections
from lookback.operators.asof import LONG_MIN, asof_last, next_in_key
from lookback.operators.lookup import (DEFAULT_GRACE_MS, DEFERRED, IMMEDIATE, UNMATCHED,
                                       enrich, lookup_outcomes, resolve_lookups, side_lookups)
from lookback.session import work_dir
from lookback.sources.tables import customer_changes, transactions

ENRICHED_COLUMNS = ["seq", "src_acct", "dest_acct", "trx_type", "amount", "cif", "src_name",
                    "dest_name", "trx_timestamp"]


def _resolved(spark: SparkSession, base_dir: str, grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    return resolve_lookups(transactions(spark, base_dir), customer_changes(spark, base_dir),
                           grace_ms=grace_ms)


def _outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup_outcomes(transactions(spark, base_dir), customer_changes(spark, base_dir))


def enrich_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction with the sender's ``cif`` and name and the receiver's name,
    from the customer version known on arrival or within the five-second wait."""
    return enrich(transactions(spark, base_dir), customer_changes(spark, base_dir)) \
        .select(*ENRICHED_COLUMNS)


def enrich_with_grace(spark: SparkSession, base_dir: str, grace_ms: int = 60_000) -> DataFrame:
    """The same enrichment with a chosen wait; longer waits match more late
    customers at the cost of latency, ``0`` never waits."""
    return enrich(transactions(spark, base_dir), customer_changes(spark, base_dir),
                  grace_ms=grace_ms).select(*ENRICHED_COLUMNS)


def sender_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first lookup alone: sender ``cif`` and name, the outcome and the time the
    row leaves the lookup.  No receiver is looked up."""
    senders = transactions(spark, base_dir).select(
        "seq", "arrival_ms", "src_acct", F.lit(None).cast("string").alias("dest_acct"))
    return resolve_lookups(senders, customer_changes(spark, base_dir)).select(
        "seq", "src_acct", F.col("src_version.cif").alias("cif"),
        F.col("src_version.name").alias("src_name"), "src_match", "src_leave_ms")


def receiver_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The second lookup: receiver name, looked up when the row leaves the first
    lookup and sharing its deadline."""
    return _resolved(spark, base_dir).select(
        "seq", "dest_acct", F.col("dest_version.name").alias("dest_name"), "dest_match",
        "emitted_ms")


def null_destination_bypass(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions without a receiver: they leave the second lookup the moment they
    leave the first, with no receiver name."""
    return (_outcomes(spark, base_dir).where(F.col("dest_acct").isNull())
            .select("seq", "src_leave_ms", "emitted_ms", F.lit(None).cast("string").alias("dest_name")))


def late_customer_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups that found no customer at their start but one by the deadline, with
    the version current at the deadline."""
    sides = side_lookups(_resolved(spark, base_dir), extra=["seq", "arrival_ms", "deadline_ms"])
    return (sides.where(F.col("outcome") == DEFERRED)
            .select("seq", "side", "acct", F.col("arrival_ms").cast("long").alias("arrival_ms"),
                    "deadline_ms",
                    F.col("version.version_o1").alias("version_seq"),
                    F.col("version.version_ms").alias("version_ms"),
                    F.col("version.name").alias("name")))


def unmatched_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups whose account had no customer version by the deadline."""
    sides = side_lookups(_outcomes(spark, base_dir), extra=["seq", "arrival_ms", "deadline_ms"])
    return (sides.where(F.col("outcome") == UNMATCHED)
            .select("seq", "side", "acct", F.col("arrival_ms").cast("long").alias("arrival_ms"),
                    "deadline_ms"))


def match_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly counts of lookup outcomes per side."""
    sides = side_lookups(_outcomes(spark, base_dir), extra=["arrival_ms"])
    return (sides.groupBy(utc_hour("arrival_ms").alias("hour"), "side",
                          F.col("outcome"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("hour", "side", "outcome", "n"))


def unmatched_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts whose transactions left without customer data, and whether a
    customer ever appeared for them."""
    sides = side_lookups(_outcomes(spark, base_dir), extra=["arrival_ms"])
    per_account = (sides.where((F.col("outcome") == UNMATCHED) & F.col("acct").isNotNull())
                   .groupBy("acct", "side")
                   .agg(F.count(F.lit(1)).alias("n_unmatched"),
                        F.min(F.col("arrival_ms").cast("long")).alias("first_arrival_ms")))
    known = (customer_changes(spark, base_dir)
             .where((F.col("op") != "d") & F.col("acct_number").isNotNull())
             .select(F.col("acct_number").alias("acct")).distinct()
             .withColumn("known_ever", F.lit(True)))
    return (per_account.join(known, "acct", "left")
            .select("acct", "side", "n_unmatched", "first_arrival_ms",
                    F.coalesce(F.col("known_ever"), F.lit(False)).alias("known_ever")))


def deleted_customer_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched rows that used customer data already deleted at the source.

    A found version ``v`` was deleted before the lookup time when the first delete of
    the account after ``v`` (in arrival, then feed order) arrived by then.  The
    version preceding each delete comes from the as-of operator; the first delete
    after each version is an aggregate with one row per deleted version; lookups
    join it on (account, version), which adaptive execution broadcasts or splits, so a busy
    account's lookups are never gathered in one task.
    """
    changes = customer_changes(spark, base_dir)
    deletes = (changes.where((F.col("op") == "d") & F.col("acct_number").isNotNull())
               .select(F.col("acct_number").alias("_k"), F.col("arrival_ms").alias("_t"),
                       F.col("seq").alias("_o1"), F.lit(LONG_MIN).alias("_o2"),
                       F.col("arrival_ms").alias("delete_ms"), F.col("seq").alias("delete_seq")))
    versions = (changes.where((F.col("op") != "d") & F.col("acct_number").isNotNull())
                .select(F.col("acct_number").alias("_k"), F.col("arrival_ms").alias("_t"),
                        F.col("seq").alias("_o1"), F.lit(0).cast("long").alias("_o2"),
                        F.col("seq").alias("_vseq")))
    first_delete = (asof_last(deletes, versions, key="_k", value="_vseq")
                    .where(F.col("_vseq").isNotNull())
                    .groupBy(F.col("_k").alias("acct"), F.col("_vseq").alias("version_seq"))
                    .agg(F.min(F.struct("delete_ms", "delete_seq")).alias("_first")))

    sides = side_lookups(_resolved(spark, base_dir), extra=["seq", "deadline_ms"])
    used = (sides.where(F.col("outcome").isin(IMMEDIATE, DEFERRED))
            .select("seq", "side", "acct",
                    F.col("version.version_o1").alias("version_seq"),
                    F.when(F.col("outcome") == IMMEDIATE, F.col("start_ms"))
                    .otherwise(F.col("deadline_ms")).alias("lookup_ms")))
    return (used.join(first_delete, ["acct", "version_seq"])
            .where(F.col("_first.delete_ms") <= F.col("lookup_ms"))
            .select("seq", "side", "acct", F.col("_first.delete_ms").alias("delete_ms")))


def source_wait_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Waiting transactions that a single waiting slot per sender account would lose:
    another transaction of the same sender starts waiting within the grace time."""
    waiting = (_outcomes(spark, base_dir)
               .where(F.col("src_match").isin(DEFERRED, UNMATCHED))
               .select("seq", "src_acct", F.col("arrival_ms").cast("long").alias("arrival_ms")))
    nxt = next_in_key(waiting, key="src_acct", time="arrival_ms", order="seq",
                      carry=["seq", "arrival_ms"])
    return (nxt.where(F.col("next.arrival_ms") < F.col("arrival_ms") + DEFAULT_GRACE_MS)
            .select("seq", "src_acct", "arrival_ms", F.col("next.seq").alias("overwritten_by")))


def destination_wait_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions waiting for a receiver that a single waiting slot per receiving
    account would lose: the next row to wait for the same receiver starts before
    this one's deadline."""
    waiting = (_outcomes(spark, base_dir)
               .where(F.col("dest_match").isin(DEFERRED, UNMATCHED))
               .select("seq", "dest_acct", F.col("src_leave_ms").alias("wait_start_ms"),
                       "deadline_ms"))
    nxt = next_in_key(waiting, key="dest_acct", time="wait_start_ms", order="seq",
                      carry=["seq", "wait_start_ms"])
    return (nxt.where(F.col("next.wait_start_ms") < F.col("deadline_ms"))
            .select("seq", "dest_acct", "wait_start_ms",
                    F.col("next.seq").alias("overwritten_by")))


GRACE_CANDIDATES_MS = (1_000, 5_000, 30_000, 60_000)


def grace_sensitivity(spark: SparkSession, base_dir: str,
                      candidates_ms=GRACE_CANDIDATES_MS) -> DataFrame:
    """Per UTC hour of arrival, the sender lookups that found no customer on arrival
    (``n_waiting``) and how many would match with each candidate wait, to choose the
    wait from the feed rather than by guess.

    A lookup waits exactly when its account's first customer version arrived after
    the transaction (or never), so the first version it could match is that first
    version: one aggregate per account answers every candidate wait at once.
    """
    born = (customer_changes(spark, base_dir)
            .where((F.col("op") != "d") & F.col("acct_number").isNotNull())
            .groupBy(F.col("acct_number").alias("src_acct"))
            .agg(F.min("arrival_ms").alias("first_version_ms")))
    trx = transactions(spark, base_dir).where(F.col("src_acct").isNotNull()) \
        .select("src_acct", "arrival_ms")
    waiting = (trx.join(born, "src_acct", "left")
               .where(F.col("first_version_ms").isNull()
                      | (F.col("first_version_ms") > F.col("arrival_ms"))))
    lag = F.col("first_version_ms") - F.col("arrival_ms")
    counts = [F.count(F.when(lag <= g, True)).alias(f"matched_within_{g // 1000}s")
              for g in candidates_ms]
    return (waiting.groupBy(utc_hour("arrival_ms").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_waiting"), *counts,
                 F.count(F.when(F.col("first_version_ms").isNull(), True)).alias("never_known")))


def busy_account_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, side and UTC hour of arrival: transactions, those whose lookup found no
    customer when it started, and the account's share of that side's traffic, to size the
    lookups' time buckets and find accounts that dominate a partition."""
    sides = side_lookups(_outcomes(spark, base_dir), extra=["arrival_ms"]).where(F.col("acct").isNotNull())
    waited = F.col("outcome").isin(DEFERRED, UNMATCHED)
    counts = (sides.groupBy("acct", "side", utc_hour("arrival_ms").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n_trx"), F.count(F.when(waited, True)).alias("n_waiting")))
    totals = counts.groupBy("side", "hour").agg(F.sum("n_trx").alias("_all"))
    # One row per side and hour.  Joined by key, all accounts of an hour would meet in one task.
    return counts.join(F.broadcast(totals), ["side", "hour"]).select(
        "acct", "side", "hour", "n_trx", "n_waiting", (F.col("n_trx") / F.col("_all")).alias("share"))


def unmatched_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the enriched table again with customers that arrived after the deadline, and
    return the transactions that this completed."""
    folder = work_dir(spark, "repaired")
    corrections.repair_unmatched(transactions(spark, base_dir), customer_changes(spark, base_dir)) \
        .write.parquet(folder)
    return (spark.read.parquet(folder).where(F.col("src_repaired") | F.col("dest_repaired"))
            .select("seq", "cif", "src_name", "dest_name", "src_repaired", "dest_repaired", "repaired_ms"))


def customer_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the enriched table without ids and names of customers deleted at the source,
    and return it whole."""
    folder = work_dir(spark, "erased")
    corrections.erase_deleted(transactions(spark, base_dir), customer_changes(spark, base_dir)) \
        .write.parquet(folder)
    return spark.read.parquet(folder)


def customer_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outgoing transactions and amounts per customer and UTC day of business time.  A
    transaction that the feed delivered more than once counts once, for the customer found
    at its first delivery.  Only the sender is looked up."""
    senders = transactions(spark, base_dir).withColumnRenamed("dest_acct", "receiver") \
        .withColumn("dest_acct", F.lit(None).cast("string"))
    found = resolve_lookups(senders, customer_changes(spark, base_dir))
    once = (found.groupBy("src_acct", "receiver", "trx_type", "amount", "trx_timestamp")
            .agg(F.min_by("src_version.cif", F.struct("arrival_ms", "seq")).alias("cif")))
    return (once.groupBy("cif", utc_day(timestamp_to_ms("trx_timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_trx"),
                 F.sum(F.coalesce("amount", F.lit(0.0))).alias("total_amount")))
