"""Jobs over the raw change topics: decoding, triage, quarantine, landing, cleanup,
health reports, export and the topic-to-topic backfill.

Each job takes ``(spark, base_dir)`` and reads the record tables ``trx_records`` and
``customer_records`` (and ``consumer_offsets`` where needed).  Jobs that publish or
set records aside write under the shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback import schemas
from lookback.operators import cdc, export, table_mirror, topic_health
from lookback.operators.lookup import DEFAULT_GRACE_MS, enrich
from lookback.plans.enrichment import enrich_transactions
from lookback.session import work_dir
from lookback.sources import topics
from lookback.sources.tables import consumer_offsets
from lookback.sources.tables import customer_records as _customer_records
from lookback.sources.tables import spread_for_parsing
from lookback.sources.tables import transaction_records as _transaction_records

DEFAULT_TARGET = "enriched_transactions"
REPLAY_GROUP = "enrichment-replay"
# 2026-03-05 00:00 UTC, up to where the customer topic is compacted.
DEFAULT_COMPACTION_MS = 1_772_668_800_000


def transaction_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction record table, spread over the cores when it scans small."""
    return spread_for_parsing(_transaction_records(spark, base_dir))


def customer_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer record table, spread over the cores when it scans small."""
    return spread_for_parsing(_customer_records(spark, base_dir))


def _both_topics(spark: SparkSession, base_dir: str, fn) -> DataFrame:
    """Apply a per-topic operator to both record tables with their own row image."""
    return (fn(transaction_records(spark, base_dir), schemas.TRANSACTION_ENVELOPE)
            .unionByName(fn(customer_records(spark, base_dir), schemas.CUSTOMER_ENVELOPE)))


def cdc_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed transactions from the transaction change topic."""
    return cdc.decode_transactions(transaction_records(spark, base_dir), schemas.TRANSACTION_ENVELOPE)


def cdc_decode_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed customer change log from the customer change topic."""
    return cdc.decode_customers(customer_records(spark, base_dir), schemas.CUSTOMER_ENVELOPE)


def cdc_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode status and unknown row-image fields of every record of both topics."""
    return _both_topics(spark, base_dir, cdc.triage).drop("timestamp")


def quarantine_bad_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set aside records that cannot give a row, with the reason and raw bytes, in
    their own folder; the rest continue to decoding."""
    folder = work_dir(spark, "quarantine")
    _both_topics(spark, base_dir, cdc.quarantine).write.parquet(folder)
    return spark.read.parquet(folder)


def json_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every record of both topics as parsed schemaless JSON and write the
    landed table."""
    folder = work_dir(spark, "landing")
    landed = (cdc.land(transaction_records(spark, base_dir))
              .unionByName(cdc.land(customer_records(spark, base_dir))))
    landed.write.parquet(folder)
    return spark.read.parquet(folder)


def landing_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed customer rows projected out of the landed customer records."""
    folder = work_dir(spark, "landing-customers")
    cdc.land(customer_records(spark, base_dir)).write.parquet(folder)
    return cdc.extract_from_landing(spark.read.parquet(folder), schemas.CUSTOMER_ENVELOPE)


def topic_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the landed records so each appears once, one clean folder per topic."""
    folder = work_dir(spark, "clean-topics")
    both = (cdc.distinct_records(transaction_records(spark, base_dir))
            .unionByName(cdc.distinct_records(customer_records(spark, base_dir))))
    both.write.partitionBy("topic").parquet(folder)
    return spark.read.parquet(folder).select(*schemas.TOPIC_RECORD.fieldNames())


def triage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly counts of records by topic and decode status."""
    return topic_health.status_by_hour(_both_topics(spark, base_dir, cdc.triage)) \
        .select("topic", "hour", "status", "n_records")


def schema_drift_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unknown fields in the row images, with counts and first and last sighting."""
    return topic_health.unknown_fields(_both_topics(spark, base_dir, cdc.triage)) \
        .select("topic", "field", "n_records", "first_seen", "last_seen")


def arrival_disorder(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far record times run backwards within each topic partition."""
    both = transaction_records(spark, base_dir).unionByName(customer_records(spark, base_dir))
    return topic_health.arrival_disorder(both)


def committed_offset_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consumer lag per group and topic partition."""
    both = (transaction_records(spark, base_dir).select("topic", "partition", "offset")
            .unionByName(customer_records(spark, base_dir).select("topic", "partition", "offset")))
    return topic_health.consumer_lag(consumer_offsets(spark, base_dir), both)


def source_start_position(spark: SparkSession, base_dir: str,
                          strategy: str = REPLAY_GROUP) -> DataFrame:
    """Transaction records a reader starting with ``strategy`` selects."""
    records = cdc.distinct_records(transaction_records(spark, base_dir))
    chosen = topics.select_from_start(records, strategy, consumer_offsets(spark, base_dir))
    return chosen.select("partition", "offset",
                         F.unix_millis("timestamp").alias("arrival_ms"))


def json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched transactions encoded as the published JSON text."""
    return export.encode(enrich_transactions(spark, base_dir))


def sink_enriched(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Publish enriched transactions as keyless records to the target (a folder
    standing for the topic here) and return what was written."""
    folder = f"{work_dir(spark, 'sink')}/{target}"
    topics.write_records(export.as_topic_records(enrich_transactions(spark, base_dir), target),
                         folder=folder)
    return spark.read.parquet(folder).select("key", "value", "topic")


def sink_debug_json(spark: SparkSession, base_dir: str, debug: bool = True) -> DataFrame:
    """The optional human-readable output: the same rows as indented JSON.  Written
    to a file only when ``debug`` is on; with it off nothing is produced."""
    text = export.encode(enrich_transactions(spark, base_dir), pretty=True, name="text")
    if not debug:
        return text.where(F.lit(False))
    folder = work_dir(spark, "debug-json")
    text.write.parquet(folder)
    return spark.read.parquet(folder)


def enrich_decoded(trx: DataFrame, cust: DataFrame, grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Decoded transactions and customer changes in, one encoded record per
    transaction out.  The record time is the arrival time and (partition, offset)
    replaces the feed position: the transaction's id, and the customer versions' tie
    breaker."""
    enriched = enrich(trx, cust, grace_ms=grace_ms, id_cols=("partition", "offset"),
                      version_order=("partition", "offset"))
    return enriched.select(F.col("partition").alias("src_partition"),
                           F.col("offset").alias("src_offset"),
                           export.enriched_json().alias("value"))


def enrich_topics(transaction_recs: DataFrame, customer_recs: DataFrame,
                  grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Both raw topics in, one encoded record per ok transaction record out, decoded
    with the same rules as :func:`cdc_decode`."""
    return enrich_decoded(cdc.decode_transactions(transaction_recs, schemas.TRANSACTION_ENVELOPE),
                          cdc.decode_customers(customer_recs, schemas.CUSTOMER_ENVELOPE), grace_ms)


def topic_enrichment_backfill(spark: SparkSession, base_dir: str,
                              target: str = DEFAULT_TARGET) -> DataFrame:
    """Batch backfill of the whole job: bad records quarantined, one enriched JSON
    record per transaction published with a null key, never a null value.

    Each topic is parsed once into a triaged table written under the work folder;
    quarantine and decoding are filters of it, and the write cuts the lineage
    before the lookups.
    """
    root = work_dir(spark, "backfill")
    cdc.triaged(transaction_records(spark, base_dir), schemas.TRANSACTION_ENVELOPE) \
        .write.parquet(f"{root}/triaged/transactions")
    cdc.triaged(customer_records(spark, base_dir), schemas.CUSTOMER_ENVELOPE) \
        .write.parquet(f"{root}/triaged/customers")
    trx_triaged = spark.read.parquet(f"{root}/triaged/transactions")
    cust_triaged = spark.read.parquet(f"{root}/triaged/customers")
    (cdc.rejected_records(trx_triaged).unionByName(cdc.rejected_records(cust_triaged))
     .write.parquet(f"{root}/quarantine"))
    out = enrich_decoded(cdc.typed_transactions(trx_triaged), cdc.typed_customers(cust_triaged))
    topics.write_records(
        out.where(F.col("value").isNotNull())
        .select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
                F.lit(target).alias("topic"), "src_partition", "src_offset"),
        folder=f"{root}/{target}")
    published = spark.read.parquet(f"{root}/{target}")
    return published.select("src_partition", "src_offset",
                            F.decode("value", "UTF-8").alias("value"))


def resume_from_group_offsets(spark: SparkSession, base_dir: str,
                              group_id: str = REPLAY_GROUP) -> DataFrame:
    """Restart the topic-to-topic job for a consumer group: transactions from the
    group's committed offsets on, customers rebuilt from the earliest record."""
    trx_recs = topics.select_from_start(transaction_records(spark, base_dir), group_id,
                                        consumer_offsets(spark, base_dir))
    return enrich_topics(trx_recs, customer_records(spark, base_dir))


def quarantine_replay(spark: SparkSession, base_dir: str,
                      envelope=schemas.LOCAL_AMOUNT_ENVELOPE) -> DataFrame:
    """Decode quarantined records again with the corrected transaction ``envelope`` and
    report which now give rows.  Recovered rows go to their own table; the other records
    stay in a quarantine folder."""
    root = work_dir(spark, "quarantine-replay")
    cdc.quarantine(transaction_records(spark, base_dir), schemas.TRANSACTION_ENVELOPE) \
        .write.parquet(f"{root}/transactions")
    cdc.quarantine(customer_records(spark, base_dir), schemas.CUSTOMER_ENVELOPE) \
        .write.parquet(f"{root}/customers")
    place = [*cdc.RECORD_ID, "status", "arrival_ms", "value"]
    again = cdc.decode_again(spark.read.parquet(f"{root}/transactions"), envelope).select(
        *place, F.col("row").isNotNull().alias("recovered"), "row.src_acct", "row.dest_acct",
        "row.trx_type", "row.amount", cdc.micros_to_seconds(F.col("row.trx_timestamp")).alias("trx_timestamp"))
    customers = cdc.decode_again(spark.read.parquet(f"{root}/customers"), schemas.CUSTOMER_ENVELOPE).select(
        *place, F.col("row").isNotNull().alias("recovered"))
    again.unionByName(customers, allowMissingColumns=True).write.parquet(f"{root}/replayed")
    replayed = spark.read.parquet(f"{root}/replayed")
    replayed.where("recovered").drop("status", "value", "recovered").write.parquet(f"{root}/recovered")
    replayed.where("not recovered").select(*place).write.parquet(f"{root}/quarantine")
    return replayed.drop("arrival_ms", "value")


def transaction_table_mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current transactions table, which has no key, from its change topic: each
    distinct row with the number of its copies."""
    return table_mirror.transaction_table(transaction_records(spark, base_dir), schemas.TRANSACTION_ENVELOPE)


def customer_topic_compaction(spark: SparkSession, base_dir: str,
                              cut_ms: int = DEFAULT_COMPACTION_MS) -> DataFrame:
    """Write the customer topic with only the records that lookups at or after ``cut_ms``
    need: every later record, and up to then the last one that gives a row per account
    number."""
    records = customer_records(spark, base_dir)
    later = F.unix_millis("timestamp") > cut_ms
    old = records.where(~later)
    last = F.max(F.struct("arrival_ms", "partition", "offset"))
    needed = (cdc.decode_customers(old, schemas.CUSTOMER_ENVELOPE)
              .where(F.col("acct_number").isNotNull()).groupBy("acct_number").agg(last.alias("_last"))
              .select("_last.partition", "_last.offset"))
    kept = old.join(needed, ["partition", "offset"], "left_semi").unionByName(records.where(later))
    folder = work_dir(spark, "compacted-customers")
    cdc.distinct_records(kept).select(*schemas.TOPIC_RECORD.fieldNames()).write.parquet(folder)
    return spark.read.parquet(folder)
