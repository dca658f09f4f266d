"""Health reports on the raw change topics: decode status per hour, unknown fields,
record-time disorder and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookback.functions.columns import floor_div, timestamp_to_ms, utc_hour
from lookback.sources.topics import committed_offsets

# Offsets per block in the disorder report; one block of one partition is the most
# a single task handles.
DEFAULT_OFFSET_BLOCK = 1_000_000


def status_by_hour(triaged: DataFrame) -> DataFrame:
    """Distinct records per topic, UTC hour of record time and decode status.
    ``triaged`` has one row per distinct record with ``timestamp`` and ``status``."""
    return (triaged.groupBy("topic", utc_hour(timestamp_to_ms("timestamp")).alias("hour"),
                            "status")
            .agg(F.count(F.lit(1)).alias("n_records")))


def unknown_fields(triaged: DataFrame) -> DataFrame:
    """Per topic and unknown row-image field: how many distinct records carry it and
    the first and last record time among them."""
    return (triaged.select("topic", "timestamp", F.explode("extra_fields").alias("field"))
            .groupBy("topic", "field")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def arrival_disorder(records: DataFrame, block: int = DEFAULT_OFFSET_BLOCK) -> DataFrame:
    """Per topic partition: distinct records, records whose time is earlier than the
    latest time among lower offsets, and the largest such gap in milliseconds.

    The running maximum over offsets is split into blocks of ``block`` offsets: a
    window inside each block, plus the maximum of all earlier blocks from a small
    per-block aggregate, so one busy partition is spread over many tasks.
    """
    rows = (records.select("topic", "partition", "offset",
                           timestamp_to_ms("timestamp").alias("ts_ms"))
            .dropDuplicates(["topic", "partition", "offset"])
            .withColumn("_blk", floor_div(F.col("offset"), block)))
    in_block = (Window.partitionBy("topic", "partition", "_blk").orderBy("offset")
                .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_prev", F.max("ts_ms").over(in_block))
    earlier_blocks = (Window.partitionBy("topic", "partition").orderBy("_blk")
                      .rowsBetween(Window.unboundedPreceding, -1))
    block_max = (rows.groupBy("topic", "partition", "_blk").agg(F.max("ts_ms").alias("_m"))
                 .withColumn("_before", F.max("_m").over(earlier_blocks))
                 .select("topic", "partition", "_blk", "_before"))
    lateness = F.greatest(F.coalesce(F.greatest("_prev", "_before"), F.col("ts_ms")) - F.col("ts_ms"),
                          F.lit(0))
    return (rows.join(block_max, ["topic", "partition", "_blk"])
            .withColumn("lateness", lateness)
            .groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count(F.when(F.col("lateness") > 0, True)).alias("n_late"),
                 F.max("lateness").alias("max_lateness_ms")))


def consumer_lag(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and topic partition: the committed offset, the log end (one past the
    greatest stored offset, 0 if none) and the lag between them."""
    ends = (records.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("log_end_offset")))
    return (committed_offsets(offsets).join(ends, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset",
                    F.coalesce("log_end_offset", F.lit(0)).cast("long").alias("log_end_offset"))
            .withColumn("lag", F.col("log_end_offset") - F.col("committed_offset")))
