"""The rows that a table without a key holds after a log of changes.

Equal rows cannot be told apart, so the table is a count per distinct row.  An added row
raises its count by one and a removed one lowers it, but never below zero.  The count at
the end is then the sum of all steps less the lowest sum on the way, if that is negative.
Sums and lowest sums of consecutive parts of the log combine, so a row that changes very
often is worked through in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookback.functions.columns import floor_div, micros_to_seconds
from lookback.operators import cdc

# Bytes of the source's log that one task works through for one row.
LOG_PART = 16 * 1024 * 1024


def table_changes(records: DataFrame, envelope: T.StructType) -> DataFrame:
    """One row per change of the table: ``lsn``, ``op``, ``old_row`` and ``row``.

    Records equal in operation and log position are one change.  Rejected records are left
    out after the aggregate, so that each value is parsed once.
    """
    parsed = cdc.parse_records(records, envelope, history=True)
    counts = (F.col("op").isin("r", "c", "u", "d") & F.col("lsn").isNotNull()
              & ~F.col("status").isin(*cdc.REJECTED))
    first = F.min_by(F.struct("lsn", "op", "old_row", "row"),
                     F.when(counts, F.struct("partition", "offset")))
    return parsed.groupBy("op", "lsn").agg(first.alias("_c")).where(F.col("_c").isNotNull()).select("_c.*")


def current_rows(changes: DataFrame, log_part: int = LOG_PART) -> DataFrame:
    """The distinct rows left after all ``changes``, with ``copies``, how often each is
    there.

    Changes apply by ``lsn``; on a tie new rows come first, then updates, then deletes.  An
    update removes one row equal to ``old_row``, if there is one, and then adds ``row``.
    """
    rank = F.when(F.col("op") == "u", 1).when(F.col("op") == "d", 2).otherwise(0)
    removed = F.struct(F.lit(-1).alias("step"), F.when(rank > 0, F.col("old_row")).alias("row"))
    added = F.struct(F.lit(1).alias("step"), F.when(rank < 2, F.col("row")).alias("row"))
    steps = (changes.select("lsn", rank.alias("rank"), F.inline(F.array(removed, added)))
             .where(F.col("row").isNotNull())
             .select("lsn", "rank", "step", "row.*", floor_div(F.col("lsn"), log_part).alias("part")))
    fields = [c for c in steps.columns if c not in ("lsn", "rank", "step", "part")]

    in_part = Window.partitionBy(*fields, "part").orderBy("lsn", "rank", "step").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    parts = (steps.withColumn("sum", F.sum("step").over(in_part))
             .groupBy(*fields, "part").agg(F.sum("step").alias("total"), F.min("sum").alias("lowest")))
    earlier = Window.partitionBy(*fields).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("total").over(earlier), F.lit(0))
    copies = F.sum("total") - F.least(F.lit(0), F.min("lowest"))
    return (parts.withColumn("lowest", F.col("lowest") + before)
            .groupBy(*fields).agg(copies.alias("copies")).where("copies > 0"))


def transaction_table(records: DataFrame, envelope: T.StructType) -> DataFrame:
    """The current transactions table from its change records, business times cut to whole
    seconds as in decoding."""
    def cut(image: str):
        return F.when(F.col(image).isNotNull(), F.col(image).withField(
            "trx_timestamp", micros_to_seconds(F.col(f"{image}.trx_timestamp")))).alias(image)

    return current_rows(table_changes(records, envelope).select("lsn", "op", cut("old_row"), cut("row")))
