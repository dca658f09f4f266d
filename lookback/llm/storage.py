"""Reading the corpus tables and keeping intermediate results where all executors reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.session import work_dir
from lookback.sources.tables import table_path

# Words of 64 bits in the filter that selected() sends to all executors: at most 16 MB.
FILTER_WORDS = 1 << 19


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder that ``spark.checkpoint.dir`` names, and
    read from there.  A lost executor then costs no earlier work."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def own_prefix(columns: list[str]) -> str:
    """A prefix that no name in ``columns`` begins with, for a function's own columns."""
    prefix = "_"
    while any(name.startswith(prefix) for name in columns):
        prefix += "_"
    return prefix


def selected(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, a stored table.

    A bit map of hashed ids, bounded by ``FILTER_WORDS`` and so safe to broadcast, first
    drops nearly all other rows, so their texts are not shuffled.  An exact join follows.
    With very many ids the map fills up and drops less; the result stays the same.
    """
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_WORDS * 64))
    word, bit = F.shiftright(spot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int"))
    marks = ids.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    likely = docs.join(F.broadcast(marks), (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi")
    return likely.join(ids, "doc_id", "left_semi")
