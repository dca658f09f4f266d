"""Batch readers for the typed feeds, topic record tables and offset commits.

Each table is a parquet folder or file ``<base_dir>/<name>.parquet`` read with its
declared schema, so a projection reads only the columns it needs and filters reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookback import schemas

TRX_ROWS = "trx_rows"
CUSTOMER_VERSIONS = "customer_versions"
TRX_RECORDS = "trx_records"
CUSTOMER_RECORDS = "customer_records"
CONSUMER_OFFSETS = "consumer_offsets"

SCHEMAS = {
    TRX_ROWS: schemas.TRX_ROWS,
    CUSTOMER_VERSIONS: schemas.CUSTOMER_VERSIONS,
    TRX_RECORDS: schemas.TOPIC_RECORD,
    CUSTOMER_RECORDS: schemas.TOPIC_RECORD,
    CONSUMER_OFFSETS: schemas.CONSUMER_OFFSETS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TRX_ROWS)


def customer_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CUSTOMER_VERSIONS)


def transaction_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TRX_RECORDS)


def customer_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CUSTOMER_RECORDS)


def consumer_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CONSUMER_OFFSETS)


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread a small batch input over the cluster's cores before CPU-heavy work
    such as JSON parsing.

    A parquet file is split by row group, so a small table may scan as one or two
    partitions and leave every other core idle.  Only then is the input shuffled
    round-robin into ``defaultParallelism`` partitions; a large input, which already
    scans as many partitions, is returned unchanged and costs no shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
