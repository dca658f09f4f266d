"""Prepares a table of documents for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet, and
returns those that it keeps; the last returns the packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.llm import credentials, languages, near_duplicates, packing, quality
from lookback.llm.storage import read, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules, weighed against each other, take for good."""
    return quality.judge(docs).where("kept").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text fits one of the languages learned from the labelled ones; all
    documents, if none is labelled."""
    identifier = languages.learn(docs)
    if not identifier.languages:
        return docs
    found = languages.identify(docs, identifier, carry=docs.columns)
    return found.where("accepted").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the near-duplicates of one with a smaller id."""
    repeated = near_duplicates.find_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a marker."""
    clean = credentials.redact(credentials.scan(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' token pieces with their places in training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
