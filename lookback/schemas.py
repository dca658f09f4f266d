"""Explicit schemas of every input and output the jobs handle.

No job infers a schema: typed feeds, topic records and the change-message envelope
are declared here once.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Typed transaction feed: one row per received transaction change.
TRX_ROWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("src_acct", T.StringType()),
    T.StructField("dest_acct", T.StringType()),
    T.StructField("trx_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("trx_timestamp", T.TimestampType()),
])

# Typed customer change log: one row per customer change.
CUSTOMER_VERSIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("cif", T.StringType()),
    T.StructField("acct_number", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("city", T.StringType()),
])

# The columns a Kafka reader gives; file-backed topics use the same layout.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CONSUMER_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
])

# Row images carried in ``payload.after`` of a change message.  Field order is the
# binding order; ``trx_timestamp`` travels as epoch microseconds.
TRANSACTION_IMAGE = T.StructType([
    T.StructField("src_acct", T.StringType()),
    T.StructField("dest_acct", T.StringType()),
    T.StructField("trx_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("trx_timestamp", T.LongType()),
])

CUSTOMER_IMAGE = T.StructType([
    T.StructField("cif", T.StringType()),
    T.StructField("acct_number", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("city", T.StringType()),
])


def envelope_schema(image: T.StructType) -> T.StructType:
    """The change-message envelope ``{schema, payload: {op, ts_ms, before, after}}``.

    ``ts_ms`` is declared as a string because producers send ``""`` there; only
    ``payload.after`` and ``payload.op`` are ever read.
    """
    payload = T.StructType([
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.StringType()),
        T.StructField("before", image),
        T.StructField("after", image),
    ])
    return T.StructType([
        T.StructField("schema", T.StringType()),
        T.StructField("payload", payload),
    ])


TRANSACTION_ENVELOPE = envelope_schema(TRANSACTION_IMAGE)
CUSTOMER_ENVELOPE = envelope_schema(CUSTOMER_IMAGE)

# Metadata key of a DOUBLE field that also accepts empty text and decimal commas.
LOCAL_NUMBERS = "local_numbers"
# The transaction envelope for feeds whose amounts may be empty or have a decimal comma.
LOCAL_AMOUNT_ENVELOPE = envelope_schema(T.StructType([
    T.StructField(f.name, f.dataType, metadata={LOCAL_NUMBERS: True}) if f.name == "amount" else f
    for f in TRANSACTION_IMAGE.fields]))

# Published record: field order is the order of the JSON object.
ENRICHED = T.StructType([
    T.StructField("src_acct", T.StringType()),
    T.StructField("dest_acct", T.StringType()),
    T.StructField("trx_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("cif", T.StringType()),
    T.StructField("src_name", T.StringType()),
    T.StructField("dest_name", T.StringType()),
    T.StructField("trx_timestamp", T.TimestampType()),
])

ENRICHED_FIELDS = [f.name for f in ENRICHED.fields]
