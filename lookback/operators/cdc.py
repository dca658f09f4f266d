"""Change-message decoding: triage, typed decode, schemaless landing and extraction.

A topic record's ``value`` holds a change-message envelope
``{"schema": ..., "payload": {"op", "before", "after", "source", "ts_ms", ...}}``.
Only ``payload.after`` (the row image after the change) and ``payload.op`` are read.

Every record gets one *status*, the first that applies:

=============  ==============================================================
``tombstone``  the value is null
``malformed``  the value is empty, not valid UTF-8, or not valid JSON
``no_payload`` ``payload.after`` is absent, or neither an object nor null
``delete``     ``payload.after`` is null
``bad_field``  a numeric field holds a string that is not a decimal number
``ok``         a usable row image
=============  ==============================================================

The value is parsed once into a ``VARIANT``; the status, the unknown field names
and the typed fields all come from that parse, so triage, quarantine and decoding
can never disagree about a record.  Each job is given the declared envelope schema
(:mod:`lookback.schemas`); fields bind by name from the type of its
``payload.after``: strings must be JSON strings and are copied
exactly; a ``DOUBLE`` accepts a JSON number or a string holding a decimal number;
a ``BIGINT`` accepts only a JSON integer that fits in 64 bits (otherwise that field
alone is null).  Unknown fields are ignored, missing ones are null.  A ``DOUBLE`` field
whose metadata sets ``LOCAL_NUMBERS`` also accepts an empty string, read as null, and
a number with a decimal comma.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookback import schemas
from lookback.functions.columns import (comma_number, is_decimal_text, micros_to_seconds,
                                        timestamp_to_ms)

TOMBSTONE, MALFORMED, NO_PAYLOAD, DELETE, BAD_FIELD, OK = (
    "tombstone", "malformed", "no_payload", "delete", "bad_field", "ok")
REJECTED = (MALFORMED, NO_PAYLOAD, BAD_FIELD)
RECORD_ID = ["topic", "partition", "offset"]

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
AFTER_PATH = "$.payload.after"
BEFORE_PATH = "$.payload.before"
OP_PATH = "$.payload.op"
LOG_POSITION_PATH = "$.payload.source.lsn"


def parse_document(records: DataFrame, name: str) -> DataFrame:
    """Add the one JSON document that ``value`` holds, as the variant ``name``; null when the
    value is not valid UTF-8, no valid JSON, or has text after the document.  An object that
    repeats a name counts as no valid JSON.  The parser stops at the end of the first
    document, so the value is parsed as a field of an object whose second field must follow
    it.  That parse has a column of its own, so that it runs once."""
    text = F.col("value").cast("string")
    wrapped = F.when(F.is_valid_utf8(text), F.try_parse_json(
        F.concat(F.lit('{"v":'), text, F.lit('\n,"end":0}'))))
    names = F.map_keys(F.try_variant_get(F.col("_wrapped"), "$", "map<string,variant>"))
    whole = F.array_sort(names) == F.array(F.lit("end"), F.lit("v"))
    document = F.when(whole, F.try_variant_get(F.col("_wrapped"), "$.v", "variant"))
    return records.select("*", wrapped.alias("_wrapped")).select("*", document.alias(name)).drop("_wrapped")


def row_image(envelope: T.StructType) -> T.StructType:
    """The row-image type an envelope declares at ``payload.after``."""
    return envelope["payload"].dataType["after"].dataType


def bind_field(raw: Column, kind: Column, field: T.StructField) -> tuple[Column, Column]:
    """Typed value of one row-image field from its variant ``raw`` and type name
    ``kind``, and a flag that the field rejects the record (only a non-decimal
    string in a ``DOUBLE`` field does)."""
    if isinstance(field.dataType, T.StringType):
        return F.when(kind == "STRING", F.try_variant_get(raw, "$", "string")), F.lit(False)
    if isinstance(field.dataType, T.DoubleType):
        text = F.try_variant_get(raw, "$", "string")
        is_text = kind == "STRING"
        is_number = kind.isin(*_INTEGER_KINDS, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
        value = (F.when(is_text & is_decimal_text(text), text.cast("double"))
                 .when(is_number, F.try_variant_get(raw, "$", "double")))
        rejected = is_text & ~is_decimal_text(text)
        if field.metadata.get(schemas.LOCAL_NUMBERS):
            value = F.coalesce(value, F.when(is_text, comma_number(text)))
            rejected = rejected & (text != "") & comma_number(text).isNull()
        return value, rejected
    if isinstance(field.dataType, T.LongType):
        return F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(raw, "$", "bigint")), F.lit(False)
    raise TypeError(f"no binding rule for {field.dataType}")


def _bind_image(df: DataFrame, after: str, image: T.StructType) -> tuple[DataFrame, list, Column]:
    """Add one variant and one type-name column per image field, each computed once
    (separate projections, which the optimizer keeps apart because they are reused),
    and return the typed values and the combined reject flag."""
    raw_cols = {f.name: f"{after}_raw_{f.name}" for f in image.fields}
    kind_cols = {f.name: f"{after}_kind_{f.name}" for f in image.fields}
    df = df.select("*", *[F.try_variant_get(F.col(after), f"$.{f.name}", "variant")
                          .alias(raw_cols[f.name]) for f in image.fields])
    df = df.select("*", *[F.schema_of_variant(F.col(raw_cols[f.name])).alias(kind_cols[f.name])
                          for f in image.fields])
    bound = [bind_field(F.col(raw_cols[f.name]), F.col(kind_cols[f.name]), f)
             for f in image.fields]
    rejected = F.lit(False)
    for _, flag in bound:
        rejected = rejected | F.coalesce(flag, F.lit(False))
    return df, [value.alias(f.name) for (value, _), f in zip(bound, image.fields)], rejected


def parse_records(records: DataFrame, envelope: T.StructType, history: bool = False) -> DataFrame:
    """Add ``status``, ``extra_fields``, ``op`` and ``row`` (the typed row image,
    null unless the status is ``ok``) to every topic record.  Columns of the record
    are kept; nothing is deduplicated or filtered here.  With ``history``, also add
    ``old_row`` (the typed image before the change, null when it gives no row) and ``lsn``
    (the position in the source's log, null unless it is an integer).

    The value is parsed once.  Filter the result only after an aggregate (such as
    the per-record deduplication) or after :func:`hold_parse`: a filter directly on
    ``status`` would be pushed below these projections with the parse inlined into its
    condition.
    """
    image = row_image(envelope)
    df = parse_document(records, "_doc")
    df = df.select("*", F.try_variant_get(F.col("_doc"), AFTER_PATH, "variant").alias("_after"),
                   F.try_variant_get(F.col("_doc"), OP_PATH, "string").alias("op"))
    df = df.select("*", F.map_keys(F.try_variant_get(F.col("_after"), "$", "map<string,variant>"))
                   .alias("_keys"))
    df, values, rejected = _bind_image(df, "_after", image)
    past = []
    if history:
        df = df.select("*", F.try_variant_get(F.col("_doc"), BEFORE_PATH, "variant").alias("_before"),
                       F.try_variant_get(F.col("_doc"), LOG_POSITION_PATH, "variant").alias("_lsn"))
        df, old_values, old_rejected = _bind_image(df, "_before", image)
        is_row = F.try_variant_get(F.col("_before"), "$", "map<string,variant>").isNotNull()
        is_integer = F.schema_of_variant(F.col("_lsn")).isin(*_INTEGER_KINDS)
        past = [F.when(is_row & ~old_rejected, F.struct(*old_values)).alias("old_row"),
                F.when(is_integer, F.try_variant_get(F.col("_lsn"), "$", "bigint")).alias("lsn")]

    a = F.col("_after")
    is_object = F.col("_keys").isNotNull()
    status = (F.when(F.col("value").isNull(), F.lit(TOMBSTONE))
              .when(F.col("_doc").isNull(), F.lit(MALFORMED))
              .when(a.isNull() | (~is_object & ~F.is_variant_null(a)), F.lit(NO_PAYLOAD))
              .when(F.is_variant_null(a), F.lit(DELETE))
              .when(rejected, F.lit(BAD_FIELD))
              .otherwise(F.lit(OK)))
    known = F.array(*[F.lit(f.name) for f in image.fields])
    extra = F.array_sort(F.filter(F.col("_keys"), lambda k: ~F.array_contains(known, k)))
    helper = [c for c in df.columns if c.startswith("_")]
    df = df.select("*", status.alias("status"), extra.alias("extra_fields"),
                   F.struct(*values).alias("_row"), *past)
    return (df.withColumn("row", F.when(F.col("status") == OK, F.col("_row")))
            .drop(*helper, "_row"))


def hold_parse(parsed: DataFrame) -> DataFrame:
    """The rows of :func:`parse_records`, ready to be filtered without an aggregate between.
    Filters are not pushed below the generator of the columns that they test."""
    made = ["status", "extra_fields", "op", "row"]
    kept = [c for c in parsed.columns if c not in made]
    return (parsed.select(*kept, F.explode(F.array(F.struct(*made))).alias("_parse"))
            .select(*kept, "_parse.*"))


def triaged(records: DataFrame, envelope: T.StructType) -> DataFrame:
    """One row per distinct record with its place, time, ``status``,
    ``extra_fields``, ``op``, the typed ``row`` (ok records only) and the raw
    ``value`` (rejected records only, for quarantine).

    Copies of a record are removed here, on parsed rows; the aggregate is partial
    on the map side, so even a record stored many times costs one row per map task
    in the shuffle.  Every decode, triage and quarantine view is a filter of this
    table, so a job that needs several views can write it once and parse each
    record once.
    """
    keep_raw = F.when(F.col("status").isin(*REJECTED), F.col("value"))
    return (parse_records(records, envelope)
            .select(*RECORD_ID, "timestamp", timestamp_to_ms("timestamp").alias("arrival_ms"),
                    "status", "extra_fields", "op", "row", keep_raw.alias("value"))
            .dropDuplicates(RECORD_ID))


def typed_transactions(triaged_records: DataFrame) -> DataFrame:
    """Typed transactions (partition, offset, arrival_ms and the five fields, the
    business time cut to whole seconds) from triaged transaction records."""
    return (triaged_records.where(F.col("status") == OK)
            .select("partition", "offset", "arrival_ms", "row.src_acct", "row.dest_acct",
                    "row.trx_type", "row.amount",
                    micros_to_seconds(F.col("row.trx_timestamp")).alias("trx_timestamp")))


def typed_customers(triaged_records: DataFrame) -> DataFrame:
    """Typed customer change log (partition, offset, arrival_ms, op and the five
    fields) from triaged customer records."""
    return (triaged_records.where(F.col("status") == OK)
            .select("partition", "offset", "arrival_ms", "op", "row.cif", "row.acct_number",
                    "row.first_name", "row.last_name", "row.city"))


def rejected_records(triaged_records: DataFrame) -> DataFrame:
    """Records that cannot give a row (malformed, no payload, bad field) with the
    reason, the record time and the raw bytes.  Deletes and tombstones are not
    rejected: they carry no row by design."""
    return (triaged_records.where(F.col("status").isin(*REJECTED))
            .select(*RECORD_ID, "status", "arrival_ms", "value"))


def decode_transactions(records: DataFrame, envelope: T.StructType) -> DataFrame:
    """Typed transactions from ok records, one per distinct record, keyed by
    (partition, offset) with ``arrival_ms`` the record time."""
    return typed_transactions(triaged(records, envelope))


def decode_customers(records: DataFrame, envelope: T.StructType) -> DataFrame:
    """Typed customer change log from ok records, one per distinct record, with the
    record time as ``arrival_ms`` and ``payload.op``."""
    return typed_customers(triaged(records, envelope))


def triage(records: DataFrame, envelope: T.StructType) -> DataFrame:
    """One row per distinct record: ``topic``, ``partition``, ``offset``, ``status``,
    ``extra_fields`` (unknown names in the row image, sorted; null when the image is
    not an object) and the record ``timestamp``."""
    return triaged(records, envelope).select(*RECORD_ID, "status", "extra_fields", "timestamp")


def quarantine(records: DataFrame, envelope: T.StructType) -> DataFrame:
    """Rejected records of a topic, one per distinct record."""
    return rejected_records(triaged(records, envelope))


def decode_again(quarantined: DataFrame, envelope: T.StructType) -> DataFrame:
    """Quarantined records of a topic decoded with a corrected ``envelope``: their place,
    the old ``status``, ``arrival_ms`` and ``value``, and the typed ``row``, null for those
    that still give none."""
    return (parse_records(quarantined.withColumnRenamed("status", "reason"), envelope)
            .select(*RECORD_ID, F.col("reason").alias("status"), "arrival_ms", "value", "row"))


def land(records: DataFrame) -> DataFrame:
    """Records as schemaless JSON: ``is_json`` and the parsed document as a
    ``VARIANT`` (null unless the value is valid UTF-8 JSON), one per distinct
    record, keeping its place and time."""
    return (parse_document(records, "_doc")
            .select(*RECORD_ID, timestamp_to_ms("timestamp").alias("arrival_ms"), F.col("_doc").alias("value"))
            .dropDuplicates(RECORD_ID)
            .select(*RECORD_ID, "arrival_ms", F.col("value").isNotNull().alias("is_json"), "value"))


def extract_from_landing(landed: DataFrame, envelope: T.StructType) -> DataFrame:
    """Typed rows out of landed JSON at ``payload.after``, for records whose image is
    an object.  Uses the same field binding as decoding."""
    image = row_image(envelope)
    df = landed.select("partition", "offset", "arrival_ms",
                       F.try_variant_get(F.col("value"), AFTER_PATH, "variant").alias("_after"))
    df = df.select("*", F.try_variant_get(F.col("_after"), "$", "map<string,variant>")
                   .isNotNull().alias("_is_object"))
    df, values, _ = _bind_image(df, "_after", image)
    return (df.select("partition", "offset", "arrival_ms", "_is_object", *values)
            .where(F.col("_is_object")).drop("_is_object"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies are equal in every column."""
    return records.dropDuplicates(RECORD_ID)
