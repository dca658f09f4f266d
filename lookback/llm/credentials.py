"""Secrets in texts: certain formats, and credentials whose parts lie close together.

Some strings are reported on sight: values assigned to names such as ``password``
(kind ``assign``), cloud access ids (``access``) and long hexadecimal strings
(``hex``).  Others are weak alone: a login name, a bare 40-character key or a service
address.  These are linked over intervals: a text is covered by overlapping scopes, and
a weak part is reported only when a scope holds it together with a complementary part
(a secret for a login or an address; a login, an access id or an address for a secret).

Everything runs as DataFrame functions.  A scope holds a bounded stretch of one text, so
no group grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lookback.llm.storage import own_prefix, read, stored

_TO_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = rf"(?i:password|passwd|secret|token|api_?key){_TO_VALUE}([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
HEX_LONG = r"[0-9a-f]{32,}"
ADDRESS = r"(?i:https?|ftp|jdbc:[a-z]{2,12}|mongodb|redis|postgres|mysql|amqp)://[^\s\"'<>]+"
LOGIN = rf"(?i:username|user|login|client_?id|account){_TO_VALUE}[A-Za-z0-9+/_.@-]{{3,}}"
BARE_KEY = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
WEAK = rf"(?:{ADDRESS}|{LOGIN}|{BARE_KEY})"

# In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "login", "key", "address")
BASE_KINDS = KINDS[:3]
SECRET_KINDS = ("assign", "hex", "key")
# Characters between the starts of two parts that belong together, at most.
SCOPE = 512


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut behind each match of ``pattern``, leftmost first.  ``\\G`` ties each
    search to the end of the last match, so a text is read once."""
    return F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{pattern})"), F.lit(0))


def _matches(text: Column) -> Column:
    """All matches as (pass, place, piece length, match length, kind or null)."""
    def found(number: int, pattern: str, kind) -> Column:
        def one(piece: Column, i: Column) -> Column:
            match = F.regexp_extract(piece, rf"(?:{pattern})\z", 0)
            return F.struct(F.lit(number).alias("pass"), i.alias("place"),
                            F.length(piece).alias("to_end"), F.length(match).alias("length"),
                            kind(match).alias("kind"))
        return F.transform(_pieces(text, pattern), one)

    def weak_kind(match: Column) -> Column:
        return (F.when(match.contains("://"), "address")
                .when(match.rlike(rf"\A{LOGIN}\z"), "login").otherwise("key"))

    return F.concat(
        found(0, ASSIGN, lambda m: F.when(F.length(F.regexp_extract(m, ASSIGN, 1)) >= 8, "assign")),
        found(1, ACCESS, lambda m: F.when(F.length(m) >= 16, "access")),
        found(2, HEX_LONG, lambda m: F.lit("hex")),
        found(3, WEAK, weak_kind))


def _key(doc_id: str, text: str, prefix: str = "_") -> list[Column]:
    """Two hashes that tell rows apart, also rows that share an id or have none."""
    return [F.xxhash64(doc_id, text).alias(f"{prefix}k1"), F.xxhash64(text, doc_id, F.lit(1)).alias(f"{prefix}k2")]


def find_parts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per certain secret or weak part of each distinct row: the row's key,
    ``kind``, ``start`` and ``end`` in characters (end exclusive)."""
    keyed = docs.select(*_key(doc_id, text), F.explode(_matches(F.col(text))).alias("m"))
    matches = keyed.select("_k1", "_k2", "m.*").dropDuplicates(["_k1", "_k2", "pass", "place"])
    so_far = W.partitionBy("_k1", "_k2", "pass").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    return (matches.withColumn("end", F.sum("to_end").over(so_far))
            .where(F.col("kind").isNotNull())
            .select("_k1", "_k2", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


def link_parts(parts: DataFrame) -> DataFrame:
    """``parts`` without the weak ones that no complementary part accompanies."""
    scope = W.partitionBy("_k1", "_k2").orderBy("start").rangeBetween(-SCOPE, SCOPE)
    secret = F.col("kind").isin(*SECRET_KINDS)
    linked = F.when(secret, F.max(~secret).over(scope)).otherwise(F.max(secret).over(scope))
    return parts.withColumn("linked", linked).where(F.col("linked") | F.col("kind").isin(*BASE_KINDS))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``secrets``, the spans found in its whole text by
    start: an array of (start, order, kind, end, linked).  Rows without any, null and
    empty texts included, have an empty array.  Repeated rows each get the same result;
    an input column named ``secrets`` is replaced."""
    parts = link_parts(find_parts(docs, doc_id, text))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    own = own_prefix(docs.columns)
    key, found = [f"{own}k1", f"{own}k2"], f"{own}found"
    spans = stored(parts.groupBy(F.col("_k1").alias(key[0]), F.col("_k2").alias(key[1])).agg(F.sort_array(F.collect_list(F.struct(
        "start", order.alias("order"), "kind", "end", "linked"))).alias(found)), "secrets")
    none = F.array().cast(spans.schema[found].dataType)
    joined = docs.select("*", *_key(doc_id, text, own)).join(spans, key, "left")
    return joined.withColumn("secrets", F.coalesce(found, none)).drop(*key, found)


def redact(scanned: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span of ``secrets`` in the text by ``[secret]``; overlapping spans
    are replaced as one."""
    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    body = F.col(text)

    def step(s: Column, x: Column) -> Column:
        gap = F.substring(body, (s["at"] + 1).cast("int"), F.greatest(x["start"] - s["at"], F.lit(0)).cast("int"))
        new = F.when(x["start"] >= s["at"], F.concat(s["parts"], F.array(gap, F.lit("[secret]")))).otherwise(s["parts"])
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), new.alias("parts"))

    def finish(s: Column) -> Column:
        return F.concat(F.array_join(s["parts"], ""), F.substring(body, (s["at"] + 1).cast("int"), F.length(body)))

    return scanned.withColumn(text, F.when(F.size("secrets") > 0, F.aggregate("secrets", state, step, finish))
                              .otherwise(body))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of the certain kinds, a digest of their spans,
    and all spans as text."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    found = scan(docs).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
