"""Text quality by weak supervision: rules vote or abstain, expectation-maximisation
estimates how far each rule can be trusted, and the posterior decides.

Everything runs as DataFrame functions.  Each rule looks at one measure of the text and
votes +1 (good), -1 (bad) or 0 (abstains).  With eight rules there are at most 3**8
patterns of votes, so the estimation reads a table of pattern counts whose size does not
depend on the corpus.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.llm.storage import own_prefix, read, stored

SEPARATORS = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
KEEP_FROM = 0.5
GOOD, BAD, ABSTAIN = 1, -1, 0

# measure -> (good up to, bad from); between the two the rule abstains.
LIMITS = {
    "symbols_per_word": (0.02, 0.1),
    "repeated_words": (0.05, 0.35),
    "repeated_lines": (0.05, 0.4),
    "capitals": (0.2, 0.4),
    "exclamations_per_word": (0.03, 0.15),
    "word_length_gap": (2.5, 6.0),
    "words_per_stop": (40.0, 120.0),
    "missing_words": (0.0, 0.5),
}
TYPICAL_WORD_LENGTH = 6.0
# How the rules vote on good and on bad texts before the corpus is seen.
BELIEF = {GOOD: {GOOD: 0.95, BAD: 0.002, ABSTAIN: 0.048}, BAD: {GOOD: 0.7, BAD: 0.25, ABSTAIN: 0.05}}
MOST_FALSE_ALARMS = 0.004


def _repeated_words(words: Column, windows: Column, ordered: Column) -> Column:
    """Words inside windows that occur twice or more.  ``ordered`` holds the windows'
    hashes with their places, sorted, so equal windows are neighbours."""
    def same(x: Column, i: Column) -> Column:
        return F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))

    places = F.sort_array(F.transform(
        F.filter(ordered, lambda x, i: F.when(i > 0, same(x, i - 1)).otherwise(F.lit(False)) | same(x, i + 1)),
        lambda x: x["place"]))
    steps = F.zip_with(places, F.slice(places, 2, F.greatest(F.size(places), F.lit(1))),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    return F.aggregate(steps, F.lit(0), lambda total, x: total + x)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``measures`` of counts over each whole text (null reads as empty)."""
    own = own_prefix(docs.columns)
    whole, words, lines, windows, ordered = (f"{own}{x}" for x in ("text", "words", "lines", "windows", "ordered"))
    df = docs.withColumn(whole, F.coalesce(F.col(text), F.lit("")))
    df = df.withColumn(words, F.array_remove(F.split(whole, SEPARATORS), ""))
    df = df.withColumn(lines, F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    # The word array is read twice below, which keeps the optimizer from moving the
    # split into the loop over windows.
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1)),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))
    df = df.withColumn(windows, F.when(F.size(words) >= WINDOW_WORDS, hashes)
                       .otherwise(F.array().cast("array<bigint>")))
    in_order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    df = df.withColumn(ordered, F.when(F.size(F.array_distinct(windows)) < F.size(windows), in_order))
    repeated = F.coalesce(_repeated_words(F.col(words), F.col(windows), F.col(ordered)), F.lit(0))
    measures = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(whole, F.lit(r"!")).cast("long").alias("n_exclamations"),
        F.regexp_count(whole, F.lit(r"[.?!;:。]")).cast("long").alias("n_stops"))
    return df.withColumn("measures", measures).drop(whole, words, lines, windows, ordered)


def votes(m: Column) -> list[Column]:
    """One vote per rule, in the order of ``LIMITS``."""
    words = F.greatest(m["n_words"], F.lit(1))
    value = {
        "symbols_per_word": m["n_symbols"] / words,
        "repeated_words": m["n_repeat_words"] / words,
        "repeated_lines": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "capitals": m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1)),
        "exclamations_per_word": m["n_exclamations"] / words,
        "word_length_gap": F.abs(m["word_chars"] / words - TYPICAL_WORD_LENGTH),
        "words_per_stop": m["n_words"] / F.greatest(m["n_stops"], F.lit(1)),
        "missing_words": F.greatest(MIN_WORDS - m["n_words"], F.lit(0)) / F.lit(MIN_WORDS),
    }
    return [F.when(value[k] <= good, GOOD).when(value[k] >= bad, BAD).otherwise(ABSTAIN)
            for k, (good, bad) in LIMITS.items()]


def posterior(votes_column: Column, model: dict) -> Column:
    """Probability that a text is good, given its votes."""
    def score(i: int) -> Column:
        vote = votes_column[i]
        return reduce(lambda c, v: c.when(vote == v, model["weight"][i][v]), (BAD, ABSTAIN),
                      F.when(vote == GOOD, model["weight"][i][GOOD]))

    odds = reduce(lambda a, b: a + b, map(score, range(len(LIMITS))), F.lit(model["prior"]))
    return 1 / (1 + F.exp(-odds))


def _model(prior: float, given_good: list[dict], given_bad: list[dict]) -> dict:
    return {"prior": math.log(prior / (1 - prior)),
            "weight": [{v: math.log(g[v] / b[v]) for v in g} for g, b in zip(given_good, given_bad)]}


def estimate(patterns: DataFrame, rounds: int = 12) -> dict:
    """Expectation-maximisation over ``patterns`` (``votes``, ``n``).

    Counts are smoothed with ``BELIEF``, so a rule that never fires keeps it.  A rule
    seldom calls a good text bad, whatever the other rules say; without that bound the
    two classes could drift to any other split of the corpus.  An empty table gives the
    starting model."""
    belief_good, belief_bad = BELIEF[GOOD], BELIEF[BAD]
    rules = range(len(LIMITS))
    model = _model(0.8, [belief_good] * len(LIMITS), [belief_bad] * len(LIMITS))
    for _ in range(rounds):
        weighed = patterns.select("n", (F.col("n") * posterior(F.col("votes"), model)).alias("good"),
                                  F.posexplode("votes").alias("rule", "vote"))
        found = {(r["rule"], r["vote"]): (float(r["good"]), float(r["n"])) for r in weighed.groupBy(
            "rule", "vote").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).collect()}
        sums = {(i, v): found.get((i, v), (0.0, 0.0)) for i in rules for v in belief_good}
        good, n = (sum(sums[0, v][k] for v in belief_good) for k in (0, 1))
        weight = 10 + 0.01 * n
        given_good = [{v: (sums[i, v][0] + weight * p) / (good + weight) for v, p in belief_good.items()} for i in rules]
        given_bad = [{v: (sums[i, v][1] - sums[i, v][0] + weight * p) / (n - good + weight)
                      for v, p in belief_bad.items()} for i in rules]
        for g in given_good:
            g[BAD] = min(g[BAD], MOST_FALSE_ALARMS)
        last, model = model, _model((good + 8) / (n + 10), given_good, given_bad)
        if max(abs(last["weight"][i][v] - model["weight"][i][v]) for i in rules for v in belief_good) < 1e-2:
            break
    return model


def judge(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of every row (default: all) with ``measures``,
    ``quality`` (posterior probability of a good text), ``base_failed`` (too short, or
    too much of it repeats) and ``kept``.

    Null and empty texts have no words and fail.  Repeated rows each get a result;
    input columns that have one of these names are replaced.  The measured rows are
    written once to the shared folder, as the estimation and the verdict both read them.
    """
    carry = [c for c in (carry or docs.columns) if c not in ("measures", "quality", "base_failed", "kept")]
    ballot = f"{own_prefix(carry)}votes"
    measured = measure(docs, text).select(*carry, "measures")
    measured = stored(measured.withColumn(ballot, F.array(*votes(F.col("measures")))), "quality")
    patterns = measured.groupBy(F.col(ballot).alias("votes")).agg(F.count("*").alias("n"))
    model = estimate(stored(patterns.coalesce(1), "votes"))
    m = F.col("measures")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    return (measured.withColumn("quality", posterior(F.col(ballot), model))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM))
            .drop(ballot))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    judged = judge(read(spark, base_dir, "documents").select("doc_id", "text"), carry=["doc_id"])
    return judged.select("doc_id", *[f"measures.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "quality")
