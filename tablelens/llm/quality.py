"""Host-level quality rules: a document is judged by its own text and by how its host does overall.

Every document is tested against simple text rules. The failures are aggregated per host, and each
host's failure rate is shrunk towards the rate of all hosts with an empirical beta prior, so that a
host with three documents is not condemned for two bad ones. Host verdicts are joined back to the
documents. Everything runs as built-in column expressions; only one row per host is aggregated.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.staging import staged

#: ASCII white space separates words
SPACE = r"[\x20\x09-\x0D]+"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.8


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def words_of(text: Column) -> Column:
    """The words of a text, without empty strings; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice in ``words``.

    Windows are compared by 64-bit hashes. Where all are different, the answer is 0 without sorting;
    otherwise equal windows meet by sorting (hash, position), and the positions' coverage is summed."""
    def covered(positions):
        gaps = F.zip_with(F.slice(positions, 2, F.size(positions)), positions,
                          lambda following, own: F.least(F.coalesce(following - own, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def by_sorting(hashes):
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = _let(ordered, lambda o: F.zip_with(
            o, F.slice(o, 2, F.size(o)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))))
        return _let(F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull())))), covered)

    def chained(a, b):
        return F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))

    def windows(h):
        whole = F.greatest(F.size(h) - 2, F.lit(0))
        return F.slice(chained(chained(h, F.slice(h, 2, F.size(h))), F.slice(h, 3, F.size(h))), 1, whole)

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return _let(_let(hashed, windows), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(by_sorting(hashes)))


def with_text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed to every row.

    A null or empty text has no words and fails. Columns of these names in the input are replaced."""
    source = F.coalesce(F.col(text), F.lit(""))
    measured = _let(words_of(F.col(text)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    lines = F.filter(F.split(source, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")
    columns = {
        "n_symbols": F.regexp_count(source, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "__words": measured,
    }
    out = docs.withColumns(columns)
    out = out.withColumns({c: F.col(f"__words.{c}") for c in ("n_words", "word_chars", "n_repeat_words")})
    return out.drop("__words").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def host_verdicts(scored: DataFrame, host: str, failed: str = "base_failed",
                  max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and ``host_kept``.

    The beta prior has the mean and the spread of the hosts' own rates (method of moments, hosts
    weighted equally); with one host, or hosts that do not differ, it counts as much as the hosts' mean size.
    A null host is a host of its own."""
    hosts = staged(scored.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("host_docs"), F.sum(F.col(failed).cast("long")).alias("host_failures")), "hosts")
    rate = F.col("host_failures") / F.col("host_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"),
                      F.avg("host_docs").alias("size"), F.avg(1 / F.col("host_docs")).alias("inverse"))
    # the spread between hosts beyond what chance adds to their observed rates
    own = F.col("spread") - F.col("mean") * (1 - F.col("mean")) * F.col("inverse")
    weight = F.when(own > 0, F.least(F.col("mean") * (1 - F.col("mean")) / own, F.col("size"))).otherwise(F.col("size"))
    prior = prior.select("mean", weight.alias("weight"))
    shrunk = (F.col("host_failures") + F.col("mean") * F.col("weight")) / (F.col("host_docs") + F.col("weight"))
    return hosts.join(F.broadcast(prior)).select(
        "host", "host_docs", "host_failures", shrunk.alias("host_failure_rate"),
        (shrunk <= max_rate).alias("host_kept"))


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text", key: str = "doc_id",
                    max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Measures and verdict of every document: ``kept`` is false when the text itself fails or when
    its host's shrunk failure rate exceeds ``max_rate``. Repeated rows are judged separately."""
    scored = staged(with_text_measures(docs.select(key, F.col(host).alias("host"), F.col(text).alias("text")), "text")
                    .drop("text"), "text-measures")
    verdicts = host_verdicts(scored, "host", max_rate=max_rate)
    judged = scored.alias("d").join(verdicts.alias("h"), F.col("d.host").eqNullSafe(F.col("h.host")))
    return judged.select(
        f"d.{key}", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("host_kept")).alias("kept"), F.col("d.host").alias("host"), "host_failure_rate")


def keep_good_documents(docs: DataFrame, host: str = "source", text: str = "text",
                        max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that pass their own rules and whose host passes.

    The text rules run once for the host rates and once more on the way out, which costs less than
    shuffling all texts to join them with verdicts by document."""
    failed = with_text_measures(docs.select(F.col(host).alias("host"), F.col(text).alias("text")), "text")
    verdicts = staged(host_verdicts(failed.select("host", "base_failed"), "host", max_rate=max_rate)
                      .where("host_kept").select(F.col("host").alias("__host")), "kept-hosts")
    passing = with_text_measures(docs.select(F.struct("*").alias("__row"), F.col(text).alias("__text")), "__text")
    return (passing.where("not base_failed").select("__row")
            .join(verdicts, F.col(f"__row.{host}").eqNullSafe(F.col("__host")), "left_semi").select("__row.*"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and keep-or-reject verdict of every document, its source taken as the host."""
    return judge_documents(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
