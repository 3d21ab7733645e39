"""Licence scans by canonical digests: a text is a known licence if both have the same canonical form.

Case, punctuation, white space, copyright lines and equivalent spellings do not count. The digest of
the canonical form is looked up among the digests of known licences with a hash join. A document is
looked up as a whole, and so is each of its lines, because a notice often stands on a line of its own.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.license_texts import KNOWN_LICENSES

#: spellings that licence texts use for one another, in canonical form
EQUIVALENT = (
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
    ("copyright owner", "copyright holder"), ("organisation", "organization"), ("favour", "favor"),
    ("fulfil ", "fulfill "), ("acknowledgement", "acknowledgment"), ("per cent", "percent"), ("https ", "http "),
    ("merchantibility", "merchantability"),
)

#: what a line that names the holder of a copyright holds besides "copyright", "(c)" or its sign
_OWNER = r"\d{4}|\(c\)|©|all rights reserved"

#: a line that is only about the holder: the reservation of rights, or "copyright" before a name and
#: not before a word with which the terms of a licence go on
_HOLDER = (r"^[^\p{L}\p{N}]*(all rights reserved[^\p{L}\p{N}]*$|copyright\s+(?!(notices?|holders?|owners?|laws?|licen[cs]es?|interests?|"
           r"statements?|ownership|treat(y|ies)|disclaimers?|protection|permission|claims?|infringement|also|is|are|means|and|or|in|on|of|to|for|"
           r"as|by|line|that|which|with|under|rights?)\b))")


def _canonical_line(line: Column) -> Column:
    """A lower-cased line's letters and digits, words one space apart; empty for a copyright line."""
    owned = (line.contains("copyright") | line.contains("(c)") | line.contains("©")) & line.rlike(_OWNER)
    owned = owned | ((line.contains("copyright") | line.contains("all rights")) & line.rlike(_HOLDER))
    plain = F.concat(F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for other, usual in EQUIVALENT:
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    return F.when(owned, F.lit("")).otherwise(F.trim(plain))


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line of a text: letters and digits, lower-cased, in American spelling,
    without copyright lines and empty lines. Joined by spaces they are the text's canonical form."""
    return F.filter(F.transform(F.split(F.lower(text), "\n"), _canonical_line), lambda line: line != "")


def _digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def known_digests(spark: SparkSession, licenses: Iterable[tuple[str, str]] = KNOWN_LICENSES) -> DataFrame:
    """(license, digest) of known licence texts; texts with the same canonical form give one row."""
    texts = spark.createDataFrame(list(licenses), "license string, text string")
    return texts.groupBy(_digest(F.array_join(canonical_lines(F.col("text")), " ")).alias("digest")).agg(F.min("license").alias("license"))


def find_licenses(docs: DataFrame, licenses: Iterable[tuple[str, str]] = KNOWN_LICENSES, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row (key, license, whole_text, n_lines) per document and licence found in it.

    ``whole_text`` tells whether the document as a whole is that licence, ``n_lines`` how many of its
    lines are. Null and empty texts have none; rows that repeat a key count as one document. The list
    of licences is part of the program, so its digests are small enough to go to every task."""
    known = F.broadcast(known_digests(docs.sparkSession, licenses))
    # whole text first, then its lines; a single line is the whole text
    parts = F.get(F.transform(F.array(canonical_lines(F.col(text))), lambda lines: F.concat(
        F.array(_digest(F.array_join(lines, " "))),
        F.when(F.size(lines) > 1, F.transform(lines, _digest)).otherwise(F.array().cast("array<string>")))), 0)
    units = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.posexplode(parts).alias("at", "digest"))
    found = units.join(known, "digest").select("key", "license", (F.col("at") == 0).alias("whole"))
    return found.groupBy("key", "license").agg(
        F.max("whole").alias("whole_text"), F.count(F.when(~F.col("whole"), 1)).alias("n_lines")).withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents consist of or state on a line of their own."""
    return find_licenses(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
