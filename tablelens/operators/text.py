"""Word counting over a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col


def word_count(df: DataFrame, text_column: str) -> DataFrame:
    """Split each text on runs of white space, drop empty tokens, lower-case (Unicode rules, so
    punctuation stays part of a token) and count: ``word``, ``count``, most frequent first. Tokens
    are counted map side before the shuffle, so long texts cost one row per distinct word and
    task."""
    words = df.select(F.explode(F.split(col(text_column), r"\s+")).alias("word")).where(F.col("word") != "")
    return (words.groupBy(F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc()))
