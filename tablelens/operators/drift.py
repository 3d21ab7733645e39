"""How far the values of a table's columns differ from one period to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import col, present_value
from tablelens.operators.ordering import running_totals
from tablelens.session import materialize

_VALUE = ["column_name", "period", "number", "text"]


def _value_counts(df: DataFrame, period: Column, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """``n`` rows per column, period and value, which is a number, a text or missing."""
    no_number, no_text = F.lit(None).cast("double").alias("number"), F.lit(None).cast("string").alias("text")
    entries = ([F.struct(F.lit(c).alias("column_name"), present_value(df, c).alias("number"), no_text) for c in numbers]
               + [F.struct(F.lit(c).alias("column_name"), no_number, col(c).alias("text")) for c in texts])
    return df.select(period.alias("period"), F.inline(F.array(*entries))).groupBy(*_VALUE).agg(F.count("*").alias("n"))


def period_drift(df: DataFrame, period: Column, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """One row per column and period that has rows: ``row_count``, ``missing_share`` (null or NaN) and
    ``distance`` from the latest earlier period that has rows.

    For numbers the distance is the greatest difference between the shares of values up to any x, for texts
    half the summed differences of each value's share; both lie between 0 and 1. It is null in the first
    period and where either period has only missing values. Rows are reduced to counts of values before
    anything is sorted, and the sorted counts of a column are spread over many tasks."""
    counts = materialize(_value_counts(df, period, numbers, texts))
    is_present = F.col("number").isNotNull() | F.col("text").isNotNull()
    in_time = Window.partitionBy("column_name").orderBy("period")
    sizes = materialize(
        counts.groupBy("column_name", "period")
        .agg(F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(is_present, F.col("n"))), F.lit(0)).alias("present"))
        .select("*", F.lag("present").over(in_time).alias("present_before"), F.lead("period").over(in_time).alias("next")))

    # each value counts in its own period, and as the earlier one in the next
    present, none = counts.where(is_present), F.lit(0).cast("long")
    earlier = (present.join(sizes.where("next IS NOT NULL").select("column_name", "period", "next"), ["column_name", "period"])
               .select("column_name", F.col("next").alias("period"), "number", "text", none.alias("now"), F.col("n").alias("before")))
    values = (present.select(*_VALUE, F.col("n").alias("now"), none.alias("before")).unionByName(earlier)
              .groupBy(*_VALUE).agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    upto = running_totals(values.where("number IS NOT NULL"), ["column_name", "period"], [F.col("number").asc()],
                          {"now": F.col("now"), "before": F.col("before")})

    def differences(shares: DataFrame, summary: Column) -> DataFrame:
        gap = F.abs(F.try_divide("now", "present") - F.try_divide("before", "present_before"))
        return (shares.join(sizes, ["column_name", "period"]).select("column_name", "period", gap.alias("gap"))
                .groupBy("column_name", "period").agg(summary.alias("distance")))

    distances = differences(upto, F.max("gap")).unionByName(
        differences(values.where("text IS NOT NULL"), F.sum("gap") / 2))
    comparable = (F.col("present") > 0) & (F.col("present_before") > 0)
    return sizes.join(distances, ["column_name", "period"], "left").select(
        "column_name", "period", "row_count", ((F.col("row_count") - F.col("present")) / F.col("row_count")).alias("missing_share"),
        F.when(comparable, F.least("distance", F.lit(1.0))).alias("distance"))
