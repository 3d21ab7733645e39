"""Ranking, cumulative and moving windows, and additive seasonal decomposition.

Rank, row number, cumulative sum and running total go through :mod:`tablelens.operators.ordering`
so that a partition key with few values (or one hot value) never lands in a single task. Rank and
the RANGE-frame cumulative sum work on the table of distinct (partition, value) pairs with their
counts, which is usually far smaller than the rows, and join the result back.

Moving averages and trends are ordinary sliding windows over slices of each series. Rows near a
slice's edge are copied into the neighbouring slice and dropped again after the window, so every row
sees its whole frame and a long series is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.operators.ordering import running_totals


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    out = left.join(right, cond)
    for k in keys:
        out = out.drop(right[k])
    return out


def window_rank(df: DataFrame, partition_col: str, order_col: str, out: str = "rank") -> DataFrame:
    """``rank`` within each partition by ``order_col`` descending (nulls last, NaN first): one plus
    the number of rows of the partition with a strictly greater value, so ties share a rank and
    leave a gap."""
    distinct = df.groupBy(col(partition_col), col(order_col)).agg(F.count(F.lit(1)).alias("__cnt"))
    ranked = running_totals(distinct, [partition_col], [col(order_col).desc_nulls_last()],
                            {"__upto": F.col("__cnt")})
    ranked = ranked.select(partition_col, order_col,
                           (F.col("__upto") - F.col("__cnt") + 1).cast("int").alias(out))
    return _null_safe_join(df, ranked, [partition_col, order_col])


def window_row_number(df: DataFrame, partition_col: str, order: Sequence[Column], out: str = "row_num") -> DataFrame:
    """1-based position within each partition in ``order`` (give tie-breakers for determinism)."""
    res = running_totals(df, [partition_col], order, {})
    return res.withColumn(out, F.col("__rn").cast("int")).drop("__rn")


def window_cumsum(df: DataFrame, partition_col: str, order_col: str, out: str = "cumsum") -> DataFrame:
    """Sum of ``order_col`` over the rows of the partition whose value is greater than or equal to
    this row's (descending RANGE frame: tied rows share one total; null rows get the partition's
    whole sum)."""
    distinct = df.groupBy(col(partition_col), col(order_col)).agg(F.sum(col(order_col)).alias("__s"))
    summed = running_totals(distinct, [partition_col], [col(order_col).desc_nulls_last()],
                            {out: F.col("__s")})
    summed = summed.select(partition_col, order_col, out)
    return _null_safe_join(df, summed, [partition_col, order_col])


def running_total(df: DataFrame, partition_col: str, order: Sequence[Column], value: str) -> DataFrame:
    """Add ``{value}_running_total``: the sum of non-null ``value`` over this row and all earlier
    rows of its partition in ``order`` (ROWS frame), null until the first non-null value."""
    return running_totals(df, [partition_col], order, {f"{value}_running_total": col(value)}).drop("__rn")


# Rows of one series that a single sliding-window task group holds.
SLICE_ROWS = 100_000


def sliding_mean(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, before: int,
                 after: int, out: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add ``out``, the mean of the non-null values from ``before`` rows before to ``after`` rows after
    each row of its series in ``order`` (which should be total), and ``__rn``, the 1-based position in
    the series. A NaN makes the means of just those frames NaN that hold it."""
    placed = running_totals(df, keys, order, {})
    at = F.col("__rn") - 1
    slices = F.sequence(F.floor(F.greatest(at - after, F.lit(0)) / slice_rows), F.floor((at + before) / slice_rows))
    copied = placed.select("*", F.explode(slices).alias("__slice"))
    frame = Window.partitionBy(*[col(k) for k in keys], "__slice").orderBy("__rn").rowsBetween(-before, after)
    averaged = copied.withColumn(out, F.avg(col(value)).over(frame))
    return averaged.where(F.col("__slice") == F.floor(at / slice_rows)).drop("__slice")


def moving_avg(df: DataFrame, partition_col: str, order: Sequence[Column], value: str,
               window_size: int = 3) -> DataFrame:
    """Add ``moving_avg_{value}``: mean of non-null values over this row and up to
    ``window_size - 1`` preceding rows of the partition (``order`` should be total)."""
    return sliding_mean(df, [partition_col], order, value, window_size - 1, 0, f"moving_avg_{value}").drop("__rn")


def trend_frame(period: int) -> tuple[int, int]:
    """Rows before and after the centred trend: -12..12 for 24 and -4..3 for 7, i.e. from
    -ceil(period / 2) to floor(period / 2); always period + 1 rows."""
    return -((period + 1) // 2), period // 2


def seasonal_decompose(df: DataFrame, series_cols: Sequence[str], order: Sequence[Column], value: str,
                       period: int = 24) -> DataFrame:
    """Additive decomposition by position within each series: ``trend`` (centred moving mean over
    the rows that exist), ``detrended``, ``seasonal`` (mean detrended value of the series' rows with
    the same position mod ``period``, not re-centred) and ``residual``. ``value`` must be non-null.

    The seasonal means are a ``groupBy`` on (series, phase) joined back, so neither a long series nor
    a phase is ever a single window task."""
    lo, hi = trend_frame(period)
    keys = list(series_cols)
    return _seasonal_parts(sliding_mean(df, keys, order, value, -lo, hi, "trend"), df.columns, keys, value, period)


def _seasonal_parts(pre: DataFrame, columns: Sequence[str], keys: Sequence[str], value: str,
                    period: int) -> DataFrame:
    """From rows with ``__rn`` and ``trend``: detrended, seasonal (groupBy series and phase, joined
    back) and residual."""
    staged = (pre.withColumn("detrended", col(value) - F.col("trend"))
              .withColumn("__phase", F.pmod(F.col("__rn") - 1, F.lit(period))))
    phase_means = staged.groupBy(*[col(k) for k in keys], "__phase").agg(F.avg("detrended").alias("seasonal"))
    out = _null_safe_join(staged, phase_means, [*keys, "__phase"])
    out = out.withColumn("residual", F.col("detrended") - F.col("seasonal"))
    return out.select(*columns, "trend", "detrended", "seasonal", "residual")
