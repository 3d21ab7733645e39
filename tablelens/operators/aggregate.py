"""Grouped, cube, rollup, pivot, time-bucket, percentile and weighted aggregations.

Every operator is one ``groupBy``/``cube``/``rollup`` whose partial aggregation runs map side, so a
hot key (one customer holding a third of the rows) is already collapsed to one row per task before
the shuffle. Outputs have stable names and types; nothing is collected or written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import col, numeric_columns, present_value, readable_time, string_columns
from tablelens.operators.quantiles import REPORT_ACCURACY, RankTarget, exact_order_statistics

_AGGS: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "stddev": F.stddev_samp,
    "variance": F.var_samp,
}


def _agg(fn: str, c: Column) -> Column:
    if fn in _AGGS:
        return _AGGS[fn](c)
    if not SparkSession.active().catalog.functionExists(fn):
        raise ValueError(f"unknown aggregate {fn!r}")
    return F.call_function(fn, c)


def multi_level_agg(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Group by several keys (no subtotals). Per measure: ``_sum``, ``_avg``, ``_min``, ``_max``,
    ``_stddev`` (sample) and ``_count`` (non-null values). Nulls are skipped; NaN propagates."""
    exprs = []
    for m in measures:
        c = col(m)
        exprs += [F.sum(c).alias(f"{m}_sum"), F.avg(c).alias(f"{m}_avg"), F.min(c).alias(f"{m}_min"),
                  F.max(c).alias(f"{m}_max"), F.stddev_samp(c).alias(f"{m}_stddev"),
                  F.count(c).alias(f"{m}_count")]
    return df.groupBy(*[col(k) for k in keys]).agg(*exprs)


def auto_agg(df: DataFrame, group_cols: Sequence[str] | None = None,
             agg_cols: Sequence[str] | None = None) -> DataFrame:
    """Group by the given keys (default: the first string column) and give ``_sum``, ``_avg``,
    ``_min``, ``_max`` and ``_count`` of the given measures (default: every numeric column, ids
    included). Integral sums are exact ``decimal(38,0)`` so they cannot overflow."""
    keys = list(group_cols) if group_cols else string_columns(df)[:1]
    if not keys:
        raise ValueError("no string column to group by")
    measures = list(agg_cols) if agg_cols else [c for c in numeric_columns(df) if c not in keys]
    if not measures:
        raise ValueError("no numeric column to aggregate")
    exprs = []
    for m in measures:
        c = col(m)
        integral = isinstance(df.schema[m].dataType, T.IntegralType)
        total = F.sum(c.cast("decimal(38,0)")) if integral else F.sum(c)
        exprs += [total.alias(f"{m}_sum"), F.avg(c).alias(f"{m}_avg"), F.min(c).alias(f"{m}_min"),
                  F.max(c).alias(f"{m}_max"), F.count(c).alias(f"{m}_count")]
    return df.groupBy(*[col(k) for k in keys]).agg(*exprs)


def group_sum(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Total and row count per key, largest total first."""
    return (df.groupBy(col(key))
            .agg(F.sum(col(measure)).alias(f"total_{measure}"), F.count(F.lit(1)).alias("count"))
            .orderBy(F.col(f"total_{measure}").desc_nulls_last()))


def group_count(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (null is one group)."""
    return df.groupBy(col(key)).agg(F.count(F.lit(1)).alias("count"))


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Exact number of distinct values, null counted as one value. Distinct keys are found by a
    shuffle on the value (partial distinct map side), never on the driver."""
    c = col(column)
    return df.agg((F.count_distinct(c) + F.max(c.isNull().cast("int")).cast("long")).alias("distinct_count")) \
        .select(F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"))


def cube_agg(df: DataFrame, dimensions: Sequence[str], measures: Mapping[str, Sequence[str] | str]) -> DataFrame:
    """Every combination of ``dimensions`` with subtotals and a grand total. ``measures`` maps a
    column to ``sum``, ``avg`` or ``count`` (or a list of them); outputs are ``{m}_{fn}``.
    ``grouping_id`` tells a rolled-up null from a null key (first dimension is the high bit)."""
    exprs = []
    for m, fns in measures.items():
        for fn in [fns] if isinstance(fns, str) else fns:
            if fn not in ("sum", "avg", "mean", "count", "min", "max"):
                raise ValueError(f"unknown aggregate {fn!r}")
            exprs.append(_agg(fn, col(m)).alias(f"{m}_{fn}"))
    return df.cube(*[col(d) for d in dimensions]).agg(F.grouping_id().cast("int").alias("grouping_id"), *exprs)


def rollup_agg(df: DataFrame, hierarchy: Sequence[str], measure: str) -> DataFrame:
    """Prefix subtotals of a hierarchy and the grand total: ``{m}_sum``, ``{m}_avg`` and the row
    ``count``, with ``grouping_id``."""
    c = col(measure)
    return df.rollup(*[col(h) for h in hierarchy]).agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum(c).alias(f"{measure}_sum"), F.avg(c).alias(f"{measure}_avg"), F.count(F.lit(1)).alias("count"))


def pivot_agg(df: DataFrame, index: str, pivot: str, value: str, agg: str = "sum",
              values: Sequence | None = None) -> DataFrame:
    """One row per index value and one column per pivot value. Pass ``values`` to skip the extra
    job that discovers them. ``count`` counts rows; empty cells are null. ``agg`` may name any Spark
    aggregate of one column; an unknown name is a ``ValueError``. The median is exact, leaves out NaN
    and never gathers a cell's values in one task."""
    if agg == "median":
        base = df.select(col(index).alias("__index"), col(pivot).alias("__cell"), present_value(df, value).alias("__v"))
        if values is not None:
            base = base.where(F.col("__cell").isin(list(values)))
        cells = exact_median(base, ["__index", "__cell"], "__v", "__median")
        wide = cells.groupBy("__index").pivot("__cell", list(values) if values is not None else None).agg(F.first("__median"))
        rows = df.select(col(index)).distinct()
        return rows.join(wide, col(index).eqNullSafe(F.col("__index")), "left").drop("__index")
    grouped = df.groupBy(col(index)).pivot(pivot, list(values) if values is not None else None)
    if agg == "count":
        return grouped.agg(F.count(F.lit(1)))
    return grouped.agg(_agg(agg, col(value)))


def time_bucket_agg(df: DataFrame, ts: str, value: str, interval: str = "1 hour") -> DataFrame:
    """Tumbling, epoch-aligned, half-open buckets: ``period_start``, ``period_end``, ``{v}_sum``,
    ``_avg``, ``_min``, ``_max`` and the row ``count``. Only non-empty buckets, ordered by start.
    A text column is read as by ``readable_time``; rows without a readable time are left out."""
    c = col(value)
    when = readable_time(col(ts)) if ts in string_columns(df) else col(ts)
    return (df.withColumn("__ts", when).where(F.col("__ts").isNotNull())
            .groupBy(F.window("__ts", interval).alias("w"))
            .agg(F.sum(c).alias(f"{value}_sum"), F.avg(c).alias(f"{value}_avg"), F.min(c).alias(f"{value}_min"),
                 F.max(c).alias(f"{value}_max"), F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("period_start"), F.col("w.end").alias("period_end"),
                    f"{value}_sum", f"{value}_avg", f"{value}_min", f"{value}_max", "count")
            .orderBy("period_start"))


def percentile_label(p: float) -> str:
    """0.25 -> p25, 0.999 -> p99_9, 0.29 -> p29."""
    text = f"{round(p * 100, 6):g}"
    return "p" + text.replace(".", "_")


def group_percentiles(df: DataFrame, group: str, value: str, percentiles: Sequence[float] | None = None,
                      accuracy: int = REPORT_ACCURACY, exact: bool = False) -> DataFrame:
    """Approximate percentiles per group (rank error at most n / accuracy), one column per
    probability. ``exact=True`` returns the exact lower quantiles instead."""
    ps = list(percentiles) if percentiles else [0.25, 0.5, 0.75, 0.95]
    labels = [percentile_label(p) for p in ps]
    v = present_value(df, value)
    if exact:
        from tablelens.operators.quantiles import lower_quantile
        base = df.select(col(group).alias("__g"), v.alias("__v"))
        stats = exact_order_statistics(base, ["__g"], "__v", [lower_quantile(lb, p) for lb, p in zip(labels, ps)])
        keys = base.select("__g").distinct()
        joined = keys.join(stats, keys["__g"].eqNullSafe(stats["__g"]), "left")
        return joined.select(keys["__g"].alias(group), *labels)
    q = F.percentile_approx(v, ps, accuracy)
    return (df.groupBy(col(group)).agg(q.alias("__q"))
            .select(col(group), *[F.col("__q")[i].alias(lb) for i, lb in enumerate(labels)]))


def weighted_avg(df: DataFrame, group: str, value: str, weight: str) -> DataFrame:
    """``Σ(v·w) / Σw`` per group, where the denominator includes the weight of rows with a null
    value; null when the total weight is 0 or null. Also ``total_weight`` and row ``count``."""
    v, w = col(value), col(weight)
    return df.groupBy(col(group)).agg(
        F.try_divide(F.sum(v * w), F.sum(w)).alias(f"{value}_weighted_avg"),
        F.sum(w).alias("total_weight"),
        F.count(F.lit(1)).alias("count"),
    ).select(col(group), F.when(F.col("total_weight") != 0, F.col(f"{value}_weighted_avg"))
             .alias(f"{value}_weighted_avg"), "total_weight", "count")


def global_moments(df: DataFrame, value: str,
                   transform: Callable[[Column], Column] = lambda x: F.pow(F.sin(x), 2)) -> DataFrame:
    """One row over the whole table: count, sum, mean, min, max and population stddev of the
    non-missing values, and ``transformed_sum`` = Σ transform(x) (default sin(x)²)."""
    x = present_value(df, value)
    return df.select(x.alias("__x")).agg(
        F.count("__x").alias("count"), F.sum("__x").alias("sum"), F.avg("__x").alias("mean"),
        F.min("__x").alias("min"), F.max("__x").alias("max"), F.stddev_pop("__x").alias("stddev"),
        F.sum(transform(F.col("__x"))).alias("transformed_sum"))


def exact_median(df: DataFrame, group_cols: Sequence[str], value: str | Column, out: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for even counts), computed with the
    two-pass bracket method so no group is ever collected."""
    targets = [RankTarget("__m1", 0.5, lambda n: F.floor((n + 1) / 2)),
               RankTarget("__m2", 0.5, lambda n: F.floor(n / 2) + 1)]
    stats = exact_order_statistics(df, group_cols, value, targets)
    return stats.select(*group_cols, ((F.col("__m1") + F.col("__m2")) / 2).alias(out))


def grouped_apply(df: DataFrame, key: Column, key_name: str,
                  aggregate: Column | Callable[[DataFrame, str], DataFrame],
                  out: str = "value") -> DataFrame:
    """Group rows by a computed key and apply a user aggregate.

    ``aggregate`` is either an aggregate ``Column`` (a built-in or a grouped-aggregate pandas UDF)
    or a function ``(df_with_key, key_name) -> DataFrame`` keyed by ``key_name``, for aggregates
    such as an exact median that are better written as a small plan. Every group also reports
    ``rows``, its row count.

    Built-in aggregates combine partial results map side. A grouped-aggregate pandas UDF receives
    each group's values in one task, so use it for groups of bounded size; for unbounded groups
    express the aggregate as a plan (as ``median_of`` does).
    """
    keyed = df.withColumn(key_name, key)
    counts = keyed.groupBy(key_name).agg(F.count(F.lit(1)).alias("rows"))
    if isinstance(aggregate, Column):
        result = keyed.groupBy(key_name).agg(aggregate.alias(out))
    else:
        result = aggregate(keyed, key_name)
    result = result.withColumnRenamed(key_name, "__key")
    return counts.join(result, F.col(key_name).eqNullSafe(F.col("__key")), "left").drop("__key")


def median_of(value: str) -> Callable[[DataFrame, str], DataFrame]:
    """A grouped_apply aggregate: exact median of the non-missing values of ``value``."""
    def run(keyed: DataFrame, key_name: str) -> DataFrame:
        base = keyed.select(key_name, present_value(keyed, value).alias("__v"))
        return exact_median(base, [key_name], "__v", f"median_{value}")
    return run


__all__ = [
    "multi_level_agg", "auto_agg", "group_sum", "group_count", "distinct_count", "cube_agg", "rollup_agg",
    "pivot_agg", "time_bucket_agg", "group_percentiles", "percentile_label", "weighted_avg", "global_moments",
    "exact_median", "grouped_apply", "median_of",
]
