"""Global order without a single task: distributed row index and running totals, plus top-k,
top-n per group and a bounded preview.

A window with a low-cardinality ``PARTITION BY`` (four store regions, one house account holding a
tenth of all rows) puts a whole key into one task. Here the table is range-partitioned on the full
order (partition keys first, then the order columns), so a hot key is spread over many physical
partitions. Each row records its physical partition and its position in it, and the result is cut
from lineage with ``checkpoint()`` in the shared checkpoint folder, so both branches below see the
same numbering even after an executor is lost. Running values are then computed within each
(physical partition, key) slice, and the slice totals become offsets through a window over the tiny
slice table, whose size is bounded by partitions + keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import col
from tablelens.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id() = partition id << 33 | row number in partition

def _surrogate(df: DataFrame, name: str, i: int) -> list[Column]:
    """Non-null join keys standing for a nullable partition key: (is null, value or a default)."""
    dtype = df.schema[name].dataType
    c = col(name)
    if isinstance(dtype, T.StringType):
        default = F.lit("")
    elif isinstance(dtype, T.NumericType):
        default = F.lit(0).cast(dtype)
    elif isinstance(dtype, T.BooleanType):
        default = F.lit(False)
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        default = F.lit(0).cast("timestamp").cast(dtype)
    else:
        c = F.to_json(F.struct(c))
        default = F.lit("")
    return [c.isNull().alias(f"__kn{i}"), F.coalesce(c, default).alias(f"__kv{i}")]


def sorted_positions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``, then add ``__p`` (physical partition, in
    global order) and ``__l`` (0-based position in it). The result is checkpointed."""
    s = (df.orderBy(*order)
         .withColumn("__p", F.spark_partition_id())
         .withColumn("__l", F.monotonically_increasing_id()))
    s = s.withColumn("__l", F.col("__l") - F.shiftleft(F.col("__p").cast("long"), _LOCAL_BITS))
    return materialize(s)


def running_totals(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column],
                   values: Mapping[str, Column]) -> DataFrame:
    """Add, for each ``name -> expr`` in ``values``, the running sum of ``expr`` over this row and
    every earlier row of its partition in ``order`` (a ROWS frame), as column ``name``; null while
    only nulls have been seen. Also adds ``__rn``, the 1-based row number in the partition.
    ``order`` must be a total order for the result to be deterministic."""
    keys = list(partition_cols)
    names = list(values)
    vcols = [f"__v{i}" for i in range(len(names))]
    base = df.select("*", *[e.alias(v) for v, e in zip(vcols, values.values())])
    surrogates = [s for i, k in enumerate(keys) for s in _surrogate(base, k, i)]
    base = base.select("*", *surrogates)
    skeys = [f"__kn{i}" for i in range(len(keys))] + [f"__kv{i}" for i in range(len(keys))]
    s = sorted_positions(base, [col(k).asc_nulls_first() for k in keys] + list(order))

    slice_keys = ["__p", *skeys]
    w_local = Window.partitionBy(*slice_keys).orderBy("__l").rowsBetween(Window.unboundedPreceding, 0)
    local = s.select("*", F.row_number().over(w_local).alias("__lrn"),
                     *[F.sum(v).over(w_local).alias(f"__ls{i}") for i, v in enumerate(vcols)],
                     *[F.count(v).over(w_local).alias(f"__lc{i}") for i, v in enumerate(vcols)])

    totals = s.groupBy(*slice_keys).agg(F.count(F.lit(1)).alias("__tn"),
                                        *[F.sum(v).alias(f"__ts{i}") for i, v in enumerate(vcols)],
                                        *[F.count(v).alias(f"__tc{i}") for i, v in enumerate(vcols)])
    w_prev = (Window.partitionBy(*skeys) if skeys else Window.partitionBy()).orderBy("__p") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*slice_keys,
                            F.coalesce(F.sum("__tn").over(w_prev), F.lit(0)).alias("__on"),
                            *[F.coalesce(F.sum(f"__ts{i}").over(w_prev), F.lit(0)).alias(f"__os{i}")
                              for i in range(len(vcols))],
                            *[F.coalesce(F.sum(f"__tc{i}").over(w_prev), F.lit(0)).alias(f"__oc{i}")
                              for i in range(len(vcols))])
    joined = local.join(offsets, on=slice_keys)
    outs = [(F.col("__on") + F.col("__lrn")).alias("__rn")]
    for i, name in enumerate(names):
        seen = F.col(f"__oc{i}") + F.col(f"__lc{i}")
        total = F.col(f"__os{i}") + F.coalesce(F.col(f"__ls{i}"), F.lit(0))
        outs.append(F.when(seen > 0, total).alias(name))
    keep = [c for c in df.columns if c not in names]
    return joined.select(*[col(c) for c in keep], *outs)


def with_row_index(df: DataFrame, order: Sequence[Column], name: str = "row_index") -> DataFrame:
    """Add a 0-based global row index in ``order`` (which should be total), from sorted, checkpointed
    partitions and their offsets."""
    s = sorted_positions(df, order)
    counts = s.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__p", F.coalesce(
        F.sum("__n").over(Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__o"))
    return (s.join(F.broadcast(offsets), on="__p")
            .select(*[col(c) for c in df.columns], (F.col("__o") + F.col("__l")).alias(name)))


def sort_top_k(df: DataFrame, order: Sequence[Column], k: int | None = None) -> DataFrame:
    """Global sort, optionally cut to the first ``k`` rows (planned as a per-task top-k merge)."""
    s = df.orderBy(*order)
    return s.limit(k) if k is not None else s


def top_n_by_group(df: DataFrame, group: str, order: Sequence[Column], n: int = 10, rank: str | None = None) -> DataFrame:
    """At most ``n`` whole rows per group, first in ``order``, numbered from 1 in the column ``rank`` if one is
    named. Spark plans the filter as a map-side group limit, so only n rows per group and task are shuffled."""
    w = Window.partitionBy(col(group)).orderBy(*order)
    first = df.withColumn(rank or "__rn", F.row_number().over(w)).where(col(rank or "__rn") <= n)
    return first if rank else first.drop("__rn")


def bounded_preview(df: DataFrame, order: Sequence[Column], full_limit: int = 5000,
                    cut_limit: int = 500) -> DataFrame:
    """The whole result when it has at most ``full_limit`` rows, else its first ``cut_limit`` rows
    in ``order``. Every row carries ``row_count`` and ``truncated``. Only ``full_limit + 1`` rows
    ever leave the per-task top-k, so this is cheap on any table size."""
    total = df.agg(F.count(F.lit(1)).alias("row_count"))
    head = df.orderBy(*order).limit(full_limit + 1)
    head = head.withColumn("__rn", F.row_number().over(Window.orderBy(*order)))
    n = total.scalar()
    return (head.where((n <= full_limit) | (F.col("__rn") <= cut_limit))
            .drop("__rn")
            .withColumn("row_count", n)
            .withColumn("truncated", n > full_limit))
