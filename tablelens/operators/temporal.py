"""Joins by time: the latest earlier row of a key (as-of join), points within intervals, and intervals
that overlap.

The as-of join puts both tables in one order by key and time and spreads it over all tasks. Each task
carries the last row seen along its slices of a key, and what a slice inherits from the tasks before it
comes from a small table with one row per slice. So a key with a third of all rows is shared by many
tasks, and no pairs of rows are formed.

The interval join files every interval under cells as wide as itself, rounded up to a power of two, so it
lies in at most two of them. A point looks up its one cell of each width in use. Each pair therefore
meets once, whether intervals last milliseconds or years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.operators.ordering import sorted_positions


def asof_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_time: str | Column, right_time: str | Column,
              columns: dict[str, str], tie: str | None = None, allow_equal: bool = False) -> DataFrame:
    """Every row of ``left`` with the latest row of ``right`` that has the same ``on`` values and an earlier
    time (or the same time, with ``allow_equal``); of several at that time, the one with the greatest ``tie``.

    ``columns`` maps columns of ``right`` to their names in the result; they are null without a match. Null
    keys and null times match nothing. Both times must have one type."""
    keys = [f"__k{i}" for i in range(len(on))]
    key_columns = [col(k).alias(name) for k, name in zip(on, keys)]
    last_at = F.struct(*[col(c).alias(f"c{i}") for i, c in enumerate(columns)])
    usable = [k.isNotNull() for k in map(F.col, keys)] + [F.col("__t").isNotNull()]
    matchable = usable[0]
    for u in usable[1:]:
        matchable = matchable & u
    row = F.struct(*[col(c) for c in left.columns])
    ours = left.select(*key_columns, col(left_time).alias("__t"), row.alias("__row"), F.lit(not allow_equal).alias("__first"))
    theirs = right.select(*key_columns, col(right_time).alias("__t"), last_at.alias("__last"),
                          (col(tie) if tie else F.lit(0)).alias("__tie"), F.lit(allow_equal).alias("__first")).where(matchable)
    # at one time, the rows that must not see the others come first
    placed = sorted_positions(ours.where(matchable).unionByName(theirs, allowMissingColumns=True),
                              [*map(F.col, keys), F.col("__t"), F.desc("__first"), F.col("__tie").asc_nulls_first()])

    within = Window.partitionBy("__p", *keys).orderBy("__l").rowsBetween(Window.unboundedPreceding, 0)
    seen = placed.select("__p", *keys, "__row", F.last("__last", ignorenulls=True).over(within).alias("__own")).where("__row is not null")
    ends = placed.where("__last is not null").groupBy("__p", *keys).agg(F.max_by("__last", "__l").alias("__end"))
    slices = placed.select("__p", *keys).distinct().join(ends, ["__p", *keys], "left")
    before = Window.partitionBy(*keys).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    inherited = slices.select("__p", *keys, F.last("__end", ignorenulls=True).over(before).alias("__before"))
    match = F.coalesce("__own", "__before")
    found = seen.join(inherited, ["__p", *keys], "left").select(
        "__row.*", *[match[f"c{i}"].alias(name) for i, name in enumerate(columns.values())])
    rest = ours.where(~F.coalesce(matchable, F.lit(False))).select("__row.*")
    return found.unionByName(rest, allowMissingColumns=True)


def _micros(time: Column) -> Column:
    return F.unix_micros(time.cast("timestamp"))


def interval_join(points: DataFrame, intervals: DataFrame, at: str, start: str, end: str) -> DataFrame:
    """All pairs of a point and an interval with ``start`` <= ``at`` <= ``end``, with the columns of both
    tables, whose names must differ. Times are timestamps or dates. Null times and intervals that end before
    they start match nothing. Repeated rows count each time."""
    if set(points.columns) & set(intervals.columns):
        raise ValueError("the two tables must not share column names")
    length = _micros(col(end)) - _micros(col(start))
    # the number of bits of the length: cells of that width are longer than the interval
    filed = intervals.where(length >= 0).withColumn("__bits", F.length(F.conv(length.cast("string"), 10, 2)))

    def cell(time: Column) -> Column:
        return F.call_function("shiftright", _micros(time), F.col("__bits"))

    filed = filed.withColumn("__cell", F.explode(F.array_distinct(F.array(cell(col(start)), cell(col(end))))))
    widths = filed.agg(F.collect_set("__bits")).scalar()  # at most 63 different ones
    looking = points.where(col(at).isNotNull()).withColumn("__bits", F.explode(widths)).withColumn("__cell", cell(col(at)))
    return (looking.join(filed, ["__bits", "__cell"]).where(col(at).between(col(start), col(end)))
            .select(*[col(c) for c in (*points.columns, *intervals.columns)]))


def overlap_join(left: DataFrame, right: DataFrame, left_span: tuple[str, str], right_span: tuple[str, str]) -> DataFrame:
    """All pairs of intervals that share at least one instant, each once, ends included. ``left_span`` and
    ``right_span`` name the start and end columns. Two intervals overlap if one starts within the other."""
    (a, a_end), (b, b_end) = left_span, right_span
    names = [col(c) for c in (*left.columns, *right.columns)]
    later_right = interval_join(right.where(col(b) <= col(b_end)), left, b, a, a_end)
    later_left = interval_join(left.where(col(a) <= col(a_end)), right, a, b, b_end).where(col(a) > col(b))
    return later_right.select(*names).unionByName(later_left.select(*names))
