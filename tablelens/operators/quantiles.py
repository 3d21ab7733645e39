"""Exact order statistics without collecting a group.

``percentile_disc`` or ``median`` keep every distinct value of a group in one aggregation buffer,
which does not survive a group holding a third of a 100 TB table. Here an exact rank is found in
two passes:

1. ``percentile_approx`` (a mergeable sketch, partial-aggregated map side) gives, per group and
   probability ``p``, a bracket ``[lo, hi]`` that should enclose the wanted rank: the sketch has a
   rank error of about ``n / accuracy``, and the bracket is ``p -/+ 5 / accuracy`` wide.
2. Values are counted, those below ``lo`` together and those in the bracket one by one, and a
   distributed running total over the counts gives the value at the rank. It also shows whether the
   rank lies in the bracket; if not, the group's whole range is searched the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.operators.ordering import running_totals
from tablelens.session import materialize

DEFAULT_ACCURACY = 10000
# Accuracy for approximate percentiles reported to users: Spark's sketch at accuracy A can miss the
# exact rank by a little more than n / A, so reports promising n / 10,000 use ten times that.
REPORT_ACCURACY = 100_000
# Groups up to which their brackets (about 100 bytes each) are copied to every task; the rows of more
# groups meet their brackets in a shuffle.
BROADCAST_GROUPS = 100_000


@dataclass(frozen=True)
class RankTarget:
    """One wanted order statistic: its output name, the probability that places its bracket, and
    its 1-based rank as a function of the group's value count ``n``."""

    name: str
    p: float
    rank: Callable[[Column], Column]


def lower_quantile(name: str, p: float) -> RankTarget:
    """The value at rank ceil(p * n): the exact 'lower' quantile (``percentile_disc``)."""
    return RankTarget(name, p, lambda n: F.greatest(F.lit(1), F.ceil(n * F.lit(p))))


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as an ordinary key value; keeps the left key columns."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    out = left.join(right, cond, how)
    for k in keys:
        out = out.drop(right[k])
    return out


def exact_order_statistics(df: DataFrame, group_cols: Sequence[str], value: str | Column,
                           targets: Sequence[RankTarget],
                           accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group: ``n`` (non-null values) and one column per target holding the exact value at the
    target's rank (null when the group has no values).

    ``value`` must already exclude NaN (pass it through ``present_value``); nulls are ignored.
    """
    group_cols = list(group_cols)
    keys = group_cols or ["__all"]
    vals = df.select(*[col(g) for g in group_cols], col(value).cast("double").alias("__v"))
    if not group_cols:
        vals = vals.withColumn("__all", F.lit(0))
    vals = vals.where(F.col("__v").isNotNull())

    probs = sorted({t.p for t in targets})
    wide = 5.0 / accuracy
    stats = vals.groupBy(*keys).agg(
        F.count("__v").alias("__n"), F.min("__v").alias("__min"), F.max("__v").alias("__max"),
        F.percentile_approx("__v", [max(0.0, p - wide) for p in probs] + [min(1.0, p + wide) for p in probs],
                            accuracy).alias("__q"))

    def brackets(lo, hi) -> Column:
        return F.array(*[F.struct(F.lit(i).alias("t"), lo(i).alias("lo"), hi(i).alias("hi"))
                         for i in range(len(probs))]).alias("__b")

    # one small row per group, used more than once below
    stats = materialize(stats.select(*keys, "__n", "__min", "__max", brackets(
        lambda i: F.col("__q")[i], lambda i: F.col("__q")[len(probs) + i])))
    found = materialize(_values_at_ranks(vals, stats, keys, targets, probs))
    missed = " OR ".join(f"`{t.name}` IS NULL" for t in targets)
    if not found.where(missed).isEmpty():
        # the sketch was off: search the whole range of those groups, which cannot miss
        again = _join_keys(stats, found.where(missed).select(*keys), keys, "left_semi").select(*keys, "__n", brackets(
            lambda i: F.col("__min"), lambda i: F.col("__max")))
        found = found.where(f"NOT ({missed})").unionByName(_values_at_ranks(vals, materialize(again), keys, targets, probs))
    if group_cols:
        return found
    # a table without values still gives its one row
    names = ["n", *[t.name for t in targets]]
    return found.agg(*[F.max(c).alias(c) for c in names]).withColumn("n", F.coalesce("n", F.lit(0)))


def _values_at_ranks(vals: DataFrame, stats: DataFrame, keys: list[str], targets: Sequence[RankTarget],
                     probs: list[float]) -> DataFrame:
    """Per group of ``stats``: ``n`` and each target's value, or null where its rank lies outside the
    bracket. Values under a bracket are counted together; those inside are counted one by one and
    numbered by a distributed running total, so a bracket may hold any number of values."""
    small = stats.select(*keys, "__n", "__b")
    side = F.broadcast(small) if small.count() <= BROADCAST_GROUPS else small
    counted = (_join_keys(vals, side, keys)
               .select(*keys, "__n", F.explode(F.filter("__b", lambda b: F.col("__v") <= b["hi"])).alias("__x"), "__v")
               .select(*keys, "__n", F.col("__x")["t"].alias("__t"),
                       F.when(F.col("__v") >= F.col("__x")["lo"], F.col("__v")).alias("__vv"))
               .groupBy(*keys, "__n", "__t", "__vv").agg(F.count("*").alias("__c")))
    upto = running_totals(counted, [*keys, "__t"], [F.col("__vv").asc_nulls_first()], {"__upto": F.col("__c")})
    picked = []
    for t in targets:
        own, rank = F.col("__t") == probs.index(t.p), t.rank(F.col("__n"))
        below = F.coalesce(F.max(F.when(own & F.col("__vv").isNull(), F.col("__upto"))), F.lit(0))
        value = F.min(F.when(own & (F.col("__upto") >= rank), F.col("__vv")))
        picked.append(F.when(below < rank, value).alias(t.name))
    return upto.groupBy(*keys, "__n").agg(*picked).select(*keys, F.col("__n").alias("n"), *[t.name for t in targets])
