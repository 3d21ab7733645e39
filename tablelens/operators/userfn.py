"""User-defined map and reduce.

User code comes in two forms. A ``Column`` expression (or a function returning one) stays in the
JVM and is the fast path. A Python function works on Arrow batches (pandas) inside each task:
records are mapped and folded per partition first, so only one partial result per partition (or
per partition and key) is shuffled, and the final merge sees at most one value per partition.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import col
from tablelens.session import materialize, ship_package

NAMED_REDUCERS = {"sum": F.sum, "max": F.max, "min": F.min}


def _fold(values: np.ndarray | pd.Series, reducer: Callable):
    if isinstance(reducer, np.ufunc):
        return reducer.reduce(np.asarray(values))
    return functools.reduce(reducer, list(values))


def column_map_reduce(df: DataFrame, column: str, mapper: Callable[[Column], Column],
                      reducer: str | Callable, result_type: str = "double") -> DataFrame:
    """Map each value of ``column`` (null included) with ``mapper`` and reduce to one row
    ``result``. Named reducers (``sum``, ``count`` of all rows, ``max``, ``min``) run as native
    aggregates; a binary Python callable is folded per partition, then across partitions."""
    mapped = df.select(mapper(col(column)).alias("__m"))
    if reducer == "count":
        return mapped.agg(F.count(F.lit(1)).alias("result"))
    if isinstance(reducer, str):
        if reducer not in NAMED_REDUCERS:
            raise ValueError(f"unknown reducer {reducer!r}")
        return mapped.agg(NAMED_REDUCERS[reducer](F.col("__m")).cast(result_type).alias("result"))
    return row_map_reduce(mapped.where(F.col("__m").isNotNull()), lambda pdf: pdf["__m"], reducer, result_type)


def column_map_reductions(df: DataFrame, column: str, mapper: Callable[[Column], Column],
                          reducers: dict[str, str], result_type: str = "long") -> DataFrame:
    """Several named reductions of the same mapped column in one pass: ``reducers`` maps an output
    column to ``sum``, ``count`` (all rows), ``max`` or ``min``."""
    mapped = df.select(mapper(col(column)).alias("__m"))
    exprs = []
    for out, name in reducers.items():
        if name == "count":
            exprs.append(F.count(F.lit(1)).alias(out))
        elif name in NAMED_REDUCERS:
            exprs.append(NAMED_REDUCERS[name](F.col("__m")).cast(result_type).alias(out))
        else:
            raise ValueError(f"unknown reducer {name!r}")
    return mapped.agg(*exprs)


def row_map_reduce(df: DataFrame, mapper: Callable[[pd.DataFrame], pd.Series], reducer: Callable,
                   result_type: str = "double") -> DataFrame:
    """Map whole records (a pandas batch to a Series) and fold them with an associative,
    commutative binary ``reducer`` (a numpy ufunc such as ``np.add`` is folded vectorised).
    Returns one row ``result``; an empty input raises when the result is computed."""
    ship_package(df.sparkSession)
    out_schema = T.StructType([T.StructField("result", T._parse_datatype_string(result_type))])

    def fold_partition(batches):
        acc = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            part = _fold(mapper(pdf), reducer)
            acc = part if acc is None else reducer(acc, part)
        if acc is not None:
            yield pd.DataFrame({"result": [acc]})

    def fold_partials(batches):
        acc = None
        for pdf in batches:
            for v in pdf["result"]:
                acc = v if acc is None else reducer(acc, v)
        if acc is None:
            raise ValueError("row_map_reduce: empty input")
        yield pd.DataFrame({"result": [acc]})

    partials = df.mapInPandas(fold_partition, out_schema)
    # One value per input partition reaches this single task.
    return partials.repartition(1).mapInPandas(fold_partials, out_schema)


def keyed_map_reduce(df: DataFrame, emit: Callable[[DataFrame], Column] | Callable[[pd.DataFrame], pd.DataFrame],
                     reducer: str | Callable = "sum", value_type: str = "double", key_type: str = "string",
                     python_emit: bool = False, combine: bool = True) -> DataFrame:
    """Each record emits any number of (key, value) pairs; values are reduced per key.

    ``emit`` is either a function of the DataFrame returning an array-of-struct(key, value)
    ``Column`` (JVM path) or, with ``python_emit=True``, a function from a pandas batch to a pandas
    DataFrame of pairs. Returns ``key``, ``value`` and ``pairs`` (pairs emitted per key). A named
    reducer runs natively with partial aggregation; a Python reducer is applied per partition and
    key first (the combiner), so each key's final fold sees at most one value per partition.
    """
    ship_package(df.sparkSession)
    pair_schema = f"key {key_type}, value {value_type}"
    if python_emit:
        def run(batches):
            for pdf in batches:
                yield emit(pdf)[["key", "value"]]
        pairs = df.mapInPandas(run, pair_schema)
    else:
        pairs = df.select(F.inline(emit(df)))
    if isinstance(reducer, str):
        if reducer not in NAMED_REDUCERS:
            raise ValueError(f"unknown reducer {reducer!r}")
        return pairs.groupBy("key").agg(NAMED_REDUCERS[reducer]("value").cast(value_type).alias("value"),
                                        F.count(F.lit(1)).alias("pairs"))
    counted_schema = f"key {key_type}, value {value_type}, pairs long"

    def combine_partition(batches):
        parts: dict = {}
        for pdf in batches:
            for k, grp in pdf.groupby("key", dropna=False, sort=False):
                v = _fold(grp["value"], reducer)
                if k in parts:
                    parts[k] = (reducer(parts[k][0], v), parts[k][1] + len(grp))
                else:
                    parts[k] = (v, len(grp))
        if parts:
            yield pd.DataFrame({"key": list(parts), "value": [p[0] for p in parts.values()],
                                "pairs": [p[1] for p in parts.values()]})

    def merge_key(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": [pdf["key"].iloc[0]], "value": [_fold(pdf["value"], reducer)],
                             "pairs": [int(pdf["pairs"].sum())]})

    staged = pairs.mapInPandas(combine_partition, counted_schema) if combine else \
        pairs.withColumn("pairs", F.lit(1).cast("long"))
    return staged.groupBy("key").applyInPandas(merge_key, counted_schema)


def iterate_until_stable(state: DataFrame, key: str, step: Callable[[DataFrame], DataFrame], value: str = "value",
                         tolerance: float = 1e-3, max_rounds: int = 100) -> DataFrame:
    """Apply ``step`` (a DataFrame -> DataFrame keyed by ``key`` with column ``value``) until the
    largest absolute change of any key is below ``tolerance`` or ``max_rounds`` rounds have run.
    Returns the last state with ``rounds`` and ``converged``. A key that only one of two successive
    states has counts from 0.

    A round runs once: its new state is stored together with the one before, by ``checkpoint()`` in the
    shared checkpoint folder, which also cuts the lineage. The largest change is read from there."""
    def typed(df: DataFrame) -> DataFrame:
        return df.select(col(key).alias("key"), col(value).cast("double").alias("value"))

    def named(df: DataFrame) -> DataFrame:
        return df.where("now").select(F.col("key").alias(key), F.col("value").alias(value))

    current = materialize(typed(state).withColumn("now", F.lit(True)))
    rounds, converged = 0, False
    while rounds < max_rounds and not converged:
        new = typed(step(named(current))).withColumn("now", F.lit(True)).alias("n")
        old = current.where("now").alias("o")
        both = new.join(old, F.col("n.key").eqNullSafe(F.col("o.key")), "full")
        change = F.abs(F.coalesce("n.value", F.lit(0.0)) - F.coalesce("o.value", F.lit(0.0)))
        current = materialize(both.select(F.coalesce("n.key", "o.key").alias("key"), F.col("n.value").alias("value"),
                                          F.coalesce("n.now", F.lit(False)).alias("now"), change.alias("change")))
        rounds += 1
        converged = (current.agg(F.max("change")).first()[0] or 0.0) < tolerance
    return named(current).withColumns({"rounds": F.lit(rounds).cast("int"), "converged": F.lit(converged)})
