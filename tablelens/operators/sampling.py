"""Random, stratified and systematic sampling.

Random and stratified samples turn a seeded hash of each row's identity into a uniform number, so
they scan once, shuffle nothing and keep the same rows however the input is split. The systematic
sample needs a global order; it uses the distributed row index of :mod:`tablelens.operators.ordering`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.operators.ordering import with_row_index


#: identity of a row of a Parquet table: the file it lies in and its place there
PARQUET_ROW = ("_metadata.file_name", "_metadata.row_index")


def _uniform(df: DataFrame, seed: int, identity: Sequence[str]) -> Column:
    """A uniform number in [0, 1) that depends only on the seed and the row's identity."""
    named = [F.col(c) for c in identity] or [col(c) for c in df.columns]
    # nulls do not change a hash, so their places are hashed too
    places = F.concat_ws("", *[c.isNull().cast("int") for c in named])
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), places, *named), 11) / F.lit(float(1 << 53))


def sample_random(df: DataFrame, fraction: float = 0.1, seed: int = 42, identity: Sequence[str] = ()) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with probability ``fraction``.

    ``identity`` names columns that tell rows apart (``PARQUET_ROW`` for a table read from Parquet).
    Without it the whole row counts, and equal rows are kept or left together."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    return df.where(_uniform(df, seed, identity) < fraction)


def sample_stratified(df: DataFrame, stratum: str, fractions: float | Mapping[str, float] = 0.1,
                      seed: int = 42, default: float | None = None, identity: Sequence[str] = ()) -> DataFrame:
    """Keep each row with the probability given for its stratum (a null stratum included). A single
    float applies to every stratum; with a mapping, strata not listed use ``default`` (or are
    dropped when it is None). ``identity`` is that of :func:`sample_random`."""
    u = _uniform(df, seed, identity)
    if isinstance(fractions, (int, float)):
        p: Column = F.lit(float(fractions))
    else:
        p = F.lit(default)
        for value, frac in fractions.items():
            p = F.when(col(stratum).eqNullSafe(F.lit(value)), F.lit(float(frac))).otherwise(p)
    return df.where(u < p)


def sample_systematic(df: DataFrame, fraction: float, order: Sequence[Column]) -> DataFrame:
    """Every n-th row of ``order`` from the first (0-based index mod n = 0), n = int(1 / fraction)."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be within (0, 1]")
    n = int(1 / fraction)
    indexed = with_row_index(df, order, "__idx")
    return indexed.where(F.pmod(F.col("__idx"), F.lit(n)) == 0).drop("__idx")
