"""Projections, derived columns and data-quality checks.

Checks report their outcome as a small DataFrame (one row per check or per column) computed in a
single aggregation pass; ``require_checks`` turns a failed report into an error for pipelines that
must stop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col, missing, net_amount, numeric_columns, string_columns


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Project the ``numeric`` or the ``string`` columns, in schema order."""
    if kind == "numeric":
        names = numeric_columns(df)
    elif kind == "string":
        names = string_columns(df)
    else:
        raise ValueError(f"unknown column kind {kind!r}")
    return df.select(*[col(n) for n in names])


def cast_columns(df: DataFrame, casts: dict[str, str]) -> DataFrame:
    """Replace columns by their cast (``try_cast``: text that does not parse becomes null). A
    column that already has the target type is left as it is."""
    out = {}
    for name, target in casts.items():
        if df.schema[name].dataType.simpleString() == target:
            continue
        out[name] = col(name).try_cast(target)
    return df.withColumns(out) if out else df


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Keep rows whose ``subset`` columns are all present (neither null nor NaN)."""
    return df.dropna(how="any", subset=list(subset))


def derive_amounts(df: DataFrame, amount: str = "sales_amount", discount: str = "discount_percent",
                   margin: str = "profit_margin") -> DataFrame:
    """Add ``final_amount`` = amount · (1 − discount / 100) and ``profit`` = final_amount · margin
    rounded half-to-even to 2 decimals. The product is scaled by 100 before rounding so the binary
    value decides (17.5 · 0.282 lies just below 4.935 and rounds to 4.93)."""
    profit = F.bround(F.col("final_amount") * col(margin) * F.lit(100.0), 0) / F.lit(100.0)
    return (df.withColumn("final_amount", net_amount(amount, discount))
              .withColumn("profit", profit))


def filter_group_count(df: DataFrame, value: str, threshold: float, key: str) -> DataFrame:
    """Rows with ``value`` strictly above ``threshold`` (null and NaN excluded), counted per
    ``key``, most frequent first."""
    kept = df.where(~missing(df, value) & (col(value) > threshold))
    return kept.groupBy(col(key)).agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc())


def validate_table(df: DataFrame, required_columns: Sequence[str] = ()) -> DataFrame:
    """One row per check: ``not_empty`` and ``has_column:NAME`` per required column (exact,
    case-sensitive), with ``passed``. Emptiness is decided from at most one row."""
    spark = df.sparkSession
    schema_checks = spark.createDataFrame(
        [(f"has_column:{c}", c in df.columns) for c in required_columns], "check string, passed boolean")
    not_empty = df.limit(1).agg((F.count(F.lit(1)) > 0).alias("passed")) \
        .select(F.lit("not_empty").alias("check"), "passed")
    return not_empty.unionByName(schema_checks)


def require_checks(checks: DataFrame) -> DataFrame:
    """Raise ``ValueError`` naming the failed checks, else return the (small) report."""
    failed = [r["check"] for r in checks.where(~F.col("passed")).select("check").collect()]
    if failed:
        raise ValueError(f"table checks failed: {failed}")
    return checks


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``position`` (1-based), ``column_name``, ``data_type`` (Spark's simple
    type string), ``column_count`` and ``row_count``."""
    spark = df.sparkSession
    fields = [(i + 1, f.name, f.dataType.simpleString(), len(df.columns)) for i, f in enumerate(df.schema.fields)]
    rows = spark.createDataFrame(fields, "position int, column_name string, data_type string, column_count int")
    return rows.withColumn("row_count", df.agg(F.count(F.lit(1))).scalar())


def null_ratio(df: DataFrame, threshold: float = 0.5, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``total_rows``, ``null_count`` (null, or NaN in floating columns),
    ``null_fraction`` (0–1; 0 on an empty table) and ``exceeds_threshold`` (strictly greater)."""
    names = list(columns) if columns else df.columns
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(missing(df, c)).alias(f"z{i}") for i, c in enumerate(names)])
    out = row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("__n").alias("total_rows"), F.col(f"z{i}").alias("null_count"))
        for i, c in enumerate(names)])))
    frac = F.coalesce(F.try_divide(F.col("null_count"), F.col("total_rows")), F.lit(0.0)).cast("double")
    return out.select("column_name", "total_rows", "null_count", frac.alias("null_fraction"),
                      (frac > threshold).alias("exceeds_threshold"))


def key_skew(df: DataFrame, column: str, top: int = 10) -> DataFrame:
    """Key-frequency skew: the ``top`` most frequent keys (null may be one) with ``count`` and
    ``percent`` of all rows, plus ``total_rows`` and ``distinct_keys`` (null counted as a key) on
    every row. Key counts are pre-aggregated map side, so a hot key costs one row per task."""
    counts = df.groupBy(col(column)).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    distinct = counts.agg(F.count(F.lit(1))).scalar()
    head = counts.orderBy(F.col("count").desc()).limit(top)
    return head.select(col(column), "count", (F.lit(100.0) * F.col("count") / total).alias("percent"),
                       total.cast("long").alias("total_rows"), distinct.alias("distinct_keys"))


def top_values(df: DataFrame, value, top: int = 10) -> DataFrame:
    """The ``top`` most frequent values of an expression (null counts as a value): ``item``,
    ``value`` (rows). Counted map side first, then a per-task top-k."""
    counts = df.groupBy(value.alias("item")).agg(F.count(F.lit(1)).alias("value"))
    return counts.orderBy(F.col("value").desc(), F.col("item").asc_nulls_first()).limit(top)


def profile_nulls_and_top(df: DataFrame, column: str, top: int = 10) -> DataFrame:
    """Long-form quality profile: section ``nulls`` (null count and share per column), ``{column}_raw``
    (most frequent values as stored) and ``{column}_clean`` (after trimming and lower-casing), each
    with ``value`` (rows) and ``share`` of all rows."""
    rows = df.agg(F.count(F.lit(1))).scalar()
    nulls = null_ratio(df).select(F.lit("nulls").alias("section"), F.col("column_name").alias("item"),
                                  F.col("null_count").alias("value"))
    raw = top_values(df, col(column).cast("string"), top).select(F.lit(f"{column}_raw").alias("section"),
                                                                  "item", "value")
    clean = top_values(df, F.lower(F.trim(col(column))), top).select(
        F.lit(f"{column}_clean").alias("section"), "item", "value")
    out = nulls.unionByName(raw).unionByName(clean)
    return out.withColumn("share", F.try_divide(F.col("value").cast("double"), rows))
