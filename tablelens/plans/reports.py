"""The analysis run: load one table file, profile it, aggregate it, correlate it, and save.

``run_analysis`` is the library form (any input file, any output folder); the job functions run
it on the sales table and write under the session's shared work folder. Every section is one
aggregation pass over the input; nothing but small summaries is written from the driver.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import col, is_floating, nan_to_null, numeric_columns, string_columns
from tablelens.operators import aggregate, stats
from tablelens.operators.ordering import bounded_preview
from tablelens.session import scratch_path, use_utc
from tablelens.sources.files import load_by_extension, scan_csv, sink_csv, sink_json

PREVIEW_ROWS = 1000
STAT_METRICS = ["count", "null_count", "mean", "stddev", "min", "max", "q1", "median", "q3"]
AGG_METRICS = ["sum", "avg", "min", "max", "count"]


def statistics_table(df: DataFrame) -> DataFrame:
    """One row per numeric column: count, null_count, mean, stddev, min, max and approximate
    quartiles over the non-missing values (NaN is missing)."""
    prof = stats.column_stats(df, numeric_columns(df))
    return prof.select("column_name", "count", "null_count", "mean", "stddev", "min", "max", "q1", "median", "q3")


def _write_json_rows(spark: SparkSession, rows: list[dict], path: str) -> None:
    spark.createDataFrame([(json.dumps(r, default=str),) for r in rows], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def _statistics_saved(df: DataFrame, output_dir: str) -> DataFrame:
    report = statistics_table(df)
    path = os.path.join(output_dir, "statistics")
    sink_json(report, path)
    return df.sparkSession.read.schema(report.schema).json(path)


def _aggregation_saved(df: DataFrame, output_dir: str) -> DataFrame:
    spark = df.sparkSession
    result = aggregate.auto_agg(df)
    path = os.path.join(output_dir, "aggregation")
    sink_csv(result, path)
    # Preview and summary come from the written (small) result, not from the input again.
    written = scan_csv(spark, path, schema=result.schema)
    key = string_columns(df)[0]
    preview = bounded_preview(written, [col(key).asc_nulls_first()])
    summary = preview.select("row_count", "truncated").limit(1).collect()
    sink_json(preview.drop("row_count", "truncated").limit(PREVIEW_ROWS), os.path.join(output_dir, "preview"))
    if summary:
        _write_json_rows(spark, [summary[0].asDict()], os.path.join(output_dir, "summary"))
    return written


def statistical_report(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Statistical mode: describe every numeric column and write the report as JSON."""
    return _statistics_saved(load_by_extension(spark, input_path), output_dir)


def aggregation_report(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Aggregation mode: group by the first string column, summarise every numeric column, write
    the result as CSV (header, overwrite), a preview of at most 1,000 rows, and a summary with
    ``row_count`` (groups) and ``truncated`` (more than 5,000 groups)."""
    return _aggregation_saved(load_by_extension(spark, input_path), output_dir)


def _long(section: str, group: Column, subject: Column, metric: str, value: Column) -> Column:
    return F.struct(F.lit(section).alias("section"), group.cast("string").alias("group_value"),
                    subject.alias("subject"), F.lit(metric).alias("metric"), value.cast("double").alias("value"))


def _nan_as_null(df: DataFrame) -> DataFrame:
    return df.select(*[nan_to_null(col(c)).alias(c) if is_floating(df, c) else col(c) for c in df.columns])


def full_report_table(df: DataFrame, statistics: DataFrame | None = None,
                      aggregation: DataFrame | None = None) -> DataFrame:
    """Long form (section, group_value, subject, metric, value) of the statistics, the aggregation by
    the first string column over present values (both computed here unless given) and the Pearson
    correlation of every numeric pair, plus the row count."""
    nums = numeric_columns(df)
    if not nums:
        raise ValueError("no numeric column")
    stat = statistics if statistics is not None else statistics_table(df)
    out = stat.select(F.inline(F.array(*[
        _long("statistics", F.lit(None), F.col("column_name"), m, F.col(m)) for m in STAT_METRICS])))
    keys = string_columns(df)
    if keys:
        grouped = aggregation if aggregation is not None else aggregate.auto_agg(_nan_as_null(df))
        out = out.unionByName(grouped.select(F.inline(F.array(*[
            _long("aggregation", col(keys[0]), F.lit(c), m, col(f"{c}_{m}")) for c in nums for m in AGG_METRICS]))))
    if len(nums) >= 2:
        pos = F.create_map(*[v for i, c in enumerate(nums) for v in (F.lit(c), F.lit(i))])
        pairs = stats.correlation_matrix(df, nums).where(pos[F.col("column_a")] < pos[F.col("column_b")])
        out = out.unionByName(pairs.select(F.inline(F.array(_long(
            "correlation", F.lit(None), F.concat_ws("|", "column_a", "column_b"), "pearson", F.col("r"))))))
        rows = stat.where(F.col("column_name") == nums[0]).select(F.inline(F.array(_long(
            "correlation", F.lit(None), F.lit("all"), "row_count", F.col("count") + F.col("null_count")))))
        out = out.unionByName(rows)
    return out


def run_analysis(spark: SparkSession, input_path: str, output_dir: str, analysis_type: str = "full") -> dict:
    """Load, analyse and save. ``statistical`` profiles the numeric columns; ``aggregation`` groups
    by the first string column; ``full`` does both, correlates, and writes the long-form report, with
    NaN counted as missing throughout.
    Returns the result DataFrames by section."""
    if analysis_type not in ("full", "statistical", "aggregation"):
        raise ValueError(f"unknown analysis type {analysis_type!r}")
    out: dict[str, DataFrame] = {}
    df = load_by_extension(spark, input_path)
    if analysis_type in ("full", "statistical"):
        out["statistics"] = _statistics_saved(df, output_dir)
    if analysis_type in ("full", "aggregation"):
        out["aggregation"] = _aggregation_saved(_nan_as_null(df) if analysis_type == "full" else df, output_dir)
    if analysis_type == "full":
        report = full_report_table(df, out["statistics"], out["aggregation"])
        sink_json(report, os.path.join(output_dir, "report"))
        out["report"] = spark.read.schema(report.schema).json(os.path.join(output_dir, "report"))
    return out


def _txn_path(data_dir: str) -> str:
    return os.path.join(data_dir, "retail_txns.parquet")


def txn_statistical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistical mode of the analysis run over the sales table."""
    use_utc(spark)
    return statistical_report(spark, _txn_path(data_dir), scratch_path(spark, "statistical-report"))


def txn_aggregation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregation mode of the analysis run over the sales table."""
    use_utc(spark)
    return aggregation_report(spark, _txn_path(data_dir), scratch_path(spark, "aggregation-report"))


def txn_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full analysis run over the sales table; returns the long-form report."""
    use_utc(spark)
    return run_analysis(spark, _txn_path(data_dir), scratch_path(spark, "full-report"), "full")["report"]


TXN_AGGREGATION_REPORT_SQL = "SELECT store_region, " + ", ".join(
    (f"CAST(sum({c}) AS DECIMAL(38,0)) AS {c}_sum" if c not in ("sales_amount", "profit_margin")
     else f"sum({c}) AS {c}_sum")
    + f", avg({c}) AS {c}_avg, min({c}) AS {c}_min, max({c}) AS {c}_max, count({c}) AS {c}_count"
    for c in ["txn_id", "product_id", "customer_id", "sales_amount", "quantity", "discount_percent",
              "profit_margin"]) + " FROM retail_txns GROUP BY store_region"
