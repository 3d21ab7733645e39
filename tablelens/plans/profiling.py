"""Profiling and statistics jobs: column profiles, correlation, tests, histograms and anomaly flags
over the sales and sensor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import stats
from tablelens.session import read_table, use_utc

TXN_NUMERIC = ["txn_id", "product_id", "customer_id", "sales_amount", "quantity", "discount_percent",
               "profit_margin"]
TXN_MEASURES = ["sales_amount", "quantity", "discount_percent", "profit_margin"]
FLOAT_COLUMNS = {"sales_amount", "profit_margin", "temperature", "humidity"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def _present(c: str) -> str:
    if c in FLOAT_COLUMNS:
        return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
    return f"CAST({c} AS DOUBLE)"


def txn_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of every numeric transaction column."""
    return stats.describe_numeric(_table(spark, data_dir, "retail_txns"))


TXN_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min, "
    f"max(CAST({c} AS DOUBLE)) AS max FROM retail_txns" for c in TXN_NUMERIC)


def txn_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, stddev, range, approximate quartiles and counts of the transaction measures."""
    return stats.column_stats(_table(spark, data_dir, "retail_txns"), TXN_MEASURES)


TXN_COLUMN_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max, "
    f"quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.5) AS median, quantile_disc(x, 0.75) AS q3, "
    f"count(x) AS count, count(*) - count(x) AS null_count FROM (SELECT {_present(c)} AS x FROM retail_txns)"
    for c in TXN_MEASURES)


def txn_descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full descriptive profile (moments, exact quartiles, IQR fences, outliers) of the measures."""
    return stats.descriptive_stats(_table(spark, data_dir, "retail_txns"), TXN_MEASURES)


TXN_DESCRIPTIVE_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT column_name, count, mean, stddev, variance, min, max, skewness, kurtosis, q1, median, q3,
  iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence,
  CASE WHEN iqr IS NULL THEN NULL ELSE
    (SELECT count(*) FROM (SELECT {_present(c)} AS x FROM retail_txns) WHERE x < q1 - 1.5 * iqr OR x > q3 + 1.5 * iqr)
  END AS outlier_count,
  CASE WHEN iqr IS NULL THEN NULL ELSE 100.0 *
    (SELECT count(*) FROM (SELECT {_present(c)} AS x FROM retail_txns) WHERE x < q1 - 1.5 * iqr OR x > q3 + 1.5 * iqr)
    / count END AS outlier_percent,
  CASE WHEN mean = 0 OR stddev = 0 THEN NULL ELSE stddev / mean END AS coefficient_of_variation
FROM (SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
    var_samp(x) AS variance, min(x) AS min, max(x) AS max,
    skewness(x) * (count(x) - 2) / sqrt(count(x) * (count(x) - 1)) AS skewness, kurtosis_pop(x) AS kurtosis,
    quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.5) AS median, quantile_disc(x, 0.75) AS q3,
    CASE WHEN quantile_disc(x, 0.75) = quantile_disc(x, 0.25) THEN NULL
         ELSE quantile_disc(x, 0.75) - quantile_disc(x, 0.25) END AS iqr
  FROM (SELECT {_present(c)} AS x FROM retail_txns))""" for c in TXN_MEASURES)


def sensor_auto_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of all numeric sensor columns with the table's row count."""
    return stats.auto_correlation(_table(spark, data_dir, "sensor_readings"))


def _centered(c: str, table: str) -> str:
    """The present value of ``c`` minus its column mean, so sums of products do not cancel."""
    return f"({_present(c)} - (SELECT avg({_present(c)}) FROM {table}))"


def _pairs_sql(cols: list[str], table: str, expr: str, diag: str, extra: str = "") -> str:
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                value = diag.format(a=_present(a))
            else:
                value = expr.format(a=_centered(a, table), b=_centered(b, table))
            parts.append(f"SELECT '{a}' AS column_a, '{b}' AS column_b, {value} AS v{extra} FROM {table}")
    return "\nUNION ALL\n".join(parts)


_R = "CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) = 0 OR var_pop({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL ELSE corr({a}, {b}) END"
_R_DIAG = "CASE WHEN count({a}) > 1 AND var_pop({a}) > 0 THEN 1.0 ELSE NULL END"

SENSOR_AUTO_CORRELATION_SQL = _pairs_sql(["reading_id", "temperature", "humidity"], "sensor_readings", _R, _R_DIAG,
                                         ", count(*) AS row_count")


def txn_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the transaction measures."""
    return stats.correlation_matrix(_table(spark, data_dir, "retail_txns"), TXN_MEASURES)


TXN_CORRELATION_MATRIX_SQL = _pairs_sql(TXN_MEASURES, "retail_txns", _R, "CASE WHEN count(*) >= 0 THEN 1.0 END")


def txn_covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance of every ordered pair of the transaction measures."""
    return stats.covariance_matrix(_table(spark, data_dir, "retail_txns"), TXN_MEASURES)


TXN_COVARIANCE_MATRIX_SQL = _pairs_sql(TXN_MEASURES, "retail_txns", "covar_samp({a}, {b})", "var_samp({a})")


def txn_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of every ordered pair of the transaction measures."""
    return stats.spearman_matrix(_table(spark, data_dir, "retail_txns"), TXN_MEASURES)


_RANKED = ("(SELECT " + ", ".join(
    f"avg(rn_{i}) OVER (PARTITION BY x{i}) AS r{i}" for i in range(4)) + " FROM (SELECT *, " + ", ".join(
    f"row_number() OVER (ORDER BY x{i}) AS rn_{i}" for i in range(4)) + " FROM (SELECT " + ", ".join(
    f"{_present(c)} AS x{i}" for i, c in enumerate(TXN_MEASURES)) + " FROM retail_txns) WHERE " + " AND ".join(
    f"x{i} IS NOT NULL" for i in range(4)) + "))")

TXN_SPEARMAN_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    + (f"CASE WHEN var_pop(r{i}) > 0 THEN 1.0 END" if i == j else
       f"CASE WHEN var_pop(r{i}) = 0 OR var_pop(r{j}) = 0 THEN NULL ELSE corr(r{i}, r{j}) END")
    + f" AS rho FROM {_RANKED}"
    for i, a in enumerate(TXN_MEASURES) for j, b in enumerate(TXN_MEASURES))

SENSOR_CORRELATED = ["temperature", "humidity", "reading_id"]


def sensor_strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor column pairs whose |Pearson r| is at least 0.7."""
    return stats.strong_correlations(_table(spark, data_dir, "sensor_readings"), SENSOR_CORRELATED, 0.7)


SENSOR_STRONG_CORRELATIONS_SQL = "SELECT column_a, column_b, v AS r FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"{_R.format(a=_centered(a, 'sensor_readings'), b=_centered(b, 'sensor_readings'))} AS v FROM sensor_readings"
    for i, a in enumerate(SENSOR_CORRELATED) for b in SENSOR_CORRELATED[i + 1:]) + ") WHERE abs(v) >= 0.7"


def temperature_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sample t-test of sensor temperature against 20 °C at 95 % confidence."""
    return stats.one_sample_ttest(_table(spark, data_dir, "sensor_readings"), "temperature", 20.0, 0.95)


def amount_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of sales amount (the maximum in its own bin 10)."""
    return stats.frequency_distribution(_table(spark, data_dir, "retail_txns"), "sales_amount", 10)


AMOUNT_FREQUENCY_SQL = """
WITH v AS (SELECT sales_amount AS x FROM retail_txns WHERE sales_amount IS NOT NULL AND NOT isnan(sales_amount)),
 l AS (SELECT min(x) AS lo, (max(x) - min(x)) / 10 AS w FROM v),
 b AS (SELECT CAST(CASE WHEN w > 0 THEN floor((x - lo) / w) ELSE 0 END AS INTEGER) AS bin, lo, w FROM v, l)
SELECT bin, printf('[%.2f, %.2f)', lo + bin * w, lo + bin * w + w) AS range, count(*) AS frequency
FROM b GROUP BY bin, lo, w ORDER BY bin
"""


def txn_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histograms of every numeric transaction column, empty bins kept."""
    return stats.histogram_all(_table(spark, data_dir, "retail_txns"))


TXN_HISTOGRAMS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, g.bin, l.lo + g.bin * l.w AS bin_start, l.lo + (g.bin + 1) * l.w AS bin_end,
  (SELECT count(*) FROM (SELECT {_present(c)} AS x FROM retail_txns) v
   WHERE x IS NOT NULL AND (l.w = 0 AND g.bin = 0 OR l.w > 0
     AND (x >= l.lo + g.bin * l.w OR g.bin = 0) AND (x < l.lo + (g.bin + 1) * l.w OR g.bin = 29))) AS count
FROM (SELECT min(x) AS lo, (max(x) - min(x)) / 30 AS w FROM (SELECT {_present(c)} AS x FROM retail_txns)) l,
  range(30) g(bin) WHERE l.lo IS NOT NULL""" for c in TXN_NUMERIC)


def temperature_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table z-score of each sensor temperature with a 3-sigma flag."""
    df = _table(spark, data_dir, "sensor_readings")
    return stats.anomaly_zscore(df, "temperature", 3.0).select("reading_id", "sensor_id", "temperature",
                                                                "z_score", "is_anomaly")


TEMPERATURE_ZSCORES_SQL = """
WITH s AS (SELECT avg(x) AS m, stddev_samp(x) AS sd FROM
  (SELECT CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS x FROM sensor_readings))
SELECT reading_id, sensor_id, temperature,
  CASE WHEN sd = 0 THEN NULL ELSE abs(temperature - m) / sd END AS z_score,
  CASE WHEN sd = 0 THEN NULL ELSE abs(temperature - m) / sd > 3 END AS is_anomaly
FROM sensor_readings, s
"""


def temperature_iqr_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor temperatures outside the 3·IQR fences of the whole table."""
    df = _table(spark, data_dir, "sensor_readings")
    return stats.anomaly_iqr(df, "temperature", 3.0).select("reading_id", "sensor_id", "temperature", "is_anomaly")


TEMPERATURE_IQR_FLAGS_SQL = """
WITH q AS (SELECT quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.75) AS q3 FROM
  (SELECT temperature AS x FROM sensor_readings WHERE NOT isnan(temperature)))
SELECT reading_id, sensor_id, temperature,
  CASE WHEN temperature IS NULL THEN NULL
       ELSE temperature < q1 - 3 * (q3 - q1) OR temperature > q3 + 3 * (q3 - q1) END AS is_anomaly
FROM sensor_readings, q
"""


def txn_exact_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the sales measures with exact quartiles."""
    return stats.exact_column_stats(_table(spark, data_dir, "retail_txns"), TXN_MEASURES)


TXN_EXACT_COLUMN_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max, "
    f"quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.5) AS median, quantile_disc(x, 0.75) AS q3, count(x) AS count, "
    f"count(*) - count(x) AS null_count FROM (SELECT {_present(c)} AS x FROM retail_txns)" for c in TXN_MEASURES)
