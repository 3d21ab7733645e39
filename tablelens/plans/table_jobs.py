"""Row-level, data-quality, text and user-function jobs over the sales table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import quality, text, userfn
from tablelens.session import read_table, use_utc


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "retail_txns")


def txns_with_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose sales amount is present (not null, not NaN)."""
    return quality.drop_null_rows(_txns(spark, data_dir), ["sales_amount"])


TXNS_WITH_AMOUNT_SQL = "SELECT * FROM retail_txns WHERE sales_amount IS NOT NULL AND NOT isnan(sales_amount)"


def txn_net_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's amount after discount and its profit (rounded half to even)."""
    df = _txns(spark, data_dir).select("txn_id", "sales_amount", "discount_percent", "profit_margin")
    return quality.derive_amounts(df)


TXN_NET_AMOUNTS_SQL = """
SELECT txn_id, sales_amount, discount_percent, profit_margin,
  sales_amount * (1.0 - CAST(discount_percent AS DOUBLE) / 100.0) AS final_amount,
  round_even(sales_amount * (1.0 - CAST(discount_percent AS DOUBLE) / 100.0) * profit_margin, 2) AS profit
FROM retail_txns
"""


def large_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions above 100 per product category, most frequent first."""
    return quality.filter_group_count(_txns(spark, data_dir), "sales_amount", 100, "product_category")


LARGE_SALES_BY_CATEGORY_SQL = """
SELECT product_category, count(*) AS count FROM retail_txns
WHERE sales_amount > 100 AND NOT isnan(sales_amount) GROUP BY product_category ORDER BY count DESC
"""

REQUIRED_TXN_COLUMNS = ["txn_id", "sold_at", "sales_amount"]


def txn_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty and required-column checks of the transaction table; fails when one fails."""
    checks = quality.validate_table(_txns(spark, data_dir), REQUIRED_TXN_COLUMNS)
    return quality.require_checks(checks)


def txn_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of the transaction table with column and row counts."""
    return quality.schema_profile(_txns(spark, data_dir))


def txn_null_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per transaction column, flagged above one half."""
    return quality.null_ratio(_txns(spark, data_dir), 0.5)


def _null_ratio_sql() -> str:
    cols = ["txn_id", "sold_at", "loaded_at", "store_region", "product_category", "product_id", "customer_id",
            "sales_amount", "quantity", "discount_percent", "payment_method", "profit_margin", "receipt_note"]
    floats = {"sales_amount", "profit_margin"}
    parts = []
    for c in cols:
        miss = f"({c} IS NULL OR isnan({c}))" if c in floats else f"{c} IS NULL"
        parts.append(f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {miss}) AS "
                     f"null_count FROM retail_txns")
    return ("SELECT column_name, total_rows, null_count, CASE WHEN total_rows = 0 THEN 0.0 ELSE "
            "null_count / total_rows END AS null_fraction, CASE WHEN total_rows = 0 THEN false ELSE "
            "null_count / total_rows > 0.5 END AS exceeds_threshold FROM (" + "\nUNION ALL\n".join(parts) + ")")


TXN_NULL_RATIO_SQL = _null_ratio_sql()


def customer_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most transactions, their share, and the key totals."""
    return quality.key_skew(_txns(spark, data_dir), "customer_id", 10)


CUSTOMER_KEY_SKEW_SQL = """
WITH c AS (SELECT customer_id, count(*) AS count FROM retail_txns GROUP BY customer_id)
SELECT customer_id, count, 100.0 * count / (SELECT sum(count) FROM c) AS percent,
  CAST((SELECT sum(count) FROM c) AS BIGINT) AS total_rows, (SELECT count(*) FROM c) AS distinct_keys
FROM c ORDER BY count DESC LIMIT 10
"""


def receipt_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies of the receipt notes."""
    return text.word_count(_txns(spark, data_dir), "receipt_note")


RECEIPT_WORD_COUNT_SQL = """
SELECT lower(w) AS word, count(*) AS count FROM
  (SELECT unnest(regexp_split_to_array(receipt_note, '\\s+')) AS w FROM retail_txns WHERE receipt_note IS NOT NULL)
WHERE w <> '' GROUP BY lower(w) ORDER BY count DESC
"""


def doubled_quantity_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity mapped to 2·x, reduced by sum, count (all rows), max and min in one pass."""
    return userfn.column_map_reductions(
        _txns(spark, data_dir), "quantity", lambda c: c * 2,
        {"mapped_sum": "sum", "row_count": "count", "mapped_max": "max", "mapped_min": "min"})


DOUBLED_QUANTITY_REDUCTIONS_SQL = """
SELECT CAST(sum(2 * quantity) AS BIGINT) AS mapped_sum, count(*) AS row_count, max(2 * quantity) AS mapped_max,
  min(2 * quantity) AS mapped_min FROM retail_txns
"""


def _amount_times_quantity(pdf):
    amount = pdf["sales_amount"].astype("float64")
    qty = pdf["quantity"].astype("float64")
    return (amount * qty).fillna(0.0)


def sales_volume_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Σ sales_amount·quantity (0 when either is missing), as a user map and fold over records."""
    df = _txns(spark, data_dir).select("sales_amount", "quantity")
    return userfn.row_map_reduce(df, _amount_times_quantity, np.add)


SALES_VOLUME_FOLD_SQL = """
SELECT sum(CASE WHEN sales_amount IS NULL OR isnan(sales_amount) OR quantity IS NULL THEN 0.0
                ELSE sales_amount * quantity END) AS result FROM retail_txns
"""


def _method_and_total_pairs(df: DataFrame):
    amount = F.col("sales_amount")
    ok = amount.isNotNull() & ~F.isnan(amount)
    by_method = F.when(ok & F.col("payment_method").isNotNull(),
                       F.array(F.struct(F.col("payment_method").alias("key"), amount.alias("value"))))
    overall = F.when(ok, F.array(F.struct(F.lit("ALL").alias("key"), amount.alias("value"))))
    empty = F.array().cast("array<struct<key:string,value:double>>")
    return F.concat(F.coalesce(by_method, empty), F.coalesce(overall, empty))


def payment_pairs_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales summed per payment method and overall ('ALL') from emitted key-value pairs."""
    return userfn.keyed_map_reduce(_txns(spark, data_dir), _method_and_total_pairs, "sum")


PAYMENT_PAIRS_REDUCE_SQL = """
SELECT key, sum(value) AS value, count(*) AS pairs FROM (
  SELECT payment_method AS key, sales_amount AS value FROM retail_txns
  WHERE payment_method IS NOT NULL AND sales_amount IS NOT NULL AND NOT isnan(sales_amount)
  UNION ALL
  SELECT 'ALL', sales_amount FROM retail_txns WHERE sales_amount IS NOT NULL AND NOT isnan(sales_amount))
GROUP BY key
"""


def halving_iteration(spark: SparkSession, data_dir: str, diverge: bool = False) -> DataFrame:
    """Per product category, start from the summed quantity and apply v <- 0.5·v + 1 (or the
    diverging v <- 2·v + 1) until the largest change is below 0.001 or 100 rounds pass."""
    df = _txns(spark, data_dir)
    state = (df.where(F.col("product_category").isNotNull()).groupBy("product_category")
             .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("value")))
    factor = 2.0 if diverge else 0.5
    step = lambda s: s.select("product_category", (F.col("value") * factor + 1).alias("value"))  # the user's step
    return userfn.iterate_until_stable(state, "product_category", step, "value", 1e-3, 100)


def txn_compaction(spark: SparkSession, data_dir: str, target_mb: float = 128.0) -> DataFrame:
    """Rewrite the transaction table as max(1, floor(size / target_mb)) files under the shared
    work folder; returns its printed size in MiB and the file count."""
    from tablelens.session import scratch_path
    from tablelens.sources.files import repartition_by_size
    return repartition_by_size(_txns(spark, data_dir), scratch_path(spark, "txn-compacted"), target_mb)


def shopper_profile_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per customer column and the ten most frequent cities, raw and cleaned."""
    use_utc(spark)
    shoppers = read_table(spark, data_dir, "shoppers")
    return quality.profile_nulls_and_top(shoppers, "city", 10)


SHOPPER_PROFILE_QUALITY_SQL = """
WITH n AS (SELECT count(*) AS rows FROM shoppers)
SELECT 'nulls' AS section, c AS item, v AS value, v / (SELECT rows FROM n) AS share FROM (
  SELECT 'customer_id' AS c, count(*) FILTER (WHERE customer_id IS NULL) AS v FROM shoppers UNION ALL
  SELECT 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM shoppers UNION ALL
  SELECT 'city', count(*) FILTER (WHERE city IS NULL) FROM shoppers UNION ALL
  SELECT 'country', count(*) FILTER (WHERE country IS NULL) FROM shoppers UNION ALL
  SELECT 'registration_date', count(*) FILTER (WHERE registration_date IS NULL) FROM shoppers UNION ALL
  SELECT 'email', count(*) FILTER (WHERE email IS NULL) FROM shoppers)
UNION ALL
SELECT * FROM (SELECT 'city_raw', city, count(*), count(*) / (SELECT rows FROM n) FROM shoppers
               GROUP BY city ORDER BY count(*) DESC, city NULLS FIRST LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'city_clean', lower(trim(city)), count(*), count(*) / (SELECT rows FROM n) FROM shoppers
               GROUP BY lower(trim(city)) ORDER BY count(*) DESC, lower(trim(city)) NULLS FIRST LIMIT 10)
"""


def txns_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction table read with the reader its file extension names (empty is an error)."""
    import os
    from tablelens.sources.files import load_by_extension
    use_utc(spark)
    return load_by_extension(spark, os.path.join(data_dir, "retail_txns.parquet"))


TXNS_SQL = "SELECT * FROM retail_txns"


def txns_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction table through the Parquet scanner."""
    import os
    from tablelens.sources.files import scan_parquet
    use_utc(spark)
    return scan_parquet(spark, os.path.join(data_dir, "retail_txns.parquet"))


def _sink_round_trip(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    from tablelens.session import scratch_path
    from tablelens.sources import files
    df = _txns(spark, data_dir)
    target = files.write_table(df, scratch_path(spark, f"txns-{fmt}"), fmt)
    if fmt == "csv":
        return files.scan_csv(spark, target, schema=df.schema)
    if fmt == "json":
        return files.scan_json(spark, target, schema=df.schema)
    return files.scan_parquet(spark, target)


def txns_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions as CSV with a header (overwrite) and read the copy back."""
    return _sink_round_trip(spark, data_dir, "csv")


def txns_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions as JSON Lines (overwrite) and read the copy back."""
    return _sink_round_trip(spark, data_dir, "json")


def txns_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions as Parquet (overwrite) and read the copy back."""
    return _sink_round_trip(spark, data_dir, "parquet")


def txn_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of the transaction table, in schema order."""
    return quality.select_by_type(_txns(spark, data_dir), "numeric")


TXN_NUMERIC_COLUMNS_SQL = ("SELECT txn_id, product_id, customer_id, sales_amount, quantity, discount_percent, "
                           "profit_margin FROM retail_txns")


def order_dates_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received orders with order_date cast to a date (text that is not yyyy-MM-dd becomes null)
    and quantity cast to double."""
    use_utc(spark)
    orders = read_table(spark, data_dir, "purchase_orders")
    return quality.cast_columns(orders, {"order_date": "date", "quantity": "double"})
