"""Jobs that match rows of two tables by time: orders with the sale before them, errors with the stages
that were running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.temporal import asof_join, interval_join
from tablelens.plans.retail import CURRENT_SQL, current_transactions
from tablelens.session import read_table, use_utc
from tablelens.sources.orders import CLEAN_ORDERS_SQL, clean_orders


def last_sales_before_orders(orders: DataFrame, txns: DataFrame) -> DataFrame:
    """Each clean order with what its customer last bought before the day of the order."""
    sales = current_transactions(txns, ["customer_id", "sold_at", "product_id", "sales_amount"])
    dated = clean_orders(orders).select("order_id", "customer_id", "order_date")
    matched = asof_join(dated, sales, ["customer_id"], F.col("order_date").cast("timestamp"), "sold_at",
                        {"txn_id": "last_txn_id", "sold_at": "last_sold_at", "product_id": "last_product_id",
                         "sales_amount": "last_amount"}, tie="txn_id")
    return matched.withColumn("days_since", F.datediff("order_date", "last_sold_at"))


def order_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every purchase order the customer's latest store sale before it, to see which sales lead to orders."""
    use_utc(spark)
    return last_sales_before_orders(read_table(spark, data_dir, "purchase_orders"), read_table(spark, data_dir, "retail_txns"))


ORDER_LAST_SALE_SQL = CLEAN_ORDERS_SQL + ", " + CURRENT_SQL.strip().removeprefix("WITH ") + """,
 s AS (SELECT customer_id, sold_at, max(txn_id) AS txn_id, arg_max(struct_pack(a := sales_amount), txn_id).a AS sales_amount,
              arg_max(struct_pack(p := product_id), txn_id).p AS product
       FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id, sold_at)
SELECT c.order_id, c.customer_id, c.order_date, s.txn_id, s.sold_at, s.product, s.sales_amount,
       CAST(date_diff('day', CAST(s.sold_at AS DATE), c.order_date) AS INTEGER)
FROM clean c ASOF LEFT JOIN s ON c.customer_id = s.customer_id AND CAST(c.order_date AS TIMESTAMPTZ) > s.sold_at
"""


def stages_during_errors(errors: DataFrame, stages: DataFrame) -> DataFrame:
    """Each error with every stage, of any run, under way when it was logged; one row with nulls without any.
    A stage that never finished counts for the errors of its own run."""
    logged = errors.select("error_id", "logged_at", F.col("run_id").alias("error_run"))
    known = stages.select("run_id", "stage", "start_time", "end_time").distinct()
    during = interval_join(logged, known, "logged_at", "start_time", "end_time")
    unfinished = known.where("end_time is null")
    own = logged.join(unfinished, (F.col("error_run") == F.col("run_id")) & (F.col("logged_at") >= F.col("start_time")))
    matches = during.unionByName(own).select(
        "error_id", "run_id", "stage", "start_time", F.coalesce(F.col("error_run") == F.col("run_id"), F.lit(False)).alias("own_run"))
    return logged.select("error_id", "logged_at").join(matches, "error_id", "left")


def error_stage_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged error the run stages that were under way at that moment."""
    use_utc(spark)
    return stages_during_errors(read_table(spark, data_dir, "error_entries"), read_table(spark, data_dir, "stage_timings"))


ERROR_STAGE_MATCHES_SQL = """
WITH s AS (SELECT DISTINCT run_id, stage, start_time, end_time FROM stage_timings)
SELECT e.error_id, e.logged_at, s.run_id, s.stage, s.start_time,
       CASE WHEN s.run_id IS NOT NULL THEN coalesce(e.run_id = s.run_id, false) END AS own_run
FROM error_entries e LEFT JOIN s
  ON e.logged_at >= s.start_time AND (e.logged_at <= s.end_time OR (s.end_time IS NULL AND e.run_id = s.run_id))
"""
