"""Sales jobs for planning and control: the clean sales table, restatements after month end, customer
scores and a daily forecast. All work on current transactions (the latest delivery of each txn_id)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import month_label, nan_to_null, net_amount, title_label
from tablelens.operators.quantiles import RankTarget, exact_order_statistics
from tablelens.plans.retail import CURRENT_SQL, current_transactions
from tablelens.session import materialize, read_table, scratch_path, use_utc

SALES_SCHEMA = ("txn_id long, sold_at timestamp, region string, category string, product_id long, product_name string, "
                "customer_id long, country string, net_amount double, month string")


def build_sales_mart(txns: DataFrame, products: DataFrame, shoppers: DataFrame, sales_path: str,
                     quarantine_path: str) -> DataFrame:
    """Write the clean sales table, divided by month, and the transactions without a usable amount or
    discount with the reason; return the sales table. Both paths are overwritten, so a rerun leaves the
    same tables. Unknown products and customers keep their row, with null details."""
    reason = (F.when(nan_to_null(F.col("sales_amount")).isNull(), "missing sales_amount")
              .when(F.isnull("discount_percent") | F.isnan(F.col("discount_percent").cast("double")),
                    "missing discount_percent"))
    current = materialize(current_transactions(txns, [
        "sold_at", "store_region", "product_category", "product_id", "customer_id", "sales_amount", "discount_percent"])
        .withColumn("reason", reason))
    current.where("reason IS NOT NULL").select("txn_id", "reason").write.mode("overwrite").parquet(quarantine_path)
    names = products.select("product_id", F.trim("product_name").alias("product_name"))
    sales = (current.where("reason IS NULL").join(names, "product_id", "left")
             .join(shoppers.select("customer_id", "country"), "customer_id", "left")
             .select("txn_id", "sold_at", title_label(F.col("store_region")).alias("region"),
                     title_label(F.col("product_category")).alias("category"), "product_id", "product_name",
                     "customer_id", "country", net_amount().alias("net_amount"), month_label(F.col("sold_at")).alias("month")))
    # one month's rows meet in few files, however many tasks a busy month needs
    sales.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(sales_path)
    return txns.sparkSession.read.schema(SALES_SCHEMA).parquet(sales_path).select(
        "txn_id", "sold_at", "month", "region", "category", "product_id", "product_name", "customer_id", "country",
        "net_amount")


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean sales table that reports read, built under the shared work folder."""
    use_utc(spark)
    root = scratch_path(spark, "sales-mart")
    txns, products, shoppers = (read_table(spark, data_dir, t) for t in ("retail_txns", "product_catalog", "shoppers"))
    return build_sales_mart(txns, products, shoppers, os.path.join(root, "sales"), os.path.join(root, "quarantine"))


_TITLE = "upper(substr(trim({c}), 1, 1)) || lower(substr(trim({c}), 2))"

SALES_MART_SQL = CURRENT_SQL + f"""
SELECT txn_id, sold_at, strftime(sold_at AT TIME ZONE 'UTC', '%Y-%m') AS month, {_TITLE.format(c='store_region')} AS region,
  {_TITLE.format(c='product_category')} AS category, c.product_id, trim(p.product_name) AS product_name,
  c.customer_id, s.country, sales_amount * (1.0 - discount_percent / 100.0) AS net_amount
FROM cur c LEFT JOIN product_catalog p ON p.product_id = c.product_id LEFT JOIN shoppers s ON s.customer_id = c.customer_id
WHERE sales_amount IS NOT NULL AND NOT isnan(sales_amount) AND discount_percent IS NOT NULL
"""


def monthly_restatements(txns: DataFrame) -> DataFrame:
    """Per month of sale: transactions and total as known when the month closed and as known now.

    A delivery is valid until the next one of its transaction. It counted at closing if it was loaded
    before its month ended and the next one was not; it counts now if there is no next one."""
    deliveries = Window.partitionBy("txn_id").orderBy("loaded_at")
    month = F.date_trunc("month", "sold_at")
    rows = (txns.select("txn_id", "loaded_at", "sold_at", nan_to_null(F.col("sales_amount")).alias("amount"))
            .withColumn("next", F.lead("loaded_at").over(deliveries))
            .where(F.col("next").isNull() | (F.col("next") != F.col("loaded_at")))  # the last of equal copies
            .withColumn("close", month + F.expr("INTERVAL 1 MONTH"))
            .select(month_label(F.col("sold_at")).alias("month"), "amount", F.col("next").isNull().alias("now"),
                    ((F.col("loaded_at") < F.col("close")) & (F.col("next").isNull() | (F.col("next") >= F.col("close"))))
                    .alias("closing")))

    def total(flag: str):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("amount"))), F.lit(0.0))

    return (rows.where("now OR closing").groupBy("month")
            .agg(F.count_if("closing").alias("closing_txns"), total("closing").alias("closing_total"),
                 F.count_if("now").alias("current_txns"), total("now").alias("current_total"))
            .withColumn("change", F.round(F.col("current_total") - F.col("closing_total"), 2)))


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late and corrected deliveries moved each month's sales after it closed."""
    use_utc(spark)
    return monthly_restatements(read_table(spark, data_dir, "retail_txns"))


SALES_RESTATEMENTS_SQL = """
WITH r AS (SELECT DISTINCT ON (txn_id, loaded_at) txn_id, loaded_at AT TIME ZONE 'UTC' AS loaded,
             date_trunc('month', sold_at AT TIME ZONE 'UTC') AS m,
             CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS amount FROM retail_txns),
 months AS (SELECT DISTINCT m FROM r),
 closing AS (SELECT m, count(*) AS n, coalesce(sum(amount), 0) AS total FROM
   (SELECT months.m AS closed, r.*, row_number() OVER (PARTITION BY months.m, txn_id ORDER BY loaded DESC) AS k
    FROM months JOIN r ON r.loaded < months.m + INTERVAL 1 MONTH) WHERE k = 1 AND m = closed GROUP BY m),
 latest AS (SELECT m, count(*) AS n, coalesce(sum(amount), 0) AS total FROM
   (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded DESC) AS k FROM r) WHERE k = 1 GROUP BY m)
SELECT strftime(m, '%Y-%m') AS month, coalesce(c.n, 0) AS closing_txns, coalesce(c.total, 0) AS closing_total,
  coalesce(l.n, 0) AS current_txns, coalesce(l.total, 0) AS current_total,
  round(coalesce(l.total, 0) - coalesce(c.total, 0), 2) AS change
FROM closing c FULL JOIN latest l USING (m)
"""

SCORE_STEPS = 5


def fifths(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Add, for each ``score -> column``, 1 + floor(5 * b / n), b being the rows with a smaller value.

    b reaches k fifths of the rows exactly when the value exceeds the one at rank ceil(k * n / 5), so
    four exact order statistics per column decide the scores and no row needs its rank."""
    def rank_of(k: int):
        return lambda n: F.floor((n * k + SCORE_STEPS - 1) / SCORE_STEPS)

    targets = [RankTarget(f"t{k}", k / SCORE_STEPS, rank_of(k)) for k in range(1, SCORE_STEPS)]
    scored = df
    for name, column in measures.items():
        limits = exact_order_statistics(df, [], F.col(column), targets).select(
            F.array(*[t.name for t in targets]).alias("limits"))
        above = [(F.col(column).cast("double") > F.col("__limits")[i]).cast("int") for i in range(len(targets))]
        scored = scored.withColumn("__limits", limits.scalar()).withColumn(name, sum(above, F.lit(1)))
    return scored.drop("__limits")


def customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend scores from 1 to 5 for every customer with a current transaction."""
    use_utc(spark)
    current = current_transactions(read_table(spark, data_dir, "retail_txns"),
                                   ["customer_id", "sold_at", "sales_amount", "discount_percent"])
    spend = F.coalesce(F.sum(nan_to_null(net_amount())), F.lit(0.0))
    customers = materialize(current.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.max("sold_at").alias("last_purchase"), F.count("*").alias("txns"), F.round(spend, 4).alias("net_spend"))
        .withColumn("__last", F.unix_micros("last_purchase")))
    return fifths(customers, {"recency_score": "__last", "frequency_score": "txns", "spend_score": "net_spend"}).drop("__last")


CUSTOMER_SCORES_SQL = CURRENT_SQL + """
, c AS (SELECT customer_id, max(sold_at) AS last_purchase, count(*) AS txns, round(coalesce(sum(CASE WHEN isnan(sales_amount)
    THEN NULL ELSE sales_amount * (1.0 - discount_percent / 100.0) END), 0), 4) AS net_spend
  FROM cur WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY last_purchase) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + (5 * (rank() OVER (ORDER BY txns) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + (5 * (rank() OVER (ORDER BY net_spend) - 1)) // count(*) OVER () AS INTEGER) AS spend_score FROM c
"""

HORIZON = 28
HISTORY_WEEKS = 12


def forecast_daily(daily: DataFrame, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Forecast rows (region, day, total) four weeks past the last day, and four weeks back as a test.

    The forecast of a day is its region's mean over the same weekday in the ``weeks`` weeks before the
    forecast was made, days without sales counting 0. The test uses only days before the tested weeks."""
    daily = materialize(daily)  # one row per region and day
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("last IS NOT NULL")
    origins = span.select("first", F.inline(F.array(
        F.struct(F.lit("backtest").alias("part"), F.date_sub("last", HORIZON).alias("origin")),
        F.struct(F.lit("future").alias("part"), F.col("last").alias("origin")))))
    days = origins.select("*", F.explode(F.sequence(F.date_add("origin", 1), F.date_add("origin", HORIZON))).alias("day"))
    wanted = daily.select("region").distinct().join(F.broadcast(days))
    # the same weekdays up to the origin: 7, 14, ... days back, without those still ahead of it
    back = F.ceil(F.datediff("day", "origin") / 7)
    past = wanted.select("*", F.explode(F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.date_sub(
        F.col("day"), (7 * (back + w)).cast("int")))).alias("past"))
    known = daily.select(F.col("region").alias("r"), F.col("day").alias("d"), F.col("total").alias("t"))
    means = (past.join(known, F.col("region").eqNullSafe(F.col("r")) & (F.col("past") == F.col("d")), "left")
             .groupBy("region", "day", "part")
             .agg(F.avg(F.when(F.col("past") >= F.col("first"), F.coalesce("t", F.lit(0.0)))).alias("mean")))
    actual = F.when(F.col("part") == "backtest", F.coalesce("t", F.lit(0.0)))
    return (means.join(known, F.col("region").eqNullSafe(F.col("r")) & (F.col("day") == F.col("d")), "left")
            .select("region", "day", "part", actual.alias("actual"), F.coalesce("mean", F.lit(0.0)).alias("forecast")))


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's daily sales four weeks ahead, and forecasts of the last four known weeks beside them."""
    use_utc(spark)
    current = current_transactions(read_table(spark, data_dir, "retail_txns"), ["store_region", "sold_at", "sales_amount"])
    return forecast_daily(current.groupBy(title_label(F.col("store_region")).alias("region"), F.to_date("sold_at").alias("day"))
                          .agg(F.coalesce(F.sum(nan_to_null(F.col("sales_amount"))), F.lit(0.0)).alias("total")))
