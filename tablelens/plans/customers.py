"""Jobs on buying habits: what to recommend beside a product, and who is about to buy again. Both work on
current transactions (the latest delivery of each txn_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.baskets import lift, shared_owners
from tablelens.operators.ordering import top_n_by_group
from tablelens.plans.retail import CURRENT_SQL, current_transactions
from tablelens.session import materialize, read_table, use_utc

#: customers who must have bought both products, and partners listed for each
MIN_COMMON_BUYERS = 5
PARTNERS = 5


def recommend_partners(purchases: DataFrame, min_common: int = MIN_COMMON_BUYERS, partners: int = PARTNERS) -> DataFrame:
    """For each product of ``purchases`` (customer_id, product_id), the ``partners`` other products with the
    highest lift among those that at least ``min_common`` of its buyers bought too."""
    bought = materialize(purchases.select("customer_id", "product_id").dropna().distinct())
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    customers = bought.agg(F.count_distinct("customer_id")).scalar()
    pairs = shared_owners(bought, "customer_id", "product_id").where(F.col("shared") >= min_common)
    both_ways = pairs.select(F.inline(F.array(*[
        F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_id"), F.col("shared").alias("common_buyers"))
        for a, b in (("item_a", "item_b"), ("item_b", "item_a"))])))
    scored = (both_ways.join(buyers, "product_id")
              .join(buyers.select(F.col("product_id").alias("other_id"), F.col("buyers").alias("other_buyers")), "other_id")
              .select("product_id", "other_id", "common_buyers",
                      F.round(lift(F.col("common_buyers"), customers, F.col("buyers"), F.col("other_buyers")), 6).alias("lift")))
    order = [F.desc("lift"), F.desc("common_buyers"), F.asc("other_id")]
    return top_n_by_group(scored, "product_id", order, partners, rank="rank")


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five products that its buyers also buy more often than other customers do."""
    use_utc(spark)
    current = current_transactions(read_table(spark, data_dir, "retail_txns"), ["customer_id", "product_id"])
    names = read_table(spark, data_dir, "product_catalog").select(
        F.col("product_id").alias("other_id"), F.trim("product_name").alias("other_name"))
    return recommend_partners(current).join(names, "other_id", "left").select(
        "product_id", "rank", "other_id", "other_name", "common_buyers", "lift")


ALSO_BOUGHT_PRODUCTS_SQL = CURRENT_SQL + """
, b AS (SELECT DISTINCT customer_id, product_id FROM cur WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
 n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY 1),
 p AS (SELECT x.product_id, y.product_id AS other_id, count(*) AS common_buyers FROM b x JOIN b y USING (customer_id)
       WHERE x.product_id <> y.product_id GROUP BY 1, 2 HAVING count(*) >= 5),
 s AS (SELECT p.*, round(common_buyers::DOUBLE * (SELECT count(DISTINCT customer_id) FROM b) / (n.buyers::DOUBLE * m.buyers), 6) AS lift
       FROM p JOIN n ON n.product_id = p.product_id JOIN n m ON m.product_id = p.other_id),
 r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY lift DESC, common_buyers DESC, other_id) AS INTEGER) AS rank FROM s)
SELECT r.product_id, rank, other_id, trim(c.product_name) AS other_name, common_buyers, lift
FROM r LEFT JOIN product_catalog c ON c.product_id = other_id WHERE rank <= 5
"""

PERIOD_DAYS = 28
#: earlier four-week periods whose outcomes the chances are learned from
LEARNED_PERIODS = 3
#: customers' worth of the overall share that steadies the share of a small group
STEADYING = 5


def repurchase_chances(purchases: DataFrame, learned: int = LEARNED_PERIODS) -> DataFrame:
    """Chances to buy within four weeks, from the days (customer_id, day) on which customers bought.

    Time is cut into four-week periods back from the last day with a purchase. Before each period, customers
    fall into groups by the days on which they bought in the period just past and in the two before it; the
    share of a group that then bought is the chance of everyone in such a group. Part ``future`` looks past
    the last day. Part ``backtest`` looks at the last period, as known before it, and says who ``bought``.
    Without any earlier period to learn from, the chance is one half."""
    days = materialize(purchases.select("customer_id", "day").dropna().distinct())
    last = days.agg(F.max("day")).scalar()
    age = F.floor(F.datediff(last, F.col("day")) / PERIOD_DAYS)

    # the outlook from the end of period k: its own days, those of two periods before, and what followed
    def outlook(k: int):
        def days_in(first: int, end: int):
            return F.count_if((F.col("age") >= first) & (F.col("age") < end))
        return F.struct(F.lit(k).alias("k"), (F.max("age") >= k).alias("known"), days_in(k, k + 1).alias("recent"),
                        days_in(k + 1, k + 3).alias("earlier"), (days_in(k - 1, k) > 0).alias("bought"))

    def level(count: str):  # 0, 1, 2, 3-4, 5-8, 9-16, ... days
        return F.when(F.col(count) > 0, F.ceil(F.log2(count)) + 1).otherwise(0).cast("int")

    outlooks = materialize(
        days.withColumn("age", age).groupBy("customer_id")
        .agg(F.array(*[outlook(k) for k in range(learned + 2)]).alias("outlooks"))
        .select("customer_id", F.inline("outlooks")).where("known")
        .select("customer_id", "k", "bought", level("recent").alias("recent"), level("earlier").alias("earlier")))
    parts = F.explode(F.array(F.struct(F.lit("future").alias("part"), F.lit(0).alias("now")),
                              F.struct(F.lit("backtest").alias("part"), F.lit(1).alias("now"))))
    by_part = outlooks.select("*", parts.alias("p")).select("*", "p.*").drop("p")
    past = by_part.where((F.col("k") > F.col("now")) & (F.col("k") <= F.col("now") + learned))
    seen = [F.count("*").alias("n"), F.count_if("bought").alias("buyers")]
    overall = past.groupBy("part").agg(*seen).select("part", ((F.col("buyers") + 1) / (F.col("n") + 2)).alias("overall"))
    groups = past.groupBy("part", "recent", "earlier").agg(*seen)
    steadied = ((F.coalesce("buyers", F.lit(0)) + STEADYING * F.coalesce("overall", F.lit(0.5)))
                / (F.coalesce("n", F.lit(0)) + STEADYING))
    return (by_part.where("k = now").join(groups, ["part", "recent", "earlier"], "left").join(overall, "part", "left")
            .select("customer_id", "part", F.when(F.col("part") == "backtest", F.col("bought")).alias("bought"),
                    steadied.alias("probability")))


def repurchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's chance to buy in the next four weeks, and chances for the last four known weeks
    beside what happened."""
    use_utc(spark)
    current = current_transactions(read_table(spark, data_dir, "retail_txns"), ["customer_id", "sold_at"])
    return repurchase_chances(current.select("customer_id", F.to_date("sold_at").alias("day")))
