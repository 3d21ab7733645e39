"""Ad-hoc SQL and isolation-based anomaly scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators.isolation import isolation_scores
from tablelens.operators.sql import sql_query
from tablelens.session import read_table, use_utc

SQL_TABLES = ["retail_txns", "shoppers", "product_catalog"]

# An example statement a user runs: sales per customer country and product category above a
# minimum amount, joining the three loaded tables.
COUNTRY_CATEGORY_SALES_SQL = """
SELECT s.country, p.category, count(*) AS txns, sum(t.sales_amount) AS sales
FROM retail_txns t
JOIN shoppers s ON t.customer_id = s.customer_id
JOIN product_catalog p ON t.product_id = p.product_id
WHERE t.sales_amount > :min_amount AND NOT isnan(t.sales_amount)
GROUP BY s.country, p.category
"""


def country_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example user statement over the registered sales, customer and product tables."""
    use_utc(spark)
    tables = {name: read_table(spark, data_dir, name) for name in SQL_TABLES}
    return sql_query(spark, tables, COUNTRY_CATEGORY_SALES_SQL, {"min_amount": 0})


COUNTRY_CATEGORY_SALES_REFERENCE_SQL = COUNTRY_CATEGORY_SALES_SQL.replace(":min_amount", "0")


def sensor_isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest scores of (temperature, humidity) per reading, top 1 % flagged."""
    use_utc(spark)
    readings = read_table(spark, data_dir, "sensor_readings").select("reading_id", "sensor_id", "read_at",
                                                                      "temperature", "humidity")
    return isolation_scores(readings, ["temperature", "humidity"], trees=100, sample_size=256,
                            contamination=0.01, seed=42)
