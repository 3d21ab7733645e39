"""Stored summaries, hot keys and table differences against exact counts."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from compare import assert_matches_sql
from tablelens.operators.changes import apply_changes, table_changes
from tablelens.operators.summaries import hot_keys, rolling_distinct
from tablelens.plans import monitoring


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_active_customers_within_five_percent(tables, spark, sf_dir, odd_dir):
    txns = spark.read.parquet(f"{sf_dir if tables == 'sf' else odd_dir}/retail_txns.parquet")
    days = collections.defaultdict(set)
    for r in txns.where("customer_id is not null").selectExpr("to_date(sold_at) AS d", "customer_id AS c").distinct().collect():
        days[r.d].add(r.c)
    got = monitoring.active_customers(spark, sf_dir if tables == "sf" else odd_dir).collect()
    assert sorted(r.day for r in got) == [min(days) + dt.timedelta(i) for i in range((max(days) - min(days)).days + 1)]
    for r in got:
        for n, found in ((1, r.customers_1d), (7, r.customers_7d), (28, r.customers_28d)):
            exact = len(set().union(*(days.get(r.day - dt.timedelta(i), set()) for i in range(n))))
            assert abs(found - exact) <= 0.05 * exact


def test_rolling_counts_of_no_rows(spark):
    assert rolling_distinct(spark.createDataFrame([], "day date, keys binary"), (1, 7)).count() == 0


def test_hot_keys_of_many_partitions(spark):
    """More different keys than a summary tracks, some just above and below the limit."""
    rng = random.Random(4)
    keys = [None] * 30_000 + [1] * 60_000 + [2] * 1100 + [3] * 850 + list(range(10, 108_060))
    rng.shuffle(keys)
    got = hot_keys(spark.createDataFrame([(k,) for k in keys], "k long").repartition(6), "k", 0.0045).collect()
    assert {r.key_value for r in got} == {1, 2}
    for r in got:
        assert abs(r.row_count - keys.count(r.key_value)) <= len(keys) / 1000 and r.share == r.row_count / len(keys)
    assert hot_keys(spark.createDataFrame([], "k long"), "k", 0.1).count() == 0


def test_hot_key_report(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        got = {(r.table_name, r.column_name, r.key_value): r for r in monitoring.hot_key_report(spark, folder).collect()}
        for table in ("retail_txns", "purchase_orders"):
            rows = spark.read.parquet(f"{folder}/{table}.parquet")
            total = rows.count()
            for column in ("customer_id", "product_id"):
                for key, n in rows.where(f"{column} is not null").groupBy(column).count().collect():
                    found = got.pop((table, column, key), None)
                    assert found is not None if n >= 0.005 * total else found is None or n >= 0.004 * total
                    assert found is None or abs(found.row_count - n) <= 0.001 * total
        assert not got


def test_changes_count_repeated_rows(spark):
    schema = "a int, b double, c string"
    before = spark.createDataFrame([(1, 1.0, "x"), (1, 1.0, "x"), (1, 1.0, "x"), (2, None, None), (3, float("nan"), "n"), (4, 0.5, "X")], schema)
    after = spark.createDataFrame([(1, 1.0, "x"), (2, None, None), (2, None, None), (3, float("nan"), "n"), (4, 0.5, "x")], schema)
    changes = table_changes(before, after)
    assert sorted(map(tuple, changes.collect()), key=str) == [(1, 1.0, "x", -2), (2, None, None, 1), (4, 0.5, "X", -1), (4, 0.5, "x", 1)]
    assert collections.Counter(map(str, apply_changes(before, changes).collect())) == collections.Counter(map(str, after.collect()))


def test_snapshot_changes(spark, sf_dir, odd_dir, duck, duck_odd):
    assert_matches_sql(monitoring.snapshot_changes(spark, sf_dir), duck, monitoring.SNAPSHOT_CHANGES_SQL)
    assert_matches_sql(monitoring.snapshot_changes(spark, odd_dir), duck_odd, monitoring.SNAPSHOT_CHANGES_SQL)


def test_snapshots_are_compared_without_another_shuffle(spark, sf_dir, tmp_path):
    """Whole rows are shuffled once for each snapshot, by transaction, and not again to apply and check the changes."""
    txns = spark.read.parquet(f"{sf_dir}/retail_txns.parquet")
    before, now = monitoring.snapshot(txns, txns["loaded_at"] < monitoring.CLOSING), monitoring.snapshot(txns, txns["loaded_at"].isNotNull())
    table_changes(before, now).write.parquet(str(tmp_path / "changes"))
    changes = spark.read.parquet(str(tmp_path / "changes"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = monitoring.changes_left(before, changes, now)
        plan = left._jdf.queryExecution().executedPlan().toString().splitlines()
        assert not [step for step in plan if "Exchange hashpartitioning" in step and "receipt_note" in step]
        assert left.isEmpty()
        assert not monitoring.changes_left(before, changes.where("change > 0"), now).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
