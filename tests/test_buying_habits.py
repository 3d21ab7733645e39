"""Recommended partners, chances to buy again, drift of deliveries and faults on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablelens.operators.baskets import shared_owners
from tablelens.operators.drift import period_drift
from tablelens.plans.customers import repurchase_chances, repurchase_scores

T0 = dt.datetime(2025, 5, 1, 10, 15)


def test_shared_owners_equal_counted_pairs_for_any_cell_size(spark):
    rng = random.Random(3)
    baskets = {o: set(rng.sample(range(40), rng.randint(0, 12))) for o in range(30)} | {99: set(range(40))}
    rows = [(o, i) for o, items in baskets.items() for i in items] * 2 + [(None, 1), (1, None)]
    df = spark.createDataFrame(rows, "owner int, item int")
    want = Counter(pair for items in baskets.values() for pair in itertools.combinations(sorted(items), 2))
    for cell in (3, 256):
        got = {(r.item_a, r.item_b): r.shared for r in shared_owners(df, "owner", "item", cell).collect()}
        assert got == want


def test_chances_follow_habits(spark):
    start = dt.date(2025, 1, 1)
    weekly = [(c, start + dt.timedelta(days=7 * w)) for c in range(20) for w in range(40)]
    once = [(100 + c, start + dt.timedelta(days=3 * c)) for c in range(20)]
    rows = repurchase_chances(spark.createDataFrame(weekly + once + [(None, start)], "customer_id int, day date")).collect()
    assert len(rows) == 80 and len({(r.customer_id, r.part) for r in rows}) == 80
    assert all(r.probability > 0.9 if r.customer_id < 100 else r.probability < 0.1 for r in rows)
    assert all(r.bought == (r.customer_id < 100) if r.part == "backtest" else r.bought is None for r in rows)
    first = repurchase_chances(spark.createDataFrame([(1, start)], "customer_id int, day date")).collect()
    assert [(r.part, r.probability) for r in first] == [("future", 0.5)]
    assert repurchase_chances(spark.createDataFrame([], "customer_id int, day date")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_chances_beat_the_share_of_the_month_before(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    tested = repurchase_scores(spark, data).where("part = 'backtest'").select("customer_id", "bought", "probability").toPandas()
    txns = spark.read.parquet(os.path.join(data, "retail_txns.parquet"))
    latest = txns.groupBy("txn_id").agg(F.max_by(F.struct("customer_id", "sold_at"), "loaded_at").alias("r")).select("r.*")
    days = latest.select("customer_id", F.to_date("sold_at").alias("day")).dropna().toPandas()
    last = days.day.max()
    before = days[(days.day <= last - dt.timedelta(28)) & (days.day >= last - dt.timedelta(55))]
    assert set(tested.customer_id) == set(days[days.day <= last - dt.timedelta(28)].customer_id)
    share = tested.customer_id.isin(before.customer_id).mean()
    bought = tested.bought.astype(float)
    assert ((tested.probability - bought) ** 2).mean() <= ((share - bought) ** 2).mean()


def test_drift_of_numbers_and_texts(spark):
    rows = [("a", 1.0, "x"), ("a", 2.0, "x"), ("a", float("nan"), None),
            ("c", 2.0, "x"), ("c", 3.0, "X"), ("d", None, "X"), ("e", 1.0, "X")]
    df = spark.createDataFrame(rows, "month string, v double, t string")
    got = {(r.column_name, r.period): (r.row_count, round(r.missing_share, 3), r.distance)
           for r in period_drift(df, F.col("month"), ["v"], ["t"]).collect()}
    assert got == {("v", "a"): (3, 0.333, None), ("v", "c"): (2, 0.0, 0.5), ("v", "d"): (1, 1.0, None), ("v", "e"): (1, 0.0, None),
                   ("t", "a"): (3, 0.333, None), ("t", "c"): (2, 0.0, 0.5), ("t", "d"): (1, 0.0, 0.5), ("t", "e"): (1, 0.0, 0.0)}
    assert period_drift(df.limit(0), F.col("month"), ["v"], ["t"]).count() == 0


def test_tasks_grow_with_the_pairs(spark):
    """Few rows make many pairs: 300 items of one owner are 90,000, which 1,000 to a task spread over 91 tasks."""
    df = spark.createDataFrame([(1, i) for i in range(300)], "owner long, item long")
    shared = shared_owners(df, "owner", "item", cell_items=20, task_pairs=1_000)
    plan = shared._jdf.queryExecution().sparkPlan().toString()
    assert plan.count(", 91), REPARTITION_BY_NUM") == 2
    assert (shared.count(), shared.where("shared <> 1").count()) == (300 * 299 // 2, 0)
