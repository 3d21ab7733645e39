"""Streams that keep state by key: late rows, restarts and the end of the input.

All log lines, orders and sales are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from tablelens.operators import weblogs
from tablelens.functions.accesslog import valid_requests
from tablelens.streaming import matches, visits


def line(ip: str, minute: int, url: str, status: int = 200) -> str:
    at = dt.datetime(2025, 3, 1) + dt.timedelta(minutes=minute)
    return f'{ip} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" {status} 10'


def test_late_lines_correct_visits(spark, tmp_path):
    """A late line first lengthens a visit at its start, and another joins two visits."""
    rng = random.Random(5)
    busy = [line("10.0.0.9", rng.randrange(3000), f"/p{rng.randrange(9)}?q", rng.choice([200, 404])) for _ in range(200)]
    drops = [[line("10.0.0.1", 60, "/a"), line("10.0.0.1", 120, "/b"), "junk", *busy[:90]],
             [line("10.0.0.1", 40, "/first", 500), *busy[90:]], [line("10.0.0.1", 90, "/a"), line("10.0.0.2", 0, "/")]]
    source, target, checkpoint = (str(tmp_path / name) for name in ("source", "visits", "checkpoint"))
    number, everything = 0, []
    for lines in drops:
        rows = [(number + i, "log", value) for i, value in enumerate(lines)]
        number += len(rows)
        everything += rows
        spark.createDataFrame(rows, "line_id long, source_file string, value string").coalesce(1).write.mode("append").parquet(source)
        visits.web_visits_stream(spark, source, checkpoint, target)
        table = spark.createDataFrame(everything, "line_id long, source_file string, value string")
        want = weblogs.visits(valid_requests(table, keep=("line_id",)))
        got = visits.read_web_visits(spark, target)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    own = [r for r in got.collect() if r.ip == "10.0.0.1"]
    assert [(r.requests, r.pages, r.entry_page, r.errors) for r in own] == [(4, 3, "/first", 1)]


def test_visits_go_on_past_midnight(spark, tmp_path):
    """The last drop touches the second day only. Addresses hold no state, which would cost a call for each."""
    drops = [[line("10.0.0.1", 1430, "/a"), line("10.0.0.1", 1445, "/a"), line("10.0.0.2", 1430, "/x")],
             [line("10.0.0.1", 1475, "/b", 404), line("10.0.0.2", 1461, "/y")]]
    source, target, checkpoint = (str(tmp_path / name) for name in ("source", "visits", "checkpoint"))
    for i, lines in enumerate(drops):
        rows = [(10 * i + j, "log", value) for j, value in enumerate(lines)]
        spark.createDataFrame(rows, "line_id long, source_file string, value string").coalesce(1).write.mode("append").parquet(source)
        query = visits.web_visits_stream(spark, source, checkpoint, target)
        assert query.lastProgress["stateOperators"] == []
    got = visits.read_web_visits(spark, target).select("ip", "requests", "pages", "entry_page", "errors", "bytes").collect()
    assert sorted(map(tuple, got)) == [("10.0.0.1", 3, 2, "/a", 1, 30), ("10.0.0.2", 1, 1, "/x", 0, 10), ("10.0.0.2", 1, 1, "/y", 0, 10)]


def test_orders_and_sales_meet_across_deliveries(spark, tmp_path):
    def day(n: float) -> dt.datetime:
        return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)

    def order(number, product, n):
        return (number, 1, product, 1, day(n).strftime("%Y-%m-%d"), "new")

    orders = [[order(1, 7, 0), order(2, 8, 1), order(1, 7, 0)], [order(3, 7, 80), order(4, 9, 81)]]
    # (txn_id, product, day sold, day loaded): the correction of 100 and the sale loaded after ten days don't count
    sales = [[(100, 7, 3, 3), (101, 7, 30, 30), (102, 8, 0.5, 1)], [(100, 7, 3, 9), (103, 7, 29, 39), (104, 7, 80, 80), (105, 1, 90, 90)]]
    folders = [str(tmp_path / name) for name in ("orders", "sales", "checkpoint", "matches", "late")]
    received = None
    for some_orders, some_sales in zip(orders, sales):
        new = spark.createDataFrame(some_orders, "order_id long, customer_id long, product_id long, quantity long, order_date string, status string")
        new.coalesce(1).write.mode("append").parquet(folders[0])
        received = new if received is None else received.unionByName(new)
        spark.createDataFrame([(t, 1, p, day(s), day(a)) for t, p, s, a in some_sales],
                              "txn_id long, customer_id long, product_id long, sold_at timestamp, loaded_at timestamp") \
            .coalesce(1).write.mode("append").parquet(folders[1])
        matches.match_orders_stream(spark, *folders)
    clean = received.distinct().selectExpr("order_id", "customer_id", "product_id", "CAST(order_date AS date) AS order_date")
    got = matches.read_order_matches(spark, clean, folders[3]).collect()
    assert sorted((r.order_id, r.txn_id or 0) for r in got) == [(1, 100), (2, 0), (3, 104), (4, 0)]
    assert [r.txn_id for r in matches.late_sales(spark, folders[4]).collect()] == [103]


def test_many_files_arrive_as_one_batch(spark, tmp_path):
    """Files of one delivery, written by several tasks, may hold its rows in any order."""
    folders = [str(tmp_path / name) for name in ("orders", "sales", "checkpoint", "matches", "late")]
    days = [dt.datetime(2025, 1, 1) + dt.timedelta(days=n) for n in (90, 0, 45)]
    spark.createDataFrame([(i, 1, i, 1, day.strftime("%Y-%m-%d"), "new") for i, day in enumerate(days)],
                          "order_id long, customer_id long, product_id long, quantity long, order_date string, status string") \
        .repartition(3, "order_id").write.parquet(folders[0])
    spark.createDataFrame([(100 + i, 1, i, day, day) for i, day in enumerate(days)],
                          "txn_id long, customer_id long, product_id long, sold_at timestamp, loaded_at timestamp") \
        .repartition(3, "txn_id").write.parquet(folders[1])
    matches.match_orders_stream(spark, *folders, files_per_batch=None)
    got = spark.read.parquet(folders[3]).where("txn_id IS NOT NULL")
    assert sorted((r.order_id, r.txn_id, r.batch_id) for r in got.collect()) == [(0, 100, 0), (1, 101, 0), (2, 102, 0)]
