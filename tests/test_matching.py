"""Joins by time against brute-force versions on small rows, and the jobs built on them against DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from compare import assert_matches_sql
from tablelens.operators.temporal import asof_join, interval_join, overlap_join
from tablelens.plans import matching

T0 = dt.datetime(2025, 3, 1)


def minutes(n):
    return None if n is None else T0 + dt.timedelta(minutes=n)


@pytest.mark.parametrize("allow_equal", [False, True])
def test_asof_join_of_a_hot_key(spark, allow_equal):
    """One key has most rows, times repeat, and keys, times and ties may be null."""
    rng = random.Random(1)

    def rows(n):
        return [(i, rng.choice([1, 1, 1, 1, 2, 3, None]), minutes(rng.choice([None, *range(90)])), rng.choice([None, *range(5)])) for i in range(n)]

    left, right = rows(300), rows(400)
    schema = "id long, k int, at timestamp, tie int"
    got = asof_join(spark.createDataFrame(left, schema).repartition(7), spark.createDataFrame(right, schema), ["k"], "at", "at",
                    {"at": "last_at", "tie": "last_tie"}, tie="tie", allow_equal=allow_equal).collect()

    def latest(k, at):
        earlier = [(t, -1 if tie is None else tie) for _, key, t, tie in right
                   if None not in (k, at, t) and key == k and (t < at or (allow_equal and t == at))]
        t, tie = max(earlier, default=(None, None))
        return t, None if tie == -1 else tie

    assert collections.Counter(map(tuple, got)) == collections.Counter((*r, *latest(r[1], r[2])) for r in left)


def test_interval_joins_report_each_pair_once(spark):
    """Intervals from no length to years, reversed and open ones, and points on their ends."""
    rng = random.Random(2)
    spans = []
    for i in range(120):
        start = rng.randrange(-5000, 5000)
        spans.append((i, minutes(start), minutes(start + rng.choice([0, 0, 1, 7, 64, 500, 900_000, -3]))))
    spans += [(900, None, minutes(5)), (901, minutes(5), None), (902, None, None), (0, *spans[0][1:])]
    points = [(i, minutes(rng.choice([None, *range(-5000, 5000, 7)]))) for i in range(200)]
    points += [(1000 + i, s[1]) for i, s in enumerate(spans)] + [(2000 + i, s[2]) for i, s in enumerate(spans)]
    table = spark.createDataFrame(spans, "i int, start timestamp, end timestamp")
    got = interval_join(spark.createDataFrame(points, "p int, at timestamp"), table, "at", "start", "end")
    want = collections.Counter((p, i) for p, at in points for i, a, b in spans if None not in (at, a, b) and a <= at <= b)
    assert collections.Counter((r.p, r.i) for r in got.collect()) == want

    other = table.limit(60).toDF("j", "from", "to")
    pairs = overlap_join(table, other, ("start", "end"), ("from", "to")).collect()
    want = collections.Counter((i, j) for i, a, b in spans for j, c, d in map(tuple, other.collect())
                               if None not in (a, b, c, d) and a <= b and c <= d and a <= d and c <= b)
    assert collections.Counter((r.i, r.j) for r in pairs) == want
    with pytest.raises(ValueError):
        interval_join(table, table, "start", "start", "end")


def test_joins_of_empty_tables(spark):
    none = spark.createDataFrame([], "k int, at timestamp")
    some = spark.createDataFrame([(1, T0)], "k int, at timestamp")
    assert asof_join(none, some, ["k"], "at", "at", {"at": "last"}).count() == 0
    assert [tuple(r) for r in asof_join(some, none, ["k"], "at", "at", {"at": "last"}).collect()] == [(1, T0, None)]
    assert interval_join(some, none.selectExpr("at AS start", "at AS end"), "at", "start", "end").count() == 0


@pytest.mark.parametrize("job,sql", [(matching.order_last_sale, matching.ORDER_LAST_SALE_SQL),
                                     (matching.error_stage_matches, matching.ERROR_STAGE_MATCHES_SQL)],
                         ids=["order_last_sale", "error_stage_matches"])
def test_matching_jobs(job, sql, spark, sf_dir, odd_dir, duck, duck_odd):
    assert_matches_sql(job(spark, sf_dir), duck, sql)
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)
