"""Approximate percentiles are observed values whose rank lies within 0.0001·n of ceil(p·n)."""

from __future__ import annotations

import math

import numpy as np

from tablelens.plans import aggregations, profiling


def _rank_ok(sorted_values: np.ndarray, value: float, p: float) -> bool:
    n = len(sorted_values)
    lo = int(np.searchsorted(sorted_values, value, side="left")) + 1
    hi = int(np.searchsorted(sorted_values, value, side="right"))
    target = max(1, math.ceil(p * n))
    slack = 0.0001 * n
    return hi >= lo and lo <= target + slack and hi >= target - slack


def _present(values) -> np.ndarray:
    arr = np.array([v for v in values if v is not None], dtype=float)
    return np.sort(arr[~np.isnan(arr)])


def test_group_percentiles_rank_bound(spark, sf_dir, duck):
    got = aggregations.category_sales_percentiles(spark, sf_dir).collect()
    rows = duck.execute("SELECT product_category, sales_amount FROM retail_txns").fetchall()
    for r in got:
        vals = _present([a for c, a in rows if c == r["product_category"]])
        for label, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            if len(vals) == 0:
                assert r[label] is None
            else:
                assert _rank_ok(vals, r[label], p), (r["product_category"], label)


def test_column_stats_rank_bound(spark, sf_dir, duck):
    for r in profiling.txn_column_stats(spark, sf_dir).collect():
        vals = _present(v for (v,) in duck.execute(f"SELECT {r['column_name']} FROM retail_txns").fetchall())
        assert r["count"] == len(vals)
        for label, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(vals, r[label], p), (r["column_name"], label)
