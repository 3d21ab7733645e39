"""Operator behaviour on small rows built here, including nulls, NaN, ties and hot keys."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelens.functions import tdist
from tablelens.operators import aggregate, ordering, quality, sampling, stats, text, userfn, windows
from tablelens.operators.aggregate import percentile_label
from tablelens.operators.quantiles import exact_order_statistics, lower_quantile

BASIC = [("A", 1, 10.0), ("B", 2, 20.0), ("A", 3, 30.0), ("B", 4, 40.0)]


@pytest.fixture
def basic(spark):
    return spark.createDataFrame(BASIC, "category string, id long, value double")


def by(rows, key):
    return {r[key]: r for r in rows}


def test_multi_level_agg_basic(basic):
    rows = by(aggregate.multi_level_agg(basic, ["category"], ["value"]).collect(), "category")
    assert rows["A"]["value_sum"] == 40 and rows["A"]["value_avg"] == 20
    assert rows["B"]["value_sum"] == 60 and rows["B"]["value_avg"] == 30
    assert rows["A"]["value_stddev"] == pytest.approx(14.1421, abs=1e-4)


def test_descriptive_stats_basic(basic):
    r = stats.descriptive_stats(basic, ["value"]).collect()[0]
    assert r["mean"] == 25 and r["stddev"] == pytest.approx(12.9099, abs=1e-4)
    assert r["variance"] == pytest.approx(166.6667, abs=1e-4)
    assert (r["q1"], r["median"], r["q3"]) == (10, 20, 30)
    assert r["skewness"] == pytest.approx(0, abs=1e-12) and r["kurtosis"] == pytest.approx(-1.36)
    assert (r["lower_fence"], r["upper_fence"], r["outlier_count"]) == (-20, 60, 0)


def test_descriptive_stats_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, None), (1.0, float("nan"))], "c double, e double")
    rows = by(stats.descriptive_stats(df, ["c", "e"]).collect(), "column_name")
    assert rows["c"]["iqr"] is None and rows["c"]["outlier_count"] is None
    assert rows["c"]["coefficient_of_variation"] is None
    assert rows["e"]["count"] == 0 and rows["e"]["mean"] is None


def test_frequency_distribution_keeps_max_in_extra_bin(basic):
    rows = stats.frequency_distribution(basic, "value", 10).collect()
    assert [r["bin"] for r in rows] == [0, 3, 6, 10]
    assert rows[0]["range"] == "[10.00, 13.00)"
    assert sum(r["frequency"] for r in rows) == 4


def test_histogram_counts_add_up_and_keep_empty_bins(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"v1": rng.normal(size=100), "v2": rng.normal(size=100)})
    df = spark.createDataFrame(pdf)
    rows = stats.histogram_all(df).collect()
    for c in ("v1", "v2"):
        mine = [r for r in rows if r["column_name"] == c]
        assert len(mine) == 30 and sum(r["count"] for r in mine) == 100


def test_zscore_basic(basic):
    z = sorted(r["z_score"] for r in stats.anomaly_zscore(basic, "value").collect())
    assert z == pytest.approx([0.3873, 0.3873, 1.1619, 1.1619], abs=1e-4)


def test_pairwise_correlation_drops_incomplete_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (None, 100.0)], "a double, b double")
    r = by([x for x in stats.correlation_matrix(df, ["a", "b"]).collect() if x["column_a"] == "a"], "column_b")
    assert r["b"]["r"] == pytest.approx(1.0) and r["a"]["r"] == 1.0
    cov = [x for x in stats.covariance_matrix(df, ["a", "b"]).collect()
           if x["column_a"] == "a" and x["column_b"] == "b"][0]
    assert cov["cov"] == pytest.approx(2.0)


def test_correlation_of_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    rows = stats.correlation_matrix(df, ["a", "b"]).collect()
    assert [r["r"] for r in rows] == [1.0, None, None, 1.0]
    assert [r["r"] for r in stats.auto_correlation(df).collect()] == [None, None, None, 1.0]


def test_p_values_of_very_many_rows():
    """With 10^12 degrees of freedom Student's t is the normal distribution."""
    assert tdist.two_sided_p(2.0, 1e12) == pytest.approx(math.erfc(2.0 / math.sqrt(2)), rel=1e-6)


def test_spearman_uses_average_ranks(spark):
    xs = [1.0, 2.0, 2.0, 3.0, 10.0]
    ys = [5.0, 6.0, 7.0, 8.0, 9.0]
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    rho = [r["rho"] for r in stats.spearman_matrix(df, ["x", "y"]).collect()
           if r["column_a"] == "x" and r["column_b"] == "y"][0]
    rx = pd.Series(xs).rank().to_numpy()
    ry = pd.Series(ys).rank().to_numpy()
    assert rho == pytest.approx(np.corrcoef(rx, ry)[0, 1])


def test_spearman_ranks_counted_combinations_only(spark, tmp_path):
    path = str(tmp_path / "repeated")
    spark.range(3000).select((F.col("id") % 3).alias("x"), (F.col("id") % 2).alias("y"), F.lit(1).alias("c")).write.parquet(path)
    matrix = stats.spearman_matrix(spark.read.parquet(path), ["x", "y", "c"])
    assert path not in matrix._jdf.queryExecution().toString()  # the joins read the stored combinations
    got = {(r.column_a, r.column_b): r.rho for r in matrix.collect()}
    assert got["x", "x"] == 1.0 and abs(got["x", "y"]) < 1e-12 and got["x", "c"] is None and got["c", "c"] is None


def test_t_distribution_matches_tables():
    assert tdist.t_quantile(0.975, 10) == pytest.approx(2.228138852, abs=1e-7)
    assert tdist.t_quantile(0.975, 1) == pytest.approx(12.70620474, abs=1e-6)
    assert tdist.two_sided_p(2.228138852, 10) == pytest.approx(0.05, abs=1e-8)


def test_one_sample_ttest(spark):
    df = spark.createDataFrame([(float(x),) for x in [19.0, 21.0, 22.0, 20.5, 23.0, 18.5]], "t double")
    r = stats.one_sample_ttest(df, "t", 20.0).collect()[0]
    x = np.array([19.0, 21.0, 22.0, 20.5, 23.0, 18.5])
    se = x.std(ddof=1) / math.sqrt(len(x))
    assert r["n"] == 6 and r["t_statistic"] == pytest.approx((x.mean() - 20) / se)
    crit = tdist.t_quantile(0.975, 5)
    assert r["ci_lower"] == pytest.approx(x.mean() - crit * se)
    assert 0 < r["p_value"] < 1 and r["significant"] == (r["p_value"] < 0.05)


def test_exact_quantiles_match_brute_force_with_sketch_brackets(spark):
    rng = np.random.default_rng(7)
    g = rng.integers(0, 3, size=6000)
    v = np.round(rng.exponential(50, size=6000), 1)  # many ties
    v[:2000] = 5.0  # one value holds a third of the rows
    df = spark.createDataFrame(pd.DataFrame({"g": g, "v": v}))
    targets = [lower_quantile("q1", 0.25), lower_quantile("q2", 0.5), lower_quantile("q9", 0.99)]
    got = by(exact_order_statistics(df, ["g"], "v", targets, accuracy=100).collect(), "g")
    for key in range(3):
        s = np.sort(v[g == key])
        for t, p in (("q1", 0.25), ("q2", 0.5), ("q9", 0.99)):
            assert got[key][t] == s[max(1, math.ceil(p * len(s))) - 1]


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([("m", 10.0), ("m", 20.0), ("m", 30.0), ("m", 40.0), ("n", None)], "k string, v double")
    rows = by(aggregate.exact_median(df, ["k"], "v", "med").collect(), "k")
    assert rows["m"]["med"] == 25.0


def test_percentile_labels():
    assert [percentile_label(p) for p in (0.25, 0.29, 0.99, 0.999)] == ["p25", "p29", "p99", "p99_9"]


def test_cube_and_rollup_counts(spark):
    df = spark.createDataFrame([("X", "A", 10), ("X", "B", 20), ("Y", "A", 30)], "dim1 string, dim2 string, measure long")
    cube = aggregate.cube_agg(df, ["dim1", "dim2"], {"measure": "sum"}).collect()
    assert len(cube) == 8
    totals = {(r["dim1"], r["dim2"], r["grouping_id"]): r["measure_sum"] for r in cube}
    assert totals[("X", None, 1)] == 30 and totals[(None, "A", 2)] == 40 and totals[(None, None, 3)] == 60
    assert len(aggregate.rollup_agg(df, ["dim1", "dim2"], "measure").collect()) == 6


def test_null_key_is_told_apart_from_subtotal(spark):
    df = spark.createDataFrame([(None, "A", 1.0), ("X", "A", 2.0)], "r string, m string, v double")
    rows = aggregate.cube_agg(df, ["r", "m"], {"v": "sum"}).collect()
    null_key = [r for r in rows if r["r"] is None and r["grouping_id"] == 0]
    assert len(null_key) == 1 and null_key[0]["v_sum"] == 1.0


def test_weighted_avg_counts_weight_of_null_values(spark):
    df = spark.createDataFrame([("g", 10.0, 1), ("g", None, 1), ("z", 5.0, 0)], "k string, v double, w long")
    rows = by(aggregate.weighted_avg(df, "k", "v", "w").collect(), "k")
    assert rows["g"]["v_weighted_avg"] == 5.0 and rows["g"]["total_weight"] == 2
    assert rows["z"]["v_weighted_avg"] is None


def test_time_buckets_are_half_open_and_weeks_start_thursday(spark):
    ts = [dt.datetime(2025, 1, 1, 10, 0), dt.datetime(2025, 1, 1, 11, 0), dt.datetime(2025, 1, 6, 9, 0)]
    df = spark.createDataFrame([(t, 1.0) for t in ts], "ts timestamp, v double")
    hourly = aggregate.time_bucket_agg(df, "ts", "v", "1 hour").collect()
    assert [r["count"] for r in hourly] == [1, 1, 1]
    weekly = aggregate.time_bucket_agg(df, "ts", "v", "1 week").collect()
    assert [r["period_start"].weekday() for r in weekly] == [3, 3]


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame([("West",), ("WEST ",), (None,), (None,)], "r string")
    assert aggregate.distinct_count(df, "r").collect()[0][0] == 3


def test_cumsum_ties_share_total(spark):
    df = spark.createDataFrame([("p", 30.0), ("p", 30.0), ("p", 10.0), ("p", None)], "k string, v double")
    got = sorted((r["v"] is None, r["cumsum"]) for r in windows.window_cumsum(df, "k", "v", "cumsum").collect())
    assert got == [(False, 60.0), (False, 60.0), (False, 70.0), (True, 70.0)]


def test_rank_leaves_gaps_and_puts_nulls_last(spark):
    df = spark.createDataFrame([("p", 5.0), ("p", 5.0), ("p", 1.0), ("p", None), ("q", 2.0), (None, 1.0)],
                               "k string, v double")
    got = sorted((r["k"] or "", r["rank"]) for r in windows.window_rank(df, "k", "v", "rank").collect())
    assert got == [("", 1), ("p", 1), ("p", 1), ("p", 3), ("p", 4), ("q", 1)]


def test_running_totals_match_pandas_with_hot_key(spark):
    rng = np.random.default_rng(3)
    n = 3000
    keys = np.where(rng.random(n) < 0.4, 0, rng.integers(1, 50, size=n))  # key 0 holds ~40 % of rows
    vals = np.where(rng.random(n) < 0.1, np.nan, np.round(rng.normal(10, 3, size=n), 2))
    pdf = pd.DataFrame({"k": keys, "t": np.arange(n), "v": vals})
    df = spark.createDataFrame(pdf).repartition(7)
    df = df.withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    got = windows.running_total(df, "k", [F.col("t")], "v").toPandas().sort_values("t")
    pdf["v"] = pdf["v"].astype(float)
    expected = pdf.groupby("k")["v"].transform(lambda s: s.fillna(0.0).cumsum().where(s.notna().cumsum() > 0))
    np.testing.assert_allclose(got["v_running_total"].to_numpy(dtype=float),
                               expected.to_numpy(dtype=float), rtol=1e-9, equal_nan=True)
    rn = windows.window_row_number(df, "k", [F.col("t")], "row_num").toPandas().sort_values("t")
    assert (rn["row_num"].to_numpy() == pdf.groupby("k").cumcount().to_numpy() + 1).all()


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(1000).withColumn("x", (F.col("id") * 7919) % 1000).repartition(5)
    out = ordering.with_row_index(df, [F.col("x")], "i").toPandas().sort_values("i")
    assert out["i"].tolist() == list(range(1000)) and out["x"].is_monotonic_increasing


def test_systematic_sample_ignores_partitioning(spark):
    df = spark.range(95).withColumn("v", F.col("id") * 2)
    a = sorted(r["id"] for r in sampling.sample_systematic(df.repartition(3), 0.1, [F.col("id")]).collect())
    b = sorted(r["id"] for r in sampling.sample_systematic(df.repartition(9), 0.1, [F.col("id")]).collect())
    assert a == b == list(range(0, 95, 10))


def test_stratified_sample_keeps_null_stratum(spark):
    df = spark.range(20000).withColumn("s", F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.lit("x")))
    out = sampling.sample_stratified(df, "s", 0.1, 42)
    counts = {r["s"]: r["count"] for r in out.groupBy("s").count().collect()}
    for c in counts.values():
        assert abs(c - 1000) <= 5 * math.sqrt(900) + 1


def test_decomposition_law_and_frames(spark):
    assert windows.trend_frame(24) == (-12, 12) and windows.trend_frame(7) == (-4, 3)
    rows = [("s1", i, math.sin(i / 3.0) + i * 0.01) for i in range(60)] + [("s2", i, float(i % 5)) for i in range(5)]
    df = spark.createDataFrame(rows, "s string, i long, v double")
    out = windows.seasonal_decompose(df, ["s"], [F.col("i")], "v", 7).toPandas()
    np.testing.assert_allclose(out["trend"] + out["seasonal"] + out["residual"], out["v"], atol=1e-9)
    s1 = out[out["s"] == "s1"].sort_values("i")
    v = s1["v"].to_numpy()
    assert s1["trend"].iloc[10] == pytest.approx(v[6:14].mean())
    assert s1["trend"].iloc[0] == pytest.approx(v[0:4].mean())
    phase0 = s1[s1["i"] % 7 == 0]
    assert phase0["seasonal"].iloc[0] == pytest.approx((phase0["v"] - phase0["trend"]).mean())


def test_moving_average_skips_nulls(spark):
    rows = [("a", 1, 1.0), ("a", 2, None), ("a", 3, 3.0), ("a", 4, 5.0), ("b", 1, None), ("b", 2, 2.0)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    got = {(r["k"], r["t"]): r["moving_avg_v"] for r in windows.moving_avg(df, "k", [F.col("t")], "v", 3).collect()}
    assert got == {("a", 1): 1.0, ("a", 2): 1.0, ("a", 3): 2.0, ("a", 4): 4.0, ("b", 1): None, ("b", 2): 2.0}


def test_top_n_and_preview(spark):
    df = spark.createDataFrame([("a", float(i), i) for i in range(20)] + [("b", 1.0, 99)], "g string, v double, id long")
    top = ordering.top_n_by_group(df, "g", [F.col("v").desc(), F.col("id")], 3).collect()
    assert sorted((r["g"], r["v"]) for r in top) == [("a", 17.0), ("a", 18.0), ("a", 19.0), ("b", 1.0)]
    small = ordering.bounded_preview(df, [F.col("id")], full_limit=50, cut_limit=5).collect()
    assert len(small) == 21 and not small[0]["truncated"]
    cut = ordering.bounded_preview(df, [F.col("id")], full_limit=10, cut_limit=5).collect()
    assert sorted(r["id"] for r in cut) == [0, 1, 2, 3, 4] and cut[0]["row_count"] == 21 and cut[0]["truncated"]


def test_word_count_lowercases_unicode_and_keeps_punctuation(spark):
    df = spark.createDataFrame([("hello world",), ("  Hello, CAFÉ größe ",), (None,), ("",)], "t string")
    got = {r["word"]: r["count"] for r in text.word_count(df, "t").collect()}
    assert got == {"hello": 1, "world": 1, "hello,": 1, "café": 1, "größe": 1}


def test_user_reducers_agree_with_named(spark):
    df = spark.createDataFrame([(i,) for i in [3, None, 7, 1]], "q long")
    named = userfn.column_map_reductions(df, "q", lambda c: c * 2, {"s": "sum", "n": "count", "mx": "max"}).collect()[0]
    assert (named["s"], named["n"], named["mx"]) == (22, 4, 14)
    custom = userfn.column_map_reduce(df, "q", lambda c: c * 2, lambda a, b: a + b, "long").collect()[0]["result"]
    assert custom == 22
    biggest = userfn.column_map_reduce(df, "q", lambda c: c * 2, max, "long").collect()[0]["result"]
    assert biggest == 14


def test_row_map_reduce_empty_input_raises(spark):
    df = spark.createDataFrame([], "a double")
    with pytest.raises(Exception, match="empty input"):
        userfn.row_map_reduce(df, lambda pdf: pdf["a"], np.add).collect()


def test_keyed_map_reduce_with_python_reducer_and_combiner(spark):
    df = spark.createDataFrame([("x", 1.0), ("y", 2.0), ("x", 3.0), (None, 4.0)], "k string, v double").repartition(3)

    def emit(frame):
        return F.array(F.struct(F.coalesce("k", F.lit("none")).alias("key"), F.col("v").alias("value")))

    named = {r["key"]: (r["value"], r["pairs"]) for r in userfn.keyed_map_reduce(df, emit, "sum").collect()}
    custom = {r["key"]: (r["value"], r["pairs"]) for r in userfn.keyed_map_reduce(df, emit, lambda a, b: a + b).collect()}
    assert named == custom == {"x": (4.0, 2), "y": (2.0, 1), "none": (4.0, 1)}


def test_iterate_until_stable_converges_and_diverges(spark):
    state = spark.createDataFrame([("a", 100.0), ("b", 3.0)], "k string, value double")
    conv = userfn.iterate_until_stable(state, "k", lambda s: s.select("k", (F.col("value") * 0.5 + 1).alias("value")))
    rows = conv.collect()
    assert all(r["converged"] for r in rows) and rows[0]["rounds"] < 100
    assert by(rows, "k")["a"]["value"] == pytest.approx(2.0, abs=1e-3)
    div = userfn.iterate_until_stable(state, "k", lambda s: s.select("k", (F.col("value") * 2 + 1).alias("value")),
                                      max_rounds=12).collect()
    assert all(r["rounds"] == 12 and not r["converged"] for r in div)


def test_checks_and_null_ratio(spark):
    df = spark.createDataFrame([(1, float("nan"), ""), (2, None, None)], "id long, x double, s string")
    checks = {r["check"]: r["passed"] for r in quality.validate_table(df, ["id", "ID"]).collect()}
    assert checks == {"not_empty": True, "has_column:id": True, "has_column:ID": False}
    with pytest.raises(ValueError, match="has_column:ID"):
        quality.require_checks(quality.validate_table(df, ["ID"]))
    empty = quality.validate_table(df.limit(0), []).collect()
    assert empty[0]["passed"] is False
    ratio = by(quality.null_ratio(df, 0.5).collect(), "column_name")
    assert ratio["x"]["null_count"] == 2 and ratio["x"]["exceeds_threshold"]
    assert ratio["s"]["null_count"] == 1 and not ratio["s"]["exceeds_threshold"]


def test_cast_columns_values(spark):
    df = spark.createDataFrame([("2025-02-28", "7", 1.9), ("2025-02-30", " 8 ", None), ("", "x", -1.2), (None, None, 3.0)], "day string, n string, x double")
    got = quality.cast_columns(df, {"day": "date", "n": "double", "x": "int"})
    assert dict(got.dtypes) == {"day": "date", "n": "double", "x": "int"}
    assert [tuple(r) for r in got.collect()] == [(dt.date(2025, 2, 28), 7.0, 1), (None, 8.0, None), (None, None, -1), (None, None, 3)]


def test_schema_profile_values(spark):
    df = spark.createDataFrame([(1, "a", [1]), (2, None, None), (2, None, None)], "id long, `odd name` string, list array<int>")
    got = [tuple(r) for r in quality.schema_profile(df).collect()]
    assert got == [(1, "id", "bigint", 3, 3), (2, "odd name", "string", 3, 3), (3, "list", "array<int>", 3, 3)]


def test_drop_null_rows_drops_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (float("nan"),), (5.0,)], "value double")
    assert quality.drop_null_rows(df, ["value"]).count() == 3


def test_profit_rounds_half_to_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(17.5, 0, 0.282), (100.0, 10, 0.125), (None, 5, 0.2)],
                               "sales_amount double, discount_percent long, profit_margin double")
    rows = quality.derive_amounts(df).collect()
    assert rows[0]["profit"] == 4.93 and rows[1]["final_amount"] == 90.0 and rows[1]["profit"] == 11.25
    assert rows[2]["profit"] is None


def test_key_skew_reports_hot_key(spark):
    df = spark.createDataFrame([(1,)] * 6 + [(2,)] * 2 + [(None,)] * 2, "c long")
    rows = quality.key_skew(df, "c", 2).collect()
    assert rows[0]["c"] == 1 and rows[0]["percent"] == 60.0
    assert rows[0]["total_rows"] == 10 and rows[0]["distinct_keys"] == 3 and len(rows) == 2


def test_grouped_apply_with_pandas_aggregate_and_plan(spark):
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def spread(v: pd.Series) -> float:
        return float(v.max() - v.min())

    df = spark.createDataFrame([(1, 1.0), (1, 4.0), (2, 2.0), (3, None)], "k long, v double")
    out = aggregate.grouped_apply(df, F.col("k") % 2, "parity", spread(F.col("v")), "spread").collect()
    got = {r["parity"]: (r["spread"], r["rows"]) for r in out}
    assert got[1] == (3.0, 3) and got[0] == (0.0, 1)
    med = aggregate.grouped_apply(df, F.col("k") % 2, "parity", aggregate.median_of("v")).collect()
    assert {r["parity"]: r["median_v"] for r in med} == {1: 2.5, 0: 2.0}


def test_exact_group_percentiles_keep_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0), ("b", None)], "g string, v double")
    rows = {r["g"]: r["p50"] for r in aggregate.group_percentiles(df, "g", "v", [0.5], exact=True).collect()}
    assert rows == {None: 1.0, "a": 2.0, "b": None}


def test_grouped_apply_keeps_the_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), (1, 5.0)], "k int, v double")
    got = aggregate.grouped_apply(df, F.col("k"), "key", aggregate.median_of("v")).collect()
    assert {r["key"]: (r["rows"], r["median_v"]) for r in got} == {None: (2, 2.0), 1: (1, 5.0)}


def test_sliding_mean_does_not_depend_on_slices(spark):
    nan = float("nan")
    values = [1.0, 2.0, nan, 4.0, 5.0, None, 7.0, 8.0]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "k string, i int, v double").repartition(5)
    want = ["1.0", "1.5", "nan", "nan", "nan", "4.5", "6.0", "7.5"]
    for slice_rows in (1, 3, 1000):
        got = windows.sliding_mean(df, ["k"], [F.col("i")], "v", 2, 0, "m", slice_rows).orderBy("i").collect()
        assert [str(r["m"]) for r in got] == want


def test_random_sample_is_the_same_under_any_split(spark, tmp_path):
    spark.range(20000).selectExpr("id % 10000 AS id", "if(id % 3 = 0, null, 'x') AS s").coalesce(1).write.parquet(str(tmp_path / "t"))
    kept = []
    for size in ("10k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        df = spark.read.parquet(str(tmp_path / "t"))
        kept.append(sorted(map(str, sampling.sample_random(df, 0.1, 42, sampling.PARQUET_ROW).collect())))
        kept.append(sorted(map(str, sampling.sample_stratified(df, "s", 0.1, 42, identity=sampling.PARQUET_ROW).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert kept[0] == kept[2] and kept[1] == kept[3]
    assert abs(len(kept[0]) - 2000) < 200 and len(set(kept[0])) > 1500


def test_infinite_values_have_no_correlation(spark):
    df = spark.createDataFrame([(1.0, float("inf")), (2.0, 3.0), (3.0, 1.0)], "a double, b double")
    got = {(r["column_a"], r["column_b"]): r["r"] for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert got["a", "b"] is None and got["a", "a"] == 1.0


def test_rows_with_newlines_and_null_columns_survive_files(spark, tmp_path):
    from tablelens.sources import files
    df = spark.createDataFrame([("two\nlines", None), ("plain", None)], "t string, n string")
    for fmt in ("csv", "json"):
        files.write_table(df, str(tmp_path / fmt), fmt)
        back = files.load_by_extension(spark, str(tmp_path / fmt), fmt=fmt)
        assert sorted(back.columns) == ["n", "t"]
        assert sorted(r["t"] for r in back.collect()) == ["plain", "two\nlines"]
    (tmp_path / "semi.dat").write_text("a;b\n1;2\n")
    assert files.load_by_extension(spark, str(tmp_path / "semi.dat"), fmt="csv", options={"sep": ";", "header": "true"}).columns == ["a", "b"]
