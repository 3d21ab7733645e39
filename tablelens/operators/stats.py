"""Column profiles, correlation and covariance matrices, hypothesis test, histograms and anomaly
flags.

Profiles of k columns are one aggregation pass (not k jobs). Matrices compute the upper triangle
in one pass and mirror it. Statistics needed on every row (mean, stddev, quartiles) reach the
rows as scalar subqueries or a join against a table with one row per column, never as values
collected to the driver and pasted into a second plan.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions import tdist
from tablelens.functions.columns import col, numeric_columns, present_value
from tablelens.operators.ordering import running_totals
from tablelens.operators.quantiles import REPORT_ACCURACY, exact_order_statistics, lower_quantile
from tablelens.session import materialize, ship_package


def _inline(row_df: DataFrame, structs: list[Column]) -> DataFrame:
    return row_df.select(F.inline(F.array(*structs)))


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, position, v) with v the present value as double (null when missing)."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("__pos"),
                      present_value(df, c).alias("v")) for i, c in enumerate(columns)]
    return df.select(F.inline(F.array(*pairs)))


def _columns_or_numeric(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    cols = list(columns) if columns else numeric_columns(df)
    if not cols:
        raise ValueError("no numeric column")
    return cols


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per numeric column: ``count`` (non-null), ``mean``, ``stddev`` (sample), ``min``,
    ``max``, as doubles. NaN is a value here, like in ``DataFrame.describe``."""
    cols = _columns_or_numeric(df, columns)
    exprs = []
    for i, c in enumerate(cols):
        x = col(c).cast("double")
        exprs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                  F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*exprs)
    return _inline(row, [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                                  F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                                  F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                         for i, c in enumerate(cols)])


def column_stats(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = REPORT_ACCURACY) -> DataFrame:
    """One row per column over its non-missing values: mean, stddev, min, max, approximate
    quartiles (rank error at most count / accuracy), count and null_count (null or NaN)."""
    cols = _columns_or_numeric(df, columns)
    exprs = []
    for i, c in enumerate(cols):
        x = present_value(df, c)
        exprs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                  F.max(x).alias(f"hi{i}"), F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
                  F.count(x).alias(f"n{i}"), F.count_if(x.isNull()).alias(f"z{i}")]
    row = df.agg(*exprs)
    return _inline(row, [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean"),
                                  F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"),
                                  F.col(f"hi{i}").alias("max"), F.col(f"q{i}")[0].alias("q1"),
                                  F.col(f"q{i}")[1].alias("median"), F.col(f"q{i}")[2].alias("q3"),
                                  F.col(f"n{i}").alias("count"), F.col(f"z{i}").alias("null_count"))
                         for i, c in enumerate(cols)])


def exact_column_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """As :func:`column_stats`, with the exact lower quartiles: the values at ranks ceil(p * count)."""
    cols = _columns_or_numeric(df, columns)
    long = _long_values(df, cols)
    quarts = exact_order_statistics(long, ["column_name"], "v", [
        lower_quantile("q1", 0.25), lower_quantile("median", 0.5), lower_quantile("q3", 0.75)])
    basics = []
    for i, c in enumerate(cols):
        x = present_value(df, c)
        basics.append(F.struct(F.lit(c).alias("column_name"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
                               F.min(x).alias("min"), F.max(x).alias("max"), F.count(x).alias("count"),
                               F.count_if(x.isNull()).alias("null_count")))
    return (df.agg(F.array(*basics).alias("b")).select(F.inline("b")).join(quarts.drop("n"), "column_name", "left")
            .select("column_name", "mean", "stddev", "min", "max", "q1", "median", "q3", "count", "null_count"))


def descriptive_stats(df: DataFrame, columns: Sequence[str] | None = None, fence: float = 1.5) -> DataFrame:
    """Full profile per column over non-missing values: moments (sample stddev and variance,
    population skewness and excess kurtosis), exact lower quartiles, IQR and its fences, the
    outliers strictly outside them, and the coefficient of variation. Fields that are undefined
    (IQR 0, mean or stddev 0, too few values) are null."""
    cols = _columns_or_numeric(df, columns)
    long = _long_values(df, cols)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, __pos int")
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.var_samp("v").alias("variance"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.skewness("v").alias("skewness"), F.kurtosis("v").alias("kurtosis"))
    quarts = exact_order_statistics(long, ["column_name"], "v",
                                    [lower_quantile("q1", 0.25), lower_quantile("median", 0.5),
                                     lower_quantile("q3", 0.75)]).drop("n")
    iqr = F.col("q3") - F.col("q1")
    fences = quarts.select("column_name", "q1", "median", "q3",
                           F.when(iqr != 0, iqr).alias("iqr"))
    fences = fences.select("*", (F.col("q1") - fence * F.col("iqr")).alias("lower_fence"),
                           (F.col("q3") + fence * F.col("iqr")).alias("upper_fence"))
    outliers = (long.join(fences.select("column_name", "lower_fence", "upper_fence"), "column_name")
                .groupBy("column_name")
                .agg(F.count_if((F.col("v") < F.col("lower_fence")) | (F.col("v") > F.col("upper_fence")))
                     .alias("__out")))
    out = (names.join(moments, "column_name", "left").join(fences, "column_name", "left")
           .join(outliers, "column_name", "left"))
    has_iqr = F.col("iqr").isNotNull()
    return out.orderBy("__pos").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "stddev", "variance", "min", "max",
        "skewness", "kurtosis", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
        F.when(has_iqr, F.coalesce("__out", F.lit(0))).alias("outlier_count"),
        F.when(has_iqr, F.try_divide(100.0 * F.col("__out"), F.col("count"))).alias("outlier_percent"),
        F.when((F.col("mean") != 0) & (F.col("stddev") != 0), F.col("stddev") / F.col("mean"))
        .alias("coefficient_of_variation"))


def _matrix(df: DataFrame, cols: list[str], kind: str, extra: list[Column] | None = None) -> DataFrame:
    """Pairwise Pearson r (``kind`` r) or sample covariance (``cov``) over rows where both
    values are present, for every ordered pair.

    Each row emits one (pair, x, y) entry per unordered pair, dropped where either value is
    missing, and a ``groupBy(pair)`` keeps co-moments (``covar_samp``, ``var_samp``), which are
    numerically stable, partial-aggregated map side, and need no extra pass for the means. The
    plan stays small however many columns there are; the k² ordered pairs are a small static
    table joined on the pair id. A constant column has zero co-moment variance, so r is null.

    Co-moments lose digits when values sit far from zero relative to their spread (ids near 3e12
    varying by thousands). Both statistics are shift-invariant, so each column is first shifted by
    its mean, taken over all finite values."""
    xs = {c: present_value(df, c) for c in cols}
    spark = df.sparkSession
    finite = [F.when(F.abs(xs[c].cast("double")) < float("inf"), xs[c]) for c in cols]
    head = df.agg(*[F.avg(x).alias(f"s{i}") for i, x in enumerate(finite)]).collect()[0]
    xs = {c: xs[c] - F.lit(float(head[f"s{i}"] or 0.0)) for i, c in enumerate(cols)}
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    entries = F.array(*[F.struct(F.lit(p).alias("p"), xs[cols[i]].alias("x"), xs[cols[j]].alias("y"))
                        for p, (i, j) in enumerate(pairs)])
    long = df.select(F.inline(entries)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    moments = long.groupBy("p").agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("cxy"),
                                    F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"))
    if kind == "cov":
        value = F.when(F.col("n") > 1, F.col("cxy"))
    else:
        defined = (F.col("n") > 1) & (F.col("vx") > 0) & (F.col("vy") > 0)
        ratio = F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))
        r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
        # an infinite value leaves no correlation to speak of
        value = F.when(defined & ~F.isnan(ratio), F.when(F.col("diag"), F.lit(1.0)).otherwise(r))
    index = {pair: p for p, pair in enumerate(pairs)}
    grid = spark.createDataFrame(
        [(a, b, index[(min(i, j), max(i, j))], i == j, i * len(cols) + j)
         for i, a in enumerate(cols) for j, b in enumerate(cols)],
        "column_a string, column_b string, p int, diag boolean, __o int")
    out = grid.join(moments, "p", "left").select("column_a", "column_b", value.cast("double").alias(kind), "__o")
    if extra:
        out = out.select("*", *[df.agg(e).scalar().alias(_names(extra)[0]) for e in extra])
    return out.orderBy("__o").drop("__o")


def _names(extra: list[Column] | None) -> list[str]:
    return ["row_count"] if extra else []


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None, method: str = "pearson") -> DataFrame:
    """Correlation for every ordered pair of columns (diagonal included), over rows where both are
    present. ``method`` is ``pearson`` or ``spearman`` (average ranks of complete rows). A column's Pearson
    correlation with itself is always 1, also for a constant column."""
    cols = _columns_or_numeric(df, columns)
    if method == "spearman":
        return spearman_matrix(df, cols)
    if method != "pearson":
        raise ValueError(f"unknown correlation method {method!r}")
    itself = F.col("column_a") == F.col("column_b")
    return _matrix(df, cols, "r").withColumn("r", F.when(itself, F.lit(1.0)).otherwise(F.col("r")))


def auto_correlation(df: DataFrame) -> DataFrame:
    """Pearson matrix of every numeric column (two at least), with the table's ``row_count``."""
    cols = numeric_columns(df)
    if len(cols) < 2:
        raise ValueError("correlation needs at least two numeric columns")
    return _matrix(df, cols, "r", extra=[F.count(F.lit(1)).alias("row_count")])


def covariance_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Sample covariance for every ordered pair over rows where both are present; the diagonal is
    the column's sample variance."""
    return _matrix(df, _columns_or_numeric(df, columns), "cov")


def average_ranks(df: DataFrame, columns: Sequence[str], weight: Column) -> DataFrame:
    """Distinct values of each column with their average 1-based rank among that column's values
    (ties share the mean of their ranks): ``column_name``, ``x``, ``rank``. A row counts ``weight`` times.
    One prefix sum over the value counts of all columns, partitioned by column."""
    long = df.select(weight.alias("__w"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).cast("double").alias("x")) for c in columns])))
    counts = long.groupBy("column_name", "x").agg(F.sum("__w").alias("__cnt"))
    upto = running_totals(counts, ["column_name"], [F.col("x").asc()], {"__upto": F.col("__cnt")})
    return upto.select("column_name", "x", (F.col("__upto") - (F.col("__cnt") - 1) / 2.0).alias("rank"))


def spearman_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Spearman rank correlation for every ordered pair: Pearson of average ranks over the rows
    where every chosen column is present.

    Rows are first reduced to counted combinations of values. Only those are ranked and meet their ranks,
    and each weighs as much as the rows it stands for. Average ranks of n rows have the mean (n + 1) / 2,
    so products are taken around it at once, which keeps all digits."""
    cols = list(columns)
    names = [f"__c{i}" for i in range(len(cols))]
    combinations = materialize(df.select(*[present_value(df, c).alias(n) for c, n in zip(cols, names)]).dropna()
                               .groupBy(*names).agg(F.count("*").alias("__n")))
    ranks = average_ranks(combinations, names, F.col("__n"))
    middle = combinations.agg((F.sum("__n") + 1) / 2).scalar()
    ranked = combinations
    for i, n in enumerate(names):
        mine = ranks.where(F.col("column_name") == n).select(F.col("x").alias(n), (F.col("rank") - middle).alias(f"__r{i}"))
        ranked = ranked.join(mine, on=n)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    products = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), (F.col("__n") * F.col(f"__r{i}") * F.col(f"__r{j}")).alias("v"))
                         for i, j in pairs])
    sums = ranked.select(F.inline(products)).groupBy("i", "j").agg(F.sum("v").alias("v"))
    spread = sums.where("i = j")
    grid = df.sparkSession.createDataFrame(
        [(a, b, min(i, j), max(i, j), i * len(cols) + j) for i, a in enumerate(cols) for j, b in enumerate(cols)],
        "column_a string, column_b string, i int, j int, __o int")
    # the root of each factor, because the product of two large sums loses digits or overflows
    rho = F.try_divide("v", F.sqrt("vi") * F.sqrt("vj"))
    within = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), rho)))
    return (grid.join(sums, ["i", "j"], "left")
            .join(spread.select("i", F.col("v").alias("vi")), "i", "left")
            .join(spread.select("j", F.col("v").alias("vj")), "j", "left")
            .orderBy("__o").select("column_a", "column_b", F.when(rho.isNotNull(), within).alias("rho")))


def strong_correlations(df: DataFrame, columns: Sequence[str], threshold: float = 0.7) -> DataFrame:
    """The distinct pairs (a before b in the given order) whose Pearson |r| reaches ``threshold``."""
    cols = list(columns)
    m = correlation_matrix(df, cols)
    order = {c: i for i, c in enumerate(cols)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return m.where((pos[F.col("column_a")] < pos[F.col("column_b")]) & (F.abs("r") >= threshold)) \
        .select("column_a", "column_b", "r")


def one_sample_ttest(df: DataFrame, column: str, hypothesized_mean: float = 0.0,
                     confidence: float = 0.95) -> DataFrame:
    """Two-sided one-sample t-test over the non-missing values: n, sample_mean, t_statistic,
    p_value, the confidence interval and ``significant`` (p < 1 - confidence). The t distribution
    is evaluated once, on the single aggregated row."""
    ship_package(df.sparkSession)
    x = present_value(df, column)
    row = df.agg(F.count(x).alias("n"), F.avg(x).alias("sample_mean"), F.stddev_samp(x).alias("s"))
    alpha = 1.0 - confidence
    mu0 = float(hypothesized_mean)
    schema = ("n long, sample_mean double, t_statistic double, p_value double, ci_lower double, "
              "ci_upper double, significant boolean")

    def evaluate(batches):
        for pdf in batches:
            out = []
            for n, mean, s in zip(pdf["n"], pdf["sample_mean"], pdf["s"]):
                n = int(n)
                if n < 2 or pd.isna(s) or s == 0:
                    out.append((n, None if pd.isna(mean) else float(mean), None, None, None, None, None))
                    continue
                se = float(s) / n ** 0.5
                t = (float(mean) - mu0) / se
                dof = n - 1
                p = tdist.two_sided_p(t, dof)
                crit = tdist.t_quantile(1.0 - alpha / 2.0, dof)
                out.append((n, float(mean), t, p, float(mean) - crit * se, float(mean) + crit * se, bool(p < alpha)))
            yield pd.DataFrame(out, columns=["n", "sample_mean", "t_statistic", "p_value", "ci_lower",
                                             "ci_upper", "significant"])

    return row.mapInPandas(evaluate, schema)


def _bounds(df: DataFrame, column: str) -> DataFrame:
    x = present_value(df, column)
    return df.select(x.alias("__x")).where(F.col("__x").isNotNull())


def frequency_distribution(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max] of the non-missing values: ``bin = floor((x - min) /
    width)``, so the maximum gets its own bin number ``bins``. ``range`` is '[lo, hi)' to two
    decimals. Empty bins are absent; a constant column is one bin 0."""
    vals = _bounds(df, column)
    lims = vals.agg(F.min("__x").alias("lo"), F.max("__x").alias("hi"))
    lo = lims.select("lo").scalar()
    width = lims.select((F.col("hi") - F.col("lo")) / bins).scalar()
    b = F.when(width > 0, F.floor((F.col("__x") - lo) / width)).otherwise(F.lit(0)).cast("int")
    counted = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("frequency"))
    start = lo + F.col("bin") * width
    return counted.select("bin", F.format_string("[%.2f, %.2f)", start, start + width).alias("range"),
                          "frequency").orderBy("bin")


def histogram_all(df: DataFrame, columns: Sequence[str] | None = None, bins: int = 30) -> DataFrame:
    """``bins`` equal bins per numeric column over its non-missing values, the last bin closed,
    empty bins kept: ``column_name``, ``bin``, ``bin_start``, ``bin_end``, ``count``."""
    cols = _columns_or_numeric(df, columns)
    long = _long_values(df, cols).where(F.col("v").isNotNull())
    lims = long.groupBy("column_name", "__pos").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lims = lims.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    near = F.floor((F.col("v") - F.col("lo")) / F.col("w"))
    # rounding can put a value on an edge into the bin beside its own
    exact = (near - (F.col("v") < F.col("lo") + near * F.col("w")).cast("int")
             + (F.col("v") >= F.col("lo") + (near + 1) * F.col("w")).cast("int"))
    b = F.when(F.col("w") > 0, F.least(exact, F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
    # one row of limits per column
    counted = (long.join(F.broadcast(lims.select("column_name", "lo", "w")), "column_name")
               .groupBy("column_name", b.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = lims.select("column_name", "__pos", "lo", "w",
                       F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counted, ["column_name", "bin"], "left")
            .orderBy("__pos", "bin")
            .select("column_name", "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
                    F.coalesce("count", F.lit(0)).alias("count")))


def anomaly_zscore(df: DataFrame, column: str, threshold: float = 3.0) -> DataFrame:
    """Add ``z_score`` = |x - mean| / sample stddev (over the whole column's non-missing values) and
    ``is_anomaly`` = z_score > threshold; both null when x is null or the stddev is 0 or null."""
    x = present_value(df, column)
    stats = df.agg(F.avg(x).alias("m"), F.stddev_samp(x).alias("s"))
    mean, sd = stats.select("m").scalar(), stats.select("s").scalar()
    z = F.when(sd != 0, F.abs(col(column) - mean) / sd)
    return df.withColumn("z_score", z).withColumn("is_anomaly", F.col("z_score") > threshold)


def anomaly_iqr(df: DataFrame, column: str, multiplier: float = 3.0) -> DataFrame:
    """Add ``is_anomaly``: x strictly outside [q1 - m·IQR, q3 + m·IQR], with q1 and q3 the exact
    lower quartiles of the whole column; null when x is null."""
    x = present_value(df, column)
    q = exact_order_statistics(df.select(x.alias("__x")), [], "__x",
                               [lower_quantile("q1", 0.25), lower_quantile("q3", 0.75)])
    q1, q3 = q.select("q1").scalar(), q.select("q3").scalar()
    iqr = q3 - q1
    v = col(column)
    flag = F.when(v.isNotNull(), (v < q1 - multiplier * iqr) | (v > q3 + multiplier * iqr))
    return df.withColumn("is_anomaly", flag)
