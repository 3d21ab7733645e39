"""Isolation-forest anomaly scores.

An isolation forest grows each tree on a small random subsample (``sample_size`` rows, 256 by
default), so the training input is bounded by ``trees * sample_size`` rows whatever the table
size: it is drawn with a seeded Bernoulli sample plus a hard cap and grown on the driver with
numpy. Scoring runs in the executors: the forest (a few kilobytes of arrays) travels with the
function, and every Arrow batch of rows descends all trees vectorised.

The score of a row is ``2 ** (-E[h(x)] / c(sample_size))`` where ``h`` is the path length to
isolate it (plus the expected remaining depth at an unsplit leaf); values near 1 are isolated
easily. Rows whose score reaches the ``1 - contamination`` quantile of the scores are flagged; the
quantile is taken over the random training sample, so the table is scored in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import col, present_value
from tablelens.session import ship_package

EULER = 0.5772156649015329


def average_path(n: float) -> float:
    """c(n): average unsuccessful-search path length in a binary search tree of n items."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER) - 2.0 * (n - 1.0) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict[str, np.ndarray]:
    """One isolation tree as flat arrays: feature, threshold, left, right (-1 at a leaf) and the
    leaf's depth correction c(size)."""
    feature, threshold, left, right, extra = [], [], [], [], []

    def build(rows: np.ndarray, depth: int) -> int:
        node = len(feature)
        feature.append(-1), threshold.append(0.0), left.append(-1), right.append(-1), extra.append(0.0)
        if depth >= max_depth or len(rows) <= 1:
            extra[node] = average_path(len(rows))
            return node
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        splittable = np.flatnonzero(hi > lo)
        if splittable.size == 0:
            extra[node] = average_path(len(rows))
            return node
        f = int(rng.choice(splittable))
        t = float(rng.uniform(lo[f], hi[f]))
        feature[node], threshold[node] = f, t
        mask = rows[:, f] < t
        left[node] = build(rows[mask], depth + 1)
        right[node] = build(rows[~mask], depth + 1)
        return node

    build(x, 0)
    return {"feature": np.array(feature), "threshold": np.array(threshold), "left": np.array(left),
            "right": np.array(right), "extra": np.array(extra)}


def path_lengths(tree: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Path length of every row of ``x`` in one tree, all rows descending together."""
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x))
    active = tree["feature"][node] >= 0
    while active.any():
        idx = np.flatnonzero(active)
        n = node[idx]
        go_left = x[idx, tree["feature"][n]] < tree["threshold"][n]
        node[idx] = np.where(go_left, tree["left"][n], tree["right"][n])
        depth[idx] += 1.0
        active = tree["feature"][node] >= 0
    return depth + tree["extra"][node]


def fit_forest(sample: np.ndarray, trees: int, sample_size: int, seed: int) -> list[dict[str, np.ndarray]]:
    rng = np.random.default_rng(seed)
    psi = min(sample_size, len(sample))
    max_depth = max(1, math.ceil(math.log2(max(psi, 2))))
    forest = []
    for _ in range(trees):
        rows = sample[rng.choice(len(sample), size=psi, replace=False)] if len(sample) > psi else sample
        forest.append(grow_tree(rows, rng, max_depth))
    return forest


def isolation_scores(df: DataFrame, features: Sequence[str], trees: int = 100, sample_size: int = 256,
                     contamination: float = 0.01, seed: int = 42) -> DataFrame:
    """Add ``anomaly_score`` (null when a feature is missing) and ``is_anomaly`` to every row."""
    ship_package(df.sparkSession)
    feats = list(features)
    vals = [present_value(df, c).alias(f"__f{i}") for i, c in enumerate(feats)]
    complete = df.select(*vals).dropna()
    cap = trees * sample_size
    total = complete.count()
    if total == 0:
        raise ValueError("no complete rows to train on")
    fraction = min(1.0, 2.0 * cap / total)
    # The training sample is bounded by the cap and drawn evenly from the whole table.
    drawn = complete.sample(False, fraction, seed).withColumn("__u", F.rand(seed + 1))
    sample = drawn.orderBy("__u").limit(cap).drop("__u").toPandas().to_numpy(dtype=float)
    forest = fit_forest(sample, trees, sample_size, seed)
    norm = average_path(min(sample_size, len(sample)))
    names = [f"__f{i}" for i in range(len(feats))]
    sample_scores = np.power(2.0, -np.mean([path_lengths(t, sample) for t in forest], axis=0) / norm)
    cut = float(np.quantile(sample_scores, 1.0 - contamination))

    def score(batches):
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float)
            ok = ~np.isnan(x).any(axis=1)
            out = np.full(len(pdf), np.nan)
            if ok.any():
                h = np.mean([path_lengths(t, x[ok]) for t in forest], axis=0)
                out[ok] = np.power(2.0, -h / norm) if norm > 0 else 0.5
            pdf = pdf.drop(columns=names)
            pdf["anomaly_score"] = out
            yield pdf

    staged = df.select("*", *vals)
    schema = T.StructType([f for f in df.schema.fields] + [T.StructField("anomaly_score", T.DoubleType())])
    scored = staged.mapInPandas(score, schema)
    scored = scored.withColumn("anomaly_score", F.when(~F.isnan("anomaly_score"), F.col("anomaly_score")))
    return scored.withColumn("is_anomaly", F.when(col("anomaly_score").isNotNull(), col("anomaly_score") >= F.lit(cut)))


__all__ = ["isolation_scores", "fit_forest", "path_lengths", "average_path"]
