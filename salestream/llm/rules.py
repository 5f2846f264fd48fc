"""Text quality classifier: a sparse ensemble of rules over text statistics.

Boosted shallow trees are grown on a bounded labelled sample. Every path from a root to
a node becomes a rule, a conjunction such as ``symbol_share > 0.04 and word_length <= 5.1``.
A logistic regression with a lasso penalty keeps the few rules that matter, and those are
compiled into one Spark column expression, so that scoring runs inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.llm.tables import pick
from salestream.llm.text import STATISTICS, with_statistics

#: Shares and means that rules test. Texts without words have 0 everywhere.
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}


@dataclass(frozen=True)
class Test:
    feature: int
    above: bool
    threshold: float


@dataclass(frozen=True)
class RuleModel:
    """``intercept`` plus the weight of each rule that holds gives the log-odds of label 1."""

    intercept: float
    rules: tuple[tuple[tuple[Test, ...], float], ...]

    def log_odds(self, features: list[Column]) -> Column:
        def holds(rule: tuple[Test, ...]) -> Column:
            return reduce(and_, [features[t.feature] > t.threshold if t.above else features[t.feature] <= t.threshold for t in rule])

        terms = [F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.rules]
        return reduce(add, terms, F.lit(self.intercept))


def apply_rule(rule: tuple[Test, ...], x: np.ndarray) -> np.ndarray:
    held = np.ones(len(x), bool)
    for t in rule:
        held &= (x[:, t.feature] > t.threshold) == t.above
    return held


def grow_tree(x, gradient, hessian, rows, path, depth, least, found) -> list[tuple[np.ndarray, float]]:
    """Split ``rows`` greedily; return leaves with their values and add every node's path to ``found``."""
    if path:
        found.append(path)
    total_g, total_h = gradient[rows].sum(), hessian[rows].sum()
    best = (1e-6, None)
    for feature in range(x.shape[1]) if depth else ():
        order = np.argsort(x[rows, feature], kind="stable")
        values = x[rows, feature][order]
        g, h = np.cumsum(gradient[rows][order]), np.cumsum(hessian[rows][order])
        cut = np.flatnonzero(values[1:] > values[:-1])
        cut = cut[(cut + 1 >= least) & (len(rows) - cut - 1 >= least)]
        if len(cut):
            gain = g[cut] ** 2 / (h[cut] + 1) + (total_g - g[cut]) ** 2 / (total_h - h[cut] + 1) - total_g**2 / (total_h + 1)
            at = int(np.argmax(gain))
            if gain[at] > best[0]:
                best = (gain[at], (feature, float((values[cut[at]] + values[cut[at] + 1]) / 2)))
    if best[1] is None:
        return [(rows, total_g / (total_h + 1))]
    feature, threshold = best[1]
    above = x[rows, feature] > threshold
    grow = lambda side, is_above: grow_tree(x, gradient, hessian, side, (*path, Test(feature, is_above, threshold)), depth - 1, least, found)
    return grow(rows[~above], False) + grow(rows[above], True)


def fit_lasso(z: np.ndarray, y: np.ndarray, penalty: float, steps: int = 600) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty, by accelerated proximal gradient steps."""
    n = len(y)
    design = np.hstack([np.ones((n, 1)), z])
    rate = 4 * n / np.linalg.norm(design, 2) ** 2
    w = ahead = np.zeros(design.shape[1])
    t = 1.0
    for _ in range(steps):
        step = ahead - rate * design.T @ (1 / (1 + np.exp(-design @ ahead)) - y) / n
        step[1:] = np.sign(step[1:]) * np.maximum(np.abs(step[1:]) - rate * penalty, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, w = step + (before - 1) / t * (step - w), step
    return float(w[0]), w[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3, penalty: float = 1e-3, seed: int = 7) -> RuleModel:
    """Rules for label 1 from a feature matrix. With one label only, a constant model."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    prior = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return RuleModel(prior, ())
    rng, log_odds, found = np.random.default_rng(seed), np.full(len(y), prior), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-log_odds))
        rows = np.flatnonzero(rng.random(len(y)) < 0.7)
        paths: list[tuple[Test, ...]] = []
        grow_tree(x, y - p, p * (1 - p), rows, (), depth, max(2, len(y) // 1000), paths)
        found += paths
        leaves = grow_tree(x, y - p, p * (1 - p), np.arange(len(y)), (), depth, max(2, len(y) // 1000), [])
        for leaf, value in leaves:
            log_odds[leaf] += 0.3 * value
    columns, kept = [], []
    seen: set[bytes] = set()
    for rule in found:
        held = apply_rule(rule, x)
        if 0 < held.sum() < len(y) and (key := np.packbits(held).tobytes()) not in seen:
            seen.add(key)
            columns.append(held)
            kept.append(rule)
    if not kept:
        return RuleModel(prior, ())
    intercept, weights = fit_lasso(np.array(columns, float).T, y, penalty)
    return RuleModel(intercept, tuple((r, float(w)) for r, w in zip(kept, weights) if abs(w) > 1e-3))


def with_features(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by the features."""
    df = with_statistics(df, text)
    ratio = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return df.withColumns({f"_{name}": ratio(*pair) for name, pair in FEATURES.items()}).drop(*STATISTICS)


def train_quality_rules(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", most: int = 20_000) -> RuleModel:
    """Fit rules on at most ``most`` labelled documents, chosen by a hash of their key.

    ``labels`` has ``key`` and ``label`` (0 or 1); null labels are left out. A key that is
    labelled twice counts twice. Without any labelled document the model says 0.5 always.
    """
    chosen = pick(labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_y")), F.col("_key"), most)
    texts = documents.select(F.col(key).alias("_key"), "text").join(F.broadcast(chosen), "_key")
    sample = with_features(texts).orderBy("_key", *(f"_{f}" for f in FEATURES)).toPandas()
    return fit_rules(sample[[f"_{f}" for f in FEATURES]].to_numpy(float).reshape(-1, len(FEATURES)), sample["_y"].to_numpy(float))


def score_quality(documents: DataFrame, model: RuleModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``; keep all columns.

    Existing columns of those names are replaced. Null and empty texts are scored as texts
    without words.
    """
    df = with_features(documents.drop("score", "predicted").withColumn("_scored", F.col(text)), "_scored")
    log_odds = model.log_odds([F.col(f"_{name}") for name in FEATURES])
    df = df.withColumn("score", 1 / (1 + F.exp(-log_odds))).drop(*(f"_{name}" for name in FEATURES))
    return df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
