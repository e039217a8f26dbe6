"""Rules that reject poor documents: fixed limits, then gradient-boosted trees over statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwatch.llm.common import read_table, ready
from countwatch.llm.document_stats import COUNTS, SHAPES, document_stats
from countwatch.llm.labelled import labelled_shapes

#: More of these can only lower a document's quality (-1) or raise it (1).
MONOTONE = {"symbol_share": -1, "dup_line_share": -1, "repeat_share": -1, "echo_share": -1,
            "top_word_share": -1, "shout_share": -1, "distinct_share": 1}


@dataclass
class BoostedTrees:
    """Trees of equal depth, flattened: node i of a tree has the children 2i + 1 and 2i + 2.

    feature, threshold and value have one row per tree.  A node without a split sends everything
    left, and its whole subtree has its value.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3,
            rate: float = 0.2, bins: int = 64, least: float = 5.0, ridge: float = 1.0) -> BoostedTrees:
        """Boost on logistic loss.  monotone has -1, 0 or 1 for each feature.

        Split points are quantiles.  A split whose child values break the feature's direction is
        refused, and each child's values stay on its side of the split's midpoint below it.
        """
        nodes = 2 ** (depth + 1) - 1
        share = (float(y.sum()) + 1) / (len(y) + 2)
        base = float(np.log(share / (1 - share)))
        if not len(y) or y.min() == y.max():
            return cls(np.zeros((1, nodes), np.int64), np.full((1, nodes), np.inf), np.zeros((1, nodes)), base, depth)
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        code = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1)
        feature = np.zeros((trees, nodes), np.int64)
        threshold, value = np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
        margin = np.full(len(y), base)
        for t in range(trees):
            p = 1 / (1 + np.exp(-margin))
            grad, hess = y - p, np.maximum(p * (1 - p), 1e-9)
            at = np.zeros(len(y), np.int64)
            low, high = np.full(nodes, -np.inf), np.full(nodes, np.inf)
            value[t, 0] = grad.sum() / (hess.sum() + ridge)
            for node in range(2 ** depth - 1):
                rows = np.flatnonzero(at == node)
                left, right = 2 * node + 1, 2 * node + 2
                value[t, left] = value[t, right] = value[t, node]
                low[[left, right]], high[[left, right]] = low[node], high[node]
                best = _best_split(code[rows], grad[rows], hess[rows], cuts, monotone, low[node], high[node], least, ridge)
                if best is None:
                    at[rows] = left
                    continue
                f, cut, a, b = best
                feature[t, node], threshold[t, node] = f, cuts[f][cut]
                value[t, left], value[t, right] = a, b
                if monotone[f]:
                    middle = (a + b) / 2
                    (high if monotone[f] > 0 else low)[left] = middle
                    (low if monotone[f] > 0 else high)[right] = middle
                at[rows] = np.where(code[rows, f] <= cut, left, right)
            value[t] *= rate
            margin += value[t, at]
        return cls(feature, threshold, value, base, depth)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1, all rows and trees at once."""
        trees = np.arange(len(self.value))[None, :]
        at = np.zeros((len(x), len(self.value)), np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = 2 * at + 1 + (x[rows, self.feature[trees, at]] > self.threshold[trees, at])
        return 1 / (1 + np.exp(-np.clip(self.base + self.value[trees, at].sum(axis=1), -500, 500)))


def _best_split(code, grad, hess, cuts, monotone, low, high, least, ridge):
    """The allowed split with the largest gain: feature, cut and both child values; or None."""
    best, found = 1e-6, None
    total_g, total_h = grad.sum(), hess.sum()
    parent = total_g ** 2 / (total_h + ridge)
    for f, points in enumerate(cuts):
        if not len(points) or len(code) < 2 * least:
            continue
        n = len(points) + 1
        g, h, k = (np.cumsum(np.bincount(code[:, f], w, n))[:-1] for w in (grad, hess, None))
        a = np.clip(g / (h + ridge), low, high)
        b = np.clip((total_g - g) / (total_h - h + ridge), low, high)
        gain = a * (2 * g - a * (h + ridge)) + b * (2 * (total_g - g) - b * (total_h - h + ridge)) - parent
        gain[(k < least) | (len(code) - k < least) | (monotone[f] * (b - a) < 0)] = -1
        i = int(np.argmax(gain))
        if gain[i] > best:
            best, found = gain[i], (f, i, float(a[i]), float(b[i]))
    return found


def train_rules(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> BoostedTrees:
    """Fit the trees on at most `most` labelled rows, chosen by a hash of their ids."""
    ready(docs.sparkSession)
    shapes, quality = labelled_shapes(docs, labels, most)
    return BoostedTrees.fit(shapes, quality, np.array([MONOTONE.get(s, 0) for s in SHAPES]))


def judge_documents(docs: DataFrame, model: BoostedTrees, least_score: float = 0.5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Counts and verdict for every row of `docs`: id, the COUNTS, base_failed, score and kept.

    base_failed marks texts under 20 words, or with over 30 % of their words in repeated 8-word
    windows.  kept holds for the others if the model gives them `least_score` or more.  Null texts
    count as empty and fail.  Repeated rows give a row each; other columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return _judged(rows, model, least_score).drop("text").withColumnRenamed("id", id_col)


def keep_good_documents(docs: DataFrame, model: BoostedTrees, least_score: float = 0.5,
                        text_col: str = "text") -> DataFrame:
    """The rows of `docs` that pass, with all their columns."""
    judged = _judged(docs.select(F.struct(*docs.columns).alias("id"), docs[text_col].alias("text")), model, least_score)
    return judged.where("kept").select("id.*")


def _judged(rows: DataFrame, model: BoostedTrees, least_score: float) -> DataFrame:
    ready(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(", ".join([*(f"{c} bigint" for c in COUNTS), "score double"]))
    def judge(texts):
        import pandas as pd

        counts, shapes = document_stats([(t or "").encode() for t in texts])
        return pd.DataFrame(counts, columns=COUNTS).assign(score=shared.value.score(shapes))

    judged = rows.withColumn("_found", judge(F.coalesce("text", F.lit("")))).select(*rows.columns, "_found.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= least_score))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts for all documents, with trees trained on the quality labels."""
    docs = read_table(spark, tables_dir, "documents")
    return judge_documents(docs, train_rules(docs, read_table(spark, tables_dir, "labels")))
