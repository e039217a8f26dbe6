"""Document quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwatch.llm.common import held_out, map_batches, read_table, ready, utf8
from countwatch.llm.document_stats import SHAPES, document_stats
from countwatch.llm.labelled import labelled_shapes


@dataclass
class QuadraticDiscriminant:
    """Class densities are Gaussians over transformed statistics.

    Shares are first drawn towards their usual value, the more the shorter the text, then taken to
    a log scale.  Each class covariance is shrunk towards the pooled one and towards its own
    diagonal.  The log-density difference is turned into a probability by a logistic curve
    fitted to the training rows.
    """

    usual: np.ndarray
    means: np.ndarray
    factors: np.ndarray  # inverse Cholesky factors, so a Mahalanobis distance is one product
    log_dets: np.ndarray
    slope: float
    shift: float

    @classmethod
    def fit(cls, shapes: np.ndarray, labels: np.ndarray, pooled: float = 0.1, diagonal: float = 0.1,
            ridge: float = 1e-3) -> QuadraticDiscriminant:
        if not len(labels) or labels.min() == labels.max():
            # One class alone says nothing about the other: every score is that class's share.
            share = (float(labels.sum()) + 1) / (len(labels) + 2)
            k = len(SHAPES)
            return cls(np.zeros(k), np.zeros((2, k)), np.stack([np.eye(k)] * 2), np.zeros(2), 0.0,
                       float(np.log(share / (1 - share))))
        usual = np.median(shapes[labels == 1], axis=0)
        x = _transformed(shapes, usual)
        means = np.stack([x[labels == c].mean(axis=0) for c in (0, 1)])
        own = [np.cov(x[labels == c].T, bias=True) for c in (0, 1)]
        both = np.cov((x - means[labels]).T, bias=True)
        factors, log_dets = [], []
        for cov in own:
            cov = (1 - pooled) * cov + pooled * both
            cov = (1 - diagonal) * cov + diagonal * np.diag(np.diag(cov)) + ridge * np.eye(len(cov))
            lower = np.linalg.cholesky(cov)
            factors.append(np.linalg.inv(lower))
            log_dets.append(2 * np.log(np.diag(lower)).sum())
        model = cls(usual, means, np.stack(factors), np.array(log_dets), 1.0, 0.0)
        model.slope, model.shift = _logistic(model.evidence(shapes), labels)
        return model

    def evidence(self, shapes: np.ndarray) -> np.ndarray:
        """Log density under label 1 less that under label 0, on a damped scale for far outliers."""
        x = _transformed(shapes, self.usual)
        logs = [-0.5 * ((((x - m) @ f.T) ** 2).sum(axis=1) + d)
                for m, f, d in zip(self.means, self.factors, self.log_dets)]
        return np.arcsinh(logs[1] - logs[0])

    def score(self, shapes: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(shapes) + self.shift, -500, 500)))


def _transformed(shapes: np.ndarray, usual: np.ndarray, weight: float = 20.0) -> np.ndarray:
    n = np.exp(shapes[:, :1]) * (shapes[:, 1:2] > 0)  # words; an empty text has none
    x = usual + (shapes - usual) * n / (n + weight)
    x[:, 0] = 0  # length itself is no evidence
    return np.log(x + 0.02)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and shift of a logistic curve by Newton's method."""
    a = np.stack([x, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + ridge * np.eye(2), a.T @ (y - p) - ridge * w)
        w += step
        if abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def train_classifier(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> QuadraticDiscriminant:
    """Fit on at most `most` labelled rows, chosen by a hash of their ids."""
    ready(docs.sparkSession)
    return QuadraticDiscriminant.fit(*labelled_shapes(docs, labels, most))


def score_quality(docs: DataFrame, model: QuadraticDiscriminant, threshold: float = 0.7,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, held_out, score and predicted for every row of `docs`.

    held_out marks ids whose CRC-32 leaves 2 when divided by 4; a null id counts as not held out.
    Null and empty texts get the score of a text without any evidence.  Repeated rows give a row
    each; other columns are ignored.
    """
    ready(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def work(batch):
            score = shared.value.score(document_stats(utf8(batch.column(1)))[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["id", "held_out", "score", "predicted"])

        return work

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), held_out(docs[id_col], 4).alias("held_out"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, make, f"id {kind}, held_out boolean, score double, predicted int").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from labels of documents that are not held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train_classifier(docs, labels.where(~held_out(F.col("doc_id"), 4)))
    return score_quality(docs, model)
