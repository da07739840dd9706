"""Text quality by Naive Bayes support vectors.

Indicators of short character sequences are scaled by the log ratio of their
counts in good and poor texts; a linear hinge-loss model on the scaled
indicators tells the classes apart.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.linear import Linear, Row, fit_in_task, fit_out_of_fold, labelled_sample

FEATURES = 1 << 18
NGRAM_BYTES = (2, 3, 4)
PIECE = 1 << 20


def ngram_features(text: str | None) -> np.ndarray:
    """Distinct hashed n-grams of the text's UTF-8 bytes, as feature numbers."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    seen = np.zeros(FEATURES, bool)
    for start in range(0, len(data), PIECE):
        part = data[start : start + PIECE + NGRAM_BYTES[-1] - 1].astype(np.uint32)
        for n in NGRAM_BYTES:
            code = np.full(max(0, len(part) - n + 1), n, np.uint32)
            for i in range(n):
                code = (code ^ part[i : i + len(code)]) * np.uint32(0x9E3779B1)
                code ^= code >> np.uint32(15)
            seen[code % np.uint32(FEATURES)] = True
    return np.flatnonzero(seen)


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    linear: Linear

    def row(self, at: np.ndarray) -> Row:
        return _scaled(at, self.ratios)

    def score(self, text: str | None) -> float:
        return self.linear.probability(self.linear.margin(self.row(ngram_features(text))))


def _scaled(at: np.ndarray, ratios: np.ndarray) -> Row:
    values = ratios[at]
    return at, values / max(float(np.sqrt(values @ values)), 1e-9)


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log of each feature's share in rows labelled 1 over that in the rest."""
    counts = {}
    for value in (0, 1):
        total = np.full(FEATURES, smoothing)
        for at, label in zip(rows, labels):
            if label == value:
                total[at] += 1
        counts[value] = total / (smoothing * 2 + (labels == value).sum())
    return np.log(counts[1] / counts[0])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 6000,
    cost: float = 1.0,
) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents; more rows change
    the held-out accuracy little, and the bound keeps the fit in one task."""

    def fit(sample: pd.DataFrame) -> bytes:
        target = sample[label_col].to_numpy()
        found = [ngram_features(t) for t in sample["text"]]

        def scaled(fitted: np.ndarray) -> list[Row]:
            ratios = log_count_ratios([found[i] for i in fitted], target[fitted])
            return [_scaled(at, ratios) for at in found]

        linear, _ = fit_out_of_fold(scaled, target, FEATURES, cost)
        return pickle.dumps(QualityModel(log_count_ratios(found, target), linear))

    sample = labelled_sample(docs, labels, id_col, text_col, [label_col], sample_rows)
    return pickle.loads(fit_in_task(sample, fit))


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with one more column ``quality_score``, from 0 to 1, higher
    for texts that are likelier labelled 1.

    Only the text is read.  NULL and empty texts have no features and get the
    score of the model's bias; equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn("quality_score", score(F.col(text_col)))
