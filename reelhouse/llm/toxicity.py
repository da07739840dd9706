"""Toxicity by a chain of linear classifiers.

Categories are predicted in a fixed order; each later model also sees the
probabilities given for the earlier categories.  While fitting, those are
predictions of models that did not see the row, so that later models learn
how far the earlier ones can be trusted on new texts.
"""

from __future__ import annotations

import pickle
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.decontamination import words_of
from reelhouse.llm.linear import Linear, Row, fit_in_task, fit_out_of_fold, labelled_sample

WORD_FEATURES = 1 << 18


def word_features(text: str | None, chained: int) -> np.ndarray:
    """Distinct hashed words of the text; the first ``chained`` numbers are
    left free for earlier categories."""
    words = set(words_of(text))
    at = np.fromiter((zlib.crc32(w) for w in words), np.int64, len(words))
    return np.unique(at % WORD_FEATURES) + chained


def _row(at: np.ndarray, earlier: list[float]) -> Row:
    """Word indicators, and the earlier probabilities."""
    return np.concatenate((np.arange(len(earlier)), at)), np.concatenate((earlier, np.ones(len(at))))


def word_scales(rows: list[Row], labels: np.ndarray, chained: int, smoothing: float = 10.0) -> np.ndarray:
    """How far each word's share of labelled texts is from the usual share, as
    a log ratio.  Rare words are drawn to the usual share, so a few telling
    words are not lost among the many that a long text holds by chance."""
    seen, labelled = np.zeros(WORD_FEATURES + chained), np.zeros(WORD_FEATURES + chained)
    for (at, _), label in zip(rows, labels):
        seen[at] += 1
        labelled[at] += label
    usual = np.clip(labels.mean(), 0.001, 0.999)
    scale = np.abs(np.log((labelled + smoothing * usual) / (seen + smoothing) / usual))
    scale[:chained] = 1
    return scale


@dataclass(frozen=True)
class ToxicityChain:
    categories: tuple[str, ...]
    models: tuple[Linear, ...]

    def probabilities(self, text: str | None) -> list[float]:
        at = word_features(text, len(self.categories))
        found: list[float] = []
        for model in self.models:
            found.append(model.probability(model.margin(_row(at, found))))
        return found


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: tuple[str, ...],
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 8000,
    cost: float = 0.1,
) -> ToxicityChain:
    """Fit the chain over the 0/1 columns ``categories`` of ``labels``, in
    that order, on at most ``sample_rows`` labelled documents."""

    def fit(sample: pd.DataFrame) -> bytes:
        found = [word_features(t, len(categories)) for t in sample["text"]]
        earlier: list[list[float]] = [[] for _ in found]
        models = []
        for category in categories:
            model, unseen = fit_out_of_fold(
                [_row(at, before) for at, before in zip(found, earlier)],
                sample[category].to_numpy(),
                WORD_FEATURES + len(categories),
                cost,
                scales=partial(word_scales, chained=len(categories)),
            )
            models.append(model)
            earlier = [before + [p] for before, p in zip(earlier, unseen.tolist())]
        return pickle.dumps(ToxicityChain(categories, tuple(models)))

    sample = labelled_sample(docs, labels, id_col, text_col, list(categories), sample_rows)
    return pickle.loads(fit_in_task(sample, fit))


def with_toxicity(docs: DataFrame, chain: ToxicityChain, text_col: str = "text") -> DataFrame:
    """``docs`` with one more column ``toxicity``: a struct with the
    probability of each category of the chain.

    NULL and empty texts have no words and get the models' base rates; equal
    texts get equal probabilities.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def score(texts: pd.Series) -> pd.DataFrame:
        rows = [shared.value.probabilities(t) for t in texts]
        return pd.DataFrame(rows, columns=list(shared.value.categories), dtype="float64")

    return docs.withColumn("toxicity", score(F.col(text_col)))
