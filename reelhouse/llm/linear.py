"""Linear text classifiers, fitted on a bounded sample inside one task.

Texts become sparse rows ``(feature numbers, values)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Row = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Linear:
    """Weights (the last one is the bias) and the curve from margin to
    probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def margin(self, row: Row) -> float:
        return float(self.weights[row[0]] @ row[1] + self.weights[-1])

    def probability(self, margin: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def fit_hinge(rows: list[Row], labels: np.ndarray, features: int, cost: float, passes: int = 60) -> np.ndarray:
    """L2-regularised hinge-loss weights by dual coordinate descent.

    One dual variable per row, between 0 and its cost, is set to its optimum
    at a time.  The rarer class costs more, so that both count alike.  A pass
    over all rows is followed by passes over those that still move; the fit
    ends when a pass over all rows moves none.
    """
    sign = np.where(labels > 0, 1.0, -1.0)
    share = np.where(labels > 0, (labels > 0).mean(), (labels <= 0).mean())
    most = cost * np.minimum(0.5 / share, 10.0)
    weights, dual = np.zeros(features + 1), np.zeros(len(rows))
    curvature = np.array([v @ v + 1 for _, v in rows])
    order = np.random.default_rng(7)
    turn = np.arange(len(rows))
    for _ in range(passes):
        moving = []
        for i in order.permutation(turn):
            at, values = rows[i]
            slack = sign[i] * (weights[at] @ values + weights[-1]) - 1
            new = min(max(dual[i] - slack / curvature[i], 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[at] += step * values
                weights[-1] += step
                if abs(step) >= 1e-3 * most[i]:
                    moving.append(i)
                dual[i] = new
        if moving:
            turn = np.array(moving)
        elif len(turn) == len(rows):
            break
        else:
            turn = np.arange(len(rows))
    return weights


def fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to labels, with
    smoothed targets so that separable classes keep finite slopes."""
    n1, n0 = (labels > 0).sum(), (labels <= 0).sum()
    target = np.where(labels > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack((margins, np.ones(len(margins))), axis=1)
    at = np.array([1.0, np.log((n1 + 1) / (n0 + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (at - [1.0, 0.0]))
        at = at - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(at[0], 1e-3)), float(at[1])


def fit_out_of_fold(
    rows: list[Row] | Callable[[np.ndarray], list[Row]],
    labels: np.ndarray,
    features: int,
    cost: float,
    folds: int = 3,
    scales: Callable[[list[Row], np.ndarray], np.ndarray] | None = None,
) -> tuple[Linear, np.ndarray]:
    """A model of all rows, and for each row the probability given by a model
    that did not see it.  The curve is fitted on those unseen margins.

    Where the rows' values depend on labels, ``rows`` is a function that gives
    all rows from the numbers of those fitted on.  ``scales`` gives each
    feature's weight in the fit, worked out from the rows fitted on alone.
    Without any rows, the model finds both labels equally likely.
    """
    if not len(labels):
        return Linear(np.zeros(features + 1), 1.0, 0.0), np.zeros(0)

    def fit(chosen: list[Row], target: np.ndarray) -> np.ndarray:
        if scales is None:
            return fit_hinge(chosen, target, features, cost)
        scale = scales(chosen, target)
        weights = fit_hinge([(at, values * scale[at]) for at, values in chosen], target, features, cost)
        weights[:-1] *= scale
        return weights

    def fit_some(inside: np.ndarray, outside: np.ndarray) -> tuple[np.ndarray, list[float]]:
        seen = rows(inside) if callable(rows) else rows
        weights = fit([seen[i] for i in inside], labels[inside])
        return weights, [weights[seen[i][0]] @ seen[i][1] + weights[-1] for i in outside]

    every = np.arange(len(labels))
    margins = np.zeros(len(labels))
    for k in range(folds):
        outside = every % folds == k
        _, margins[outside] = fit_some(every[~outside], every[outside])
    slope, shift = fit_curve(margins, labels)
    model = Linear(fit_some(every, every[:0])[0], slope, shift)
    return model, np.array([model.probability(m) for m in margins])


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_cols: list[str], rows: int
) -> DataFrame:
    """``text`` and labels of at most ``rows`` labelled documents, chosen by a
    hash of their id.  Only this many ids are broadcast.  Of an id that several
    documents or labels have, one is taken."""
    known = labels.dropna(subset=[id_col, *label_cols]).select(
        F.col(id_col).alias("sampled_id"), *label_cols
    )
    order = F.xxhash64("sampled_id", F.lit(1)), F.col("sampled_id"), *map(F.col, label_cols)
    chosen = known.orderBy(*order).limit(rows)
    texts = docs.select(F.col(id_col).alias("sampled_id"), F.col(text_col).alias("text"))
    found = texts.join(F.broadcast(chosen), "sampled_id")
    one = F.min(F.struct(*label_cols, "text")).alias("one")
    return found.groupBy("sampled_id").agg(one).select("sampled_id", "one.*")


def fit_in_task(sample: DataFrame, fit: Callable[[pd.DataFrame], bytes]) -> bytes:
    """Run ``fit`` on the whole (bounded) sample in one executor task; with no
    labelled documents, on no rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [batch for batch in batches if len(batch)]
        if found:
            rows = pd.concat(found).sort_values("sampled_id", ignore_index=True)
            yield pd.DataFrame({"model": [fit(rows)]})

    fitted = sample.repartition(1).mapInPandas(run, "model binary").first()
    return fit(pd.DataFrame(columns=sample.columns)) if fitted is None else bytes(fitted["model"])
