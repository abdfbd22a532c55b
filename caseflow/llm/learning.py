"""Small helpers for classifiers that learn from a bounded sample and score a whole corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents, chosen by a hash of their id.

    Unlabelled rows (a NULL label or id) are left out; of several labels for
    one document the largest counts.  The chosen ids are few, whatever the
    corpus, so they are sent to every executor and the texts stay in place.
    """
    chosen = labels.where(f"{label} is not null and doc_id is not null").groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(chosen), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25, times: np.ndarray | float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the intercept.

    ``times`` says how often each row was seen.
    """
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (times * (p - y)) + ridge * w
        bend = (x * (times * (p * (1 - p) + 1e-9))[:, None]).T @ x + np.diag(ridge)
        move = np.linalg.solve(bend, slope)
        w -= move * min(1.0, 10 / (1e-9 + np.abs(move).max()))
        if np.abs(move).max() < 1e-6:
            break
    return w


def decide(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]
