"""Document quality by a regularised quadratic discriminant.

Every text is reduced to a few transformed statistics.  Each class has a mean
and a covariance that is shrunk towards the pooled diagonal, and a text's score
is the posterior probability of class 1 under the two Gaussian densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import labelled, labelled_sample

_SYMBOLS = np.frombuffer(b"#*$%&<>", np.uint8)


def text_statistics(text: str | None) -> list[float]:
    """Transformed statistics of one whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, letters = len(data) + 1, count[65:91].sum() + count[97:123].sum() + 1
    share = lambda k, of=n: float(np.sqrt(k / of))
    return [
        np.log1p(len(words)),
        np.log((n - count[9:14].sum() - count[32]) / (len(words) + 1)),
        np.log((len(set(words)) + 1) / (len(words) + 1)),
        share(len(lines) - len(set(lines)), len(lines) + 1),
        share(count[65:91].sum(), letters),
        share(count[_SYMBOLS].sum()),
        share(count[124]),
        share(count[33]),
        share(count[48:58].sum()),
        share(count[128:].sum()),
    ]


@dataclass
class QuadraticDiscriminant:
    """Gaussian class densities with shrunken covariances and cached Cholesky factors."""

    means: np.ndarray
    whiten: np.ndarray  # inverse Cholesky factor of each class
    log_scale: np.ndarray  # log prior minus half the log determinant

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, shrinkage: float = 0.1, counts: tuple[int, int] | None = None) -> QuadraticDiscriminant:
        """A class without rows takes the mean and spread of all rows.

        ``counts`` are the sizes of both classes where ``x`` is only a sample of them.
        """
        counts = counts or ((y == 0).sum(), (y == 1).sum())
        d = x.shape[1]
        whole = np.diag(x.var(0) + 1e-4) if len(x) else np.eye(d)
        means, whiten, scale = [], [], []
        for k in (0, 1):
            own = x[y == k]
            if len(own) == 0:
                own = x if len(x) else np.zeros((1, d))
            cov = (1 - shrinkage) * np.cov(own, rowvar=False, bias=True) + shrinkage * whole
            factor = np.linalg.cholesky(cov)
            means.append(own.mean(0))
            whiten.append(np.linalg.solve(factor, np.eye(d)))
            scale.append(np.log((counts[k] + 1) / (sum(counts) + 2)) - np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(whiten), np.array(scale))

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1, from the difference of the log densities."""
        z = [((x - self.means[k]) @ self.whiten[k].T) for k in (0, 1)]
        log_density = [self.log_scale[k] - 0.5 * (z[k] ** 2).sum(1) for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -50, 50)))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 5000) -> QuadraticDiscriminant:
    """Fit on at most ``per_class`` labelled documents of each class, outside the held-out fold.

    The class priors are those of all labelled documents outside that fold, so a
    score does not depend on how many of them the sample leaves out.
    """
    stats = F.pandas_udf(lambda s: s.map(text_statistics), "array<double>", F.PandasUDFType.SCALAR)
    rows = labelled_sample(docs, labels, "quality", per_class, 5, 0).select(stats("text").alias("x"), "label").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), -1) if len(rows) else np.zeros((0, len(text_statistics(""))))
    sizes = {r["label"]: r["count"] for r in labelled(labels, "quality", 5, 0).groupBy("label").count().collect()}
    return QuadraticDiscriminant.fit(x, rows["label"].to_numpy(), counts=(sizes.get(0, 0), sizes.get(1, 0)))


def quality_score(model: QuadraticDiscriminant, text: Column) -> Column:
    """Column with the probability that a text is of good quality."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([text_statistics(t) for t in texts], float)
            yield pd.Series(model.score(x) if len(x) else [], dtype=float)

    return score(text)
