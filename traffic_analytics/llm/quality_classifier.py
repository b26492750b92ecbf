"""Quality classifier: random Fourier features, ridge regression, isotonic calibration.

Each text becomes a few statistics (character classes, word lengths, variety and
repetition).  Cosines of random projections of them approximate a Gaussian kernel, so a
linear fit on these features acts like a kernel machine.  Every partition adds up its part
of the normal equations; only their sums, whose size depends on ``FEATURES`` alone, reach
the driver.  Isotonic regression on labelled rows kept out of the fit turns the linear
score into the share of good documents among equals.

Defined cases: null and blank texts have all-zero counts and are scored like any other;
rows with a null label are not learned from; a training set without rows gives every
document 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 256
WIDTH = 3.0
RIDGE = 1e-3
#: Character classes by byte; letters beyond ASCII count as bytes above 127.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"#*$%&<>=@^~_", b"|", b"\n", b" ", bytes(range(128, 256))]


def text_statistics(text: str | None) -> list[float]:
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    size, n = max(len(data), 1), max(len(words), 1)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    again = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [
        *(np.sqrt(seen[list(c)].sum() / size) for c in CLASSES),
        np.log1p(len(words)) / 8, len(data) / n / 10, again / n, (len(set(words)) / n) * np.log1p(n) / 8,
    ]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its statistics ``x``."""

    @F.pandas_udf("array<float>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(text_statistics(t), np.float32) for t in texts])

    return docs.withColumn("x", statistics(F.col(text))).drop(text)


class Projection:
    """Standardised statistics mapped to random cosines, and a constant."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        self.mean, self.scale = mean, np.maximum(scale, 1e-3)
        self.weights = random.normal(0, 1 / WIDTH, (len(mean), FEATURES))
        self.phase = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, x: pd.Series) -> np.ndarray:
        z = np.clip((np.stack(x.to_numpy()) - self.mean) / self.scale, -10, 10)
        return np.hstack([np.cos(z @ self.weights + self.phase) * np.sqrt(2 / FEATURES), np.ones((len(z), 1))])


def _normal_equations(labelled: DataFrame, project: Projection) -> np.ndarray:
    """The sum of outer products of features and label over all rows."""
    side = FEATURES + 2

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((side, side))
        for b in batches:
            if len(b):
                rows = np.hstack([project(b["x"]), b["label"].to_numpy(float)[:, None]])
                total += rows.T @ rows
        if total.any():
            yield pd.DataFrame({"cell": np.arange(side * side), "value": total.ravel()})

    cells = labelled.select("x", "label").mapInPandas(part, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(side * side)
    total[cells["cell"].to_numpy(int)] = cells["value"]
    return total.reshape(side, side)


def _linear_score(df: DataFrame, project: Projection, weights: np.ndarray) -> DataFrame:
    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(np.clip(project(x) @ weights, -0.5, 1.5))

    return df.withColumn("_raw", score("x"))


def score_quality(documents: DataFrame, labelled: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to documents with statistics ``x``.

    ``labelled`` and ``calibration`` have ``x`` and ``label`` and should share no document.
    """
    labelled, calibration = labelled.filter("label is not null"), calibration.filter("label is not null")
    width = len(CLASSES) + 4
    at = [F.col("x")[i].cast("double") for i in range(width)]
    moments = labelled.agg(F.count(F.lit(1)), *map(F.avg, at), *map(F.stddev_pop, at)).first()
    if not moments[0]:
        return documents.withColumn("score", F.lit(0.5)).drop("x")
    project = Projection(np.array(moments[1 : width + 1]), np.array(moments[width + 1 :]))
    sums = _normal_equations(labelled, project)
    square, target = sums[:-1, :-1], sums[:-1, -1]
    weights = np.linalg.solve(square + RIDGE * moments[0] / FEATURES * np.eye(len(square)), target)
    # Rounded scores are few, however many rows are labelled.
    bins = _linear_score(calibration, project, weights).groupBy(F.round("_raw", 3).alias("raw")).agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("n"))
    scored = _linear_score(documents, project, weights)
    raw = F.least(F.greatest(F.col("_raw"), F.lit(0.0)), F.lit(1.0))
    if bins.isEmpty():
        return scored.withColumn("score", raw).drop("x", "_raw")
    fit = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="n").fit(bins.coalesce(1))
    steps, values = fit.boundaries.toArray(), fit.predictions.toArray()

    @F.pandas_udf("double")
    def calibrate(score: pd.Series) -> pd.Series:
        return pd.Series(np.interp(score, steps, values))

    # One per cent of the linear score keeps the order within a level step.
    return scored.withColumn("score", 0.99 * calibrate("_raw") + 0.01 * raw).drop("x", "_raw")
