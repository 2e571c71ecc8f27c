"""A text quality classifier: support vectors on naive Bayes features.

A text is the set of its byte pairs and (hashed) byte triples.  Each indicator is scaled by the
logarithm of how much more often good texts hold it than bad ones, and a linear hinge-loss
model is fitted to the scaled indicators by dual coordinate descent.  Byte n-grams need no
word list, so the model works for any language and for junk that is no language at all.

The fit takes a bounded sample of labelled rows; scoring covers every row in one pass with no
shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAIRS, TRIPLES = 1 << 16, 1 << 17
SAMPLE_ROWS = 10_000
GOOD = 0.3  # least score of a good text

_held = np.zeros(PAIRS + TRIPLES, dtype=bool)


class Model(NamedTuple):
    """Scaled weight and scale of each feature, and the line that turns a margin into log-odds."""

    weights: np.ndarray
    scale: np.ndarray
    slope: float
    intercept: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum()) / max(_length(self.scale[features]), 1e-9)

    def score(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.intercept, -30, 30)))


def _length(values: np.ndarray) -> float:
    return float(np.sqrt(np.dot(values, values)))


def text_features(text: str | None) -> np.ndarray:
    """Ascending numbers of the n-grams that a text holds; none for a null or empty text."""
    codes = np.frombuffer((text or "").encode(), dtype=np.uint8).astype(np.uint32)
    pairs = codes[:-1] << 8 | codes[1:]
    triples = (pairs[:-1] << 8 | codes[2:]) * np.uint32(2654435761) >> np.uint32(15)
    _held[pairs] = True
    _held[triples + np.uint32(PAIRS)] = True
    found = np.flatnonzero(_held).astype(np.uint32)
    _held[found] = False
    return found


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of a feature's share among good texts over its share among bad ones, smoothed."""
    counts = np.ones((2, PAIRS + TRIPLES))
    for features, is_good in zip(texts, good):
        counts[int(is_good), features] += 1
    shares = counts / (np.bincount(good.astype(int), minlength=2)[:, None] + 2)
    return np.log(shares[1] / shares[0]).astype(np.float32)


def hinge_fit(texts: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float = 1.0,
              epochs: int = 12, seed: int = 5) -> np.ndarray:
    """Weights that minimise |w|^2 / 2 + cost * hinge loss, by dual coordinate descent.

    Rows have length 1, so a coordinate's best step is its gradient.
    """
    weights = np.zeros(len(scale), dtype=np.float32)
    rows = [scale[x] / max(_length(scale[x]), 1e-9) for x in texts]
    sign, dual = np.where(good, 1.0, -1.0), np.zeros(len(texts))
    chance = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in chance.permutation(len(texts)):
            gradient = sign[i] * float(np.dot(weights[texts[i]], rows[i])) - 1
            new = min(max(dual[i] - gradient, 0.0), cost)
            if new != dual[i]:
                weights[texts[i]] += np.float32((new - dual[i]) * sign[i]) * rows[i]
                dual[i] = new
    return weights


def logistic_line(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of the log-odds of ``good``, by Newton's method with a weak prior."""
    x, line = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (good - p) - 1e-2 * line
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        line += np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(line[0]), float(line[1])


def fit(texts: list[np.ndarray], good: np.ndarray) -> Model:
    """Fit on four fifths of the rows and turn margins into odds on the last fifth."""
    if len(texts) < 10 or good.all() or not good.any():  # nothing to tell apart
        share = (good.sum() + 1) / (len(good) + 2)
        nothing = np.zeros(PAIRS + TRIPLES, np.float32)
        return Model(nothing, nothing, 0.0, float(np.log(share / (1 - share))))
    last = np.arange(len(texts)) % 5 == 4
    train = [x for x, out in zip(texts, last) if not out]
    scale = log_count_ratios(train, good[~last])
    model = Model(hinge_fit(train, good[~last], scale) * scale, scale, 1.0, 0.0)
    margins = np.array([model.margin(x) for x, out in zip(texts, last) if out])
    slope, intercept = logistic_line(margins, good[last])
    return model._replace(slope=slope, intercept=intercept)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit to texts of ``docs`` with a ``quality`` of 1 (good) or 0 in ``labels``.

    At most ``sample_rows`` labelled ids are used, chosen by a hash of the id; only their
    features reach the driver.  Ids with a null or contradictory label are left out.
    """
    chosen = (labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").alias("good"), F.max("quality").alias("most"))
              .filter("good = most").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text_features(text).tobytes())

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "good", features("text").alias("features"))
            .dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id"))
    order = np.random.default_rng(1).permutation(len(rows))
    found = [np.frombuffer(rows["features"].iloc[i], dtype=np.uint32) for i in order]
    return fit(found, rows["good"].to_numpy()[order] == 1)


def quality_score(text: Column, model: Model) -> Column:
    """Probability that a text is good; null and empty texts get the model's base rate."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([model.margin(text_features(t)) for t in texts], float)))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether an id belongs to the fifth of rows whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents by a model that never sees the held-out labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(docs, labels.filter(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def good_texts(docs: DataFrame, labels: DataFrame, least: float = GOOD) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, by a model fitted to their labels."""
    return docs.filter(quality_score(F.col("text"), train(docs, labels)) >= least)
