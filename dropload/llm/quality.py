"""Tell good prose from junk after seeing good examples only.

Positive-unlabelled learning: trusted documents are the positives, ordinary web
text is an unlabelled mixture.  The share of good text in the mixture is
estimated first; a linear model then minimises the non-negative unbiased risk,
which needs no example of junk.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.llm.tables import bounded_sample, free_name, in_fold, read_table, saved

#: Documents of each kind, trusted and unlabelled, that a model learns from at most.
SAMPLE_DOCS = 10_000
#: A score from here on counts as good: junk has to be rather certain, since lost prose costs more.
GOOD_FROM = 0.3
#: Quantiles of the trusted documents at which a measure is split.
CUTS = (0.002, 0.01, 0.05, 0.95, 0.99, 0.998)
#: Log odds of the surest good text.
SUREST = 4.0
MEASURES = ("symbols", "digits", "capitals", "marks", "repeats", "word_length", "letterless", "line_length")
LETTERLESS = re.compile(r"(?<!\S)[\W\d_]+(?!\S)")


def measure(text: str | None) -> list[float]:
    """What sets junk apart in any language: signs, repetition, odd word and line lengths.

    An empty text has all measures 0.
    """
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(MEASURES)
    bytes_ = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size, n = int(bytes_.sum()), len(words)
    marks = int(bytes_[[33, 63]].sum())  # ! and ?
    stops = int(bytes_[[39, 44, 45, 46]].sum())  # ' , - .
    digits, capitals, spaces = int(bytes_[48:58].sum()), int(bytes_[65:91].sum()), int(bytes_[9:14].sum() + bytes_[32])
    signs = int(bytes_[33:48].sum() + bytes_[58:65].sum() + bytes_[91:97].sum() + bytes_[123:127].sum()) - marks - stops
    return [
        signs / n, digits / n, capitals / n, marks / n,
        sum(map(operator.eq, words, words[1:])) / n, (size - spaces) / n,
        len(LETTERLESS.findall(text)) / n, n / (1 + int(bytes_[10])),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Weights of a linear model over the spans in which a text's measures lie."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def spans(self, measures: np.ndarray) -> np.ndarray:
        """One column for each measure and edge: whether the measure lies beyond it, away from the middle."""
        half = len(CUTS) // 2
        low = measures[:, :, None] < self.edges[None, :, :half]
        high = measures[:, :, None] > self.edges[None, :, half:]
        return np.concatenate([low, high], axis=2).reshape(len(measures), -1).astype(np.float64)

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.spans(measures) @ self.weights + self.bias, -30, 30)))


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good text among the unlabelled.

    Where junk is absent, unlabelled rows are as dense as good ones times their
    share.  So the share is at most the ratio of the two densities in any
    region; regions of texts with few outlying measures come close to it.
    Both arguments say how many texts have 0, 1, 2 ... outlying measures.
    """
    good, mixed = (np.cumsum(n)[:4] / n.sum() for n in (trusted, unlabelled))
    ratios = [m / g for g, m in zip(good, mixed) if g > 0.2]
    return float(np.clip(min(ratios, default=0.5), 0.02, 0.98))


def fit_quality_model(trusted: np.ndarray, unlabelled: np.ndarray, outlying: Callable[[QualityModel], np.ndarray],
                      steps: int = 1000, rate: float = 0.05, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss over rows of measures.

    ``outlying`` counts, by the edges of a model, how many of all unlabelled
    texts have 0, 1, 2 ... outlying measures.  Without trusted or unlabelled
    rows every text scores one half.
    """
    if not len(trusted) or not len(unlabelled):
        return QualityModel(np.zeros((len(MEASURES), len(CUTS))), np.zeros(len(MEASURES) * len(CUTS)), 0.0, 0.5)
    model = QualityModel(np.quantile(trusted, CUTS, axis=0).T, np.zeros(0), 0.0, 0.5)
    good, mixed = model.spans(trusted), model.spans(unlabelled)
    prior = estimate_prior(np.bincount(good.sum(axis=1).astype(int), minlength=4), outlying(model))
    good, mixed = (np.hstack([x, np.ones((len(x), 1))]) for x in (good, mixed))
    w, m, v = np.zeros(good.shape[1]), 0.0, 0.0
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        p_good, p_mixed = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (good, mixed))
        as_good = -good.T @ (1 - p_good) / len(good)  # slope of the loss of calling trusted rows good
        as_junk = good.T @ p_good / len(good)
        mixed_junk = mixed.T @ p_mixed / len(mixed)
        junk_risk = -np.log1p(-np.minimum(p_mixed, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p_good, 1 - 1e-12)).mean()
        slope = prior * as_good + (mixed_junk - prior * as_junk) if junk_risk >= 0 else prior * as_junk - mixed_junk
        slope = slope + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w[:-1] = np.minimum(w[:-1], 0)  # an outlying measure never speaks for a text
        w[-1] = min(w[-1], SUREST)  # else sampling noise in the large losses of good texts drowns the risk of junk
    return QualityModel(model.edges, w[:-1], float(w[-1]), prior)


def measured(texts: DataFrame) -> np.ndarray:
    """Measures of a bounded sample of texts, computed by the executors."""

    @F.pandas_udf("array<double>")
    def measures(series: pd.Series) -> pd.Series:
        return series.map(measure)

    rows = texts.select(measures(F.col(texts.columns[0])).alias("m")).toPandas()["m"]
    return np.array(rows.tolist(), dtype=np.float64).reshape(-1, len(MEASURES))


def count_outlying(texts: DataFrame, model: QualityModel) -> np.ndarray:
    """How many of all ``texts`` have 0, 1, 2 ... measures beyond the model's edges."""

    @F.pandas_udf("int")
    def beyond(series: pd.Series) -> pd.Series:
        measures = np.array([measure(t) for t in series], np.float64).reshape(-1, len(MEASURES))
        return pd.Series(model.spans(measures).sum(axis=1).astype(np.int32))

    counts = np.zeros(len(MEASURES) * len(CUTS) + 1)
    for row in texts.select(beyond(F.col(texts.columns[0])).alias("k")).groupBy("k").agg(F.count("*").alias("n")).collect():
        counts[row["k"]] = row["n"]
    return counts


def learn_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
                  sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """A model from the documents whose keys are in ``trusted`` against all ``docs``.

    The share of good text is estimated from all documents, the weights from
    about ``sample_docs`` of each kind.  Null texts have no part in it.
    """
    some = docs.filter(F.col(text).isNotNull()).select(F.col(key), F.col(text))
    keys = saved(bounded_sample(trusted.select(F.col(trusted.columns[0]).alias(key)).distinct(), sample_docs, seed=11))
    good = some.join(F.broadcast(keys), key, "left_semi")  # at most about sample_docs keys
    mixed = bounded_sample(some, sample_docs, seed=12)
    return fit_quality_model(measured(good.select(text)), measured(mixed.select(text)), partial(count_outlying, some.select(text)))


def score_quality(model: QualityModel):
    """Column function: belief from 0 to 1 that a text is good.  Null and empty texts are scored as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series(model.score(np.array([measure(t) for t in series], np.float64).reshape(-1, len(MEASURES))))

    return score


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", least: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""
    name = free_name(docs, "quality")
    return docs.withColumn(name, score_quality(model)(F.col(text))).filter(F.col(name) >= least).select(*docs.columns)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Keys that reviewers marked good, but for a fifth that is held out."""
    return labels.filter((F.col("quality") == 1) & ~in_fold("doc_id", 5, 0)).select("doc_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, by a model that the labels of a fifth of them had no part in."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = learn_quality(docs, trusted_documents(read_table(spark, tables, "labels")))
    scored = docs.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), score_quality(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
