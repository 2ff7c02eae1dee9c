"""Score texts for toxicity with weak supervision.

Many imprecise voters look at a text: lexicons and word-beginning patterns found
in reviewed documents, a standing list of insults, and patterns of shouting.  A
generative model of the votes on all texts estimates how accurate each voter is
and which of them repeat one another, and so how likely each text is toxic.  A
linear classifier over single words learns from these likelihoods, not from labels.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.llm.tables import bounded_sample, in_fold, read_table, saved

#: Reviewed documents that lexicons are drawn from, and other documents that the classifier is fitted on with them, at most.
SAMPLE_DOCS = 12_000
#: Signs of toxicity kept at most, the strongest first, and the evidence (in nats) that each must have.
KEPT_SIGNS = 4000
LEAST_EVIDENCE = 12.0
WORD = re.compile(r"[^\W\d_]+")
SHOUTING = re.compile(r"[!?]{3}|\b[A-Z]{4,}\b(?:\W+[A-Z]{4,}\b){2}")
BEGINNINGS = (4, 5, 6)
#: Insults that are toxic in any corpus.
INSULTS = frozenset("clown disgusting dumb fool garbage idiot imbecile loser moron pathetic scum stupid trash vermin worthless".split())
WORD_LEXICONS, BEGINNING_LEXICONS = 4, 2
VOTERS = WORD_LEXICONS + BEGINNING_LEXICONS + 2


def signs_of(word: str) -> list[str]:
    """A word and its beginnings, marked with ``*``."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def _words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def find_signs(reviewed: DataFrame, text: str = "text", toxic: str = "toxic") -> list[str]:
    """Words and beginnings that tell toxic from clean documents among ``reviewed``.

    Near copies count once: of documents that share their least three-word run, one is kept.
    """

    @F.pandas_udf("long")
    def sketch(series: pd.Series) -> pd.Series:
        def least(body: str | None) -> int:
            words = (body or "").split()
            return min((zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))), default=0)

        return series.map(least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for label, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[label].update({s for w in _words(body) for s in signs_of(w)})
            for label, found in seen.items():
                yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array([label] * len(found), pa.int32()),
                                       pa.array(found.values(), pa.int64())], ["sign", "toxic", "n"])

    rows = saved(reviewed.select((F.col(toxic) == 1).cast("int").alias("toxic"), F.col(text).alias("text"))
                 .withColumn("sketch", sketch("text")).dropDuplicates(["sketch"]).drop("sketch"))
    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    bad, n = F.sum(F.col("n") * F.col("toxic")), F.sum("n")
    counts = rows.mapInArrow(count, "sign string, toxic int, n long").groupBy("sign").agg(bad.alias("bad"), n.alias("n"))
    rate = (F.col("bad") + 0.5) / (F.col("n") + 1)
    evidence = F.col("bad") * F.log(rate / share) + (F.col("n") - F.col("bad")) * F.log((1 - rate) / (1 - share))
    strong = counts.filter(rate > 0.8).withColumn("evidence", evidence).filter(F.col("evidence") >= LEAST_EVIDENCE)
    return [r["sign"] for r in strong.orderBy(F.desc("evidence"), "sign").limit(KEPT_SIGNS).collect()]


def _word_vote(word: str, signs: frozenset[str]) -> tuple[int, list[str]]:
    bits, found = 0, []
    if word in INSULTS:
        bits |= 1 << (VOTERS - 2)
        found.append(word)
    for sign in signs_of(word):
        if sign in signs:
            own = zlib.crc32(sign.encode())
            bits |= 1 << (WORD_LEXICONS + own % BEGINNING_LEXICONS if sign.endswith("*") else own % WORD_LEXICONS)
            found.append(sign)
    return bits, found


def _shouts(text: str | None) -> int:
    return 1 << (VOTERS - 1) if SHOUTING.search(text or "") else 0


def vote(text: str | None, signs: frozenset[str]) -> tuple[int, list[str]]:
    """The voters that call a text toxic, as bits, and the signs found in it."""
    bits, found = _shouts(text), set()
    for word in _words(text):
        own, seen = _word_vote(word, signs)
        bits |= own
        found.update(seen)
    return bits, sorted(found)


class _Votes(dict):
    """The voters that each word makes vote."""

    def __init__(self, signs: frozenset[str]):
        super().__init__()
        self.signs = signs

    def __missing__(self, word: str) -> int:
        bits = _word_vote(word, self.signs)[0]
        if len(self) < 1_000_000:
            self[word] = bits
        return bits


def count_votes(texts: DataFrame, signs: frozenset[str]) -> dict[int, int]:
    """How many of all ``texts`` (one column) each combination of voters calls toxic: 256 combinations at most."""

    @F.pandas_udf("int")
    def votes(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = _Votes(signs)
        for series in columns:
            yield pd.Series([reduce(or_, map(of.__getitem__, _words(t)), _shouts(t)) for t in series], dtype=np.int32)

    rows = texts.select(votes(F.col(texts.columns[0])).alias("votes")).groupBy("votes").agg(F.count("*").alias("n")).collect()
    return {r["votes"]: r["n"] for r in rows}


def _shares(votes: np.ndarray, times: np.ndarray, rate: np.ndarray, least: float = 0.0) -> np.ndarray:
    """Each voter's part of a vote: one, divided among the voters that fire together with it beyond their rates.

    Correlations under ``least`` count as none.
    """
    apart = votes - rate
    spread = np.sqrt(np.maximum((times[:, None] * apart**2).sum(axis=0), 1e-9))
    together = np.clip((apart * times[:, None]).T @ apart / np.outer(spread, spread), 0, 1)
    together[together < least] = 0
    np.fill_diagonal(together, 1)
    return 1 / together.sum(axis=1)


def label_model(votes: np.ndarray, times: np.ndarray, share: float = 0.1, rounds: int = 40) -> np.ndarray:
    """Likelihood of toxicity for each distinct row of ``votes``, which occurs ``times`` times.

    Expectation-maximisation over the voters' hit and false-alarm rates.  Voters
    that fire together more often than these rates explain are correlated, and
    share one vote in proportion: first those that plainly repeat one another,
    then, once toxic texts are told apart, all that are correlated among these.
    """
    votes = votes[:, votes.any(axis=0)]
    hit, alarm = np.full(votes.shape[1], 0.5), np.full(votes.shape[1], 0.002)  # signs are chosen to be precise
    weight = _shares(votes, times, times @ votes / times.sum(), least=0.9)
    for again in (False, True):
        if again:
            weight = np.minimum(weight, _shares(votes, a, hit, least=0.3))
        for _ in range(rounds):
            odds = np.log(share / (1 - share)) + (votes * np.log(hit / alarm) + (1 - votes) * np.log((1 - hit) / (1 - alarm))) @ weight
            toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            a, b = toxic * times, (1 - toxic) * times
            share = np.clip(a.sum() / times.sum(), 0.001, 0.5)
            hit = np.clip((a @ votes + 0.5) / (a.sum() + 1), 0.01, 0.99)
            alarm = np.clip((b @ votes + 0.01) / (b.sum() + 1), 1e-5, 0.5)
            alarm = np.minimum(alarm, hit * 0.99)
    return toxic


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier: the weight of each sign, and a bias."""

    weights: dict[str, float]
    bias: float


def _fit_linear(found: list[list[str]], toxic: np.ndarray, times: np.ndarray, steps: int = 400) -> ToxicityModel:
    """Logistic regression of likelihoods on the signs in each text."""
    names = sorted({s for f in found for s in f} | INSULTS)
    place = {s: i for i, s in enumerate(names)}
    x = np.zeros((len(found), len(names) + 1), np.float32)
    x[:, -1] = 1
    for row, f in enumerate(found):
        x[row, [place[s] for s in f]] = 1
    w, m, v = np.zeros(x.shape[1]), 0.0, 0.0
    w[[place[s] for s in INSULTS]] = 4.0  # unless votes say otherwise
    start = w.copy()
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - toxic) * times
        slope = x.T @ error / times.sum() + 1e-5 * np.append((w - start)[:-1], 0)
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w = w - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({s: float(w[i]) for s, i in place.items()}, float(w[-1]))


def learn_toxicity(docs: DataFrame, reviewed: DataFrame, text: str = "text", toxic: str = "toxic",
                   sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn from ``reviewed`` (texts with a 0/1 column) which signs to vote by, and from the votes on all ``docs`` the rest.

    The classifier is fitted on up to ``sample_docs`` reviewed texts and as many others, so that each sign gets a weight.
    Rows with a null text or label have no part in it.  Without reviewed rows
    only the standing insults and patterns vote.
    """
    known = bounded_sample(reviewed.filter(F.col(text).isNotNull() & F.col(toxic).isNotNull()), sample_docs, seed=21)
    signs = frozenset(find_signs(known, text, toxic))

    @F.pandas_udf("votes int, found array<string>")
    def ballot(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([vote(t, signs) for t in series], columns=["votes", "found"])

    texts = docs.filter(F.col(text).isNotNull()).select(F.col(text))
    counts = count_votes(texts, signs)
    if not counts:
        return ToxicityModel(dict.fromkeys(INSULTS, 4.0), -3.0)
    some = bounded_sample(texts, sample_docs, seed=22).unionByName(known.select(F.col(text)))
    rows = some.select(ballot(F.col(text)).alias("b")).groupBy("b.votes", "b.found").agg(F.count("*").alias("n")).toPandas()
    counts = dict.fromkeys(rows["votes"], 0) | counts  # reviewed texts need not be among docs
    votes = (np.array(list(counts))[:, None] >> np.arange(VOTERS)) & 1
    toxic_by_votes = dict(zip(counts, label_model(votes.astype(np.float64), np.array(list(counts.values()), np.float64))))
    return _fit_linear([list(f) for f in rows["found"]], rows["votes"].map(toxic_by_votes).to_numpy(), rows["n"].to_numpy(np.float64))


class _Weights(dict):
    """The weight of each word, with that of its beginnings."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.of = model.weights.get

    def __missing__(self, word: str) -> float:
        weight = sum(self.of(s, 0.0) for s in signs_of(word))
        if len(self) < 1_000_000:
            self[word] = weight
        return weight


def score_toxicity(model: ToxicityModel):
    """Column function: belief from 0 to 1 that a text is toxic.  Null and empty texts get the score of no sign at all."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = _Weights(model)
        for series in texts:
            total = np.array([sum(map(weights.__getitem__, _words(t))) for t in series], np.float64) + model.bias
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, by a model that the labels of a fifth of them had no part in."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").filter(~in_fold("doc_id", 5, 0)).select("doc_id", "toxic")
    keys = saved(bounded_sample(labels, SAMPLE_DOCS, seed=20))
    model = learn_toxicity(docs, docs.join(F.broadcast(keys), "doc_id"))  # at most about SAMPLE_DOCS keys
    scored = docs.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), score_toxicity(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
