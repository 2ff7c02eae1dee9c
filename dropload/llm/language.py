"""Identify a text's language by its words, backing off to shorter and shorter character n-grams.

A word seen in training scores by its log frequency in each language.  An unseen
word scores by the longest of its character n-grams that training knows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.llm.tables import free_name, in_fold, read_table, saved

UNKNOWN = "und"
#: Documents of each language that a model learns from at most, and the entries it keeps of each kind and language.
SAMPLE_DOCS = 2000
KEPT_WORDS = 20_000
KEPT_NGRAMS = 20_000
LONGEST = 4
WORD = re.compile(r"[^\W\d_]+")
#: Unseen words that a task remembers before it starts afresh.
REMEMBERED = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies of words and of padded character n-grams, aligned with ``languages``."""

    languages: list[str]
    words: dict[str, list[float]]
    ngrams: dict[str, list[float]]

    def backoff(self, word: str) -> np.ndarray:
        padded = f"<{word}>"
        for n in range(min(LONGEST, len(padded)), 0, -1):
            known = [self.ngrams[g] for g in (padded[i:i + n] for i in range(len(padded) - n + 1)) if g in self.ngrams]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(len(self.languages))


class _Scores(dict):
    """Row numbers of words in a table of scores that grows with each unseen word.  Row 0 is for words without letters."""

    def __init__(self, model: LanguageModel):
        super().__init__({w: i for i, w in enumerate(model.words, 1)})
        self.model, self.used = model, len(self) + 1
        self.table = np.zeros((self.used + 4096, len(model.languages)))
        self.table[1:self.used] = list(model.words.values()) or np.zeros((0, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = 0
        if any(map(str.isalpha, word)):
            row, self.used = self.used, self.used + 1
            if row == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[row] = self.model.backoff(word)
        self[word] = row
        return row


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn every language that rows state, each from about ``sample_docs`` random rows of it, or all if there are fewer.

    Without any such row the model knows no language and predicts none.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = labelled.groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("n")).collect()
    known = labelled.sampleBy(lang, {r["lang"]: min(1.0, sample_docs / r["n"]) for r in rows}, seed=3)
    word = F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1)))
    words = saved(known.select(F.col(lang).alias("lang"), word.alias("gram")).groupBy("lang", "gram").agg(F.count("*").alias("n")))
    padded = F.concat(F.lit("<"), "gram", F.lit(">"))
    cut = F.flatten(F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length(padded))), lambda n: F.transform(
        F.sequence(F.lit(1), F.length(padded) - n + 1), lambda i: F.substring(padded, i, n))))
    ngrams = words.select("lang", "n", F.explode(cut).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    return LanguageModel(languages, _log_frequencies(words, languages, KEPT_WORDS), _log_frequencies(ngrams, languages, KEPT_NGRAMS))


def _log_frequencies(counts: DataFrame, languages: list[str], kept: int) -> dict[str, list[float]]:
    """The ``kept`` most frequent entries of each language, with their smoothed log frequency in every language."""
    seen: dict[str, dict[str, int]] = defaultdict(dict)
    total = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    for language in languages:
        for r in counts.filter(F.col("lang") == language).orderBy(F.desc("n"), "gram").limit(kept).collect():
            seen[r["gram"]][language] = r["n"]
    return {g: [float(np.log((n.get(x, 0) + 0.5) / (total[x] + 0.5 * len(seen)))) for x in languages] for g, n in seen.items()}


def predict_language(model: LanguageModel):
    """Column function: the language of a text and the share of belief in it, from 0 to 1.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text when the model knows no language.  Ties go to the first language by name.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _Scores(model)
        for series in texts:
            out = []
            for text in series:
                rows = np.fromiter(map(scores.__getitem__, WORD.findall((text or "").lower())), np.int64)
                if not rows.any() or not model.languages:
                    out.append((UNKNOWN, 0.0))
                    continue
                belief = scores.table[rows].sum(axis=0)
                best = int(belief.argmax())
                out.append((model.languages[best], float(1 / np.exp(belief - belief[best]).sum())))
                if scores.used > len(model.words) + REMEMBERED:
                    scores = _Scores(model)
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is known with a score of ``least`` or more, with all their columns."""
    name = free_name(docs, "language")
    judged = docs.withColumn(name, predict_language(model)(F.col(text)))
    return judged.filter((F.col(name)["lang_pred"] != UNKNOWN) & (F.col(name)["score"] >= least)).select(*docs.columns)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model that a quarter of the documents had no part in."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang", in_fold("doc_id", 4, 2).alias("held_out"))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return docs.select("doc_id", "held_out", predict_language(model)(F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
