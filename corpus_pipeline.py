"""Turn raw documents into token ids for training, stage by stage.

Each stage takes the documents that the one before it kept and returns those
that it keeps; the last returns their piece ids.  Stages are written as Parquet
and read again, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropload.llm import decontamination, language, pieces, quality, similar_sets
from dropload.llm.tables import read_table
from dropload.session import scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language is recognised, by a model of the documents that state one."""
    return language.keep_identified(docs, language.fit_language_model(docs))


def select_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that resemble those reviewers trust more than junk."""
    trusted = quality.trusted_documents(read_table(spark, tables, "labels"))
    return quality.keep_good(docs, quality.learn_quality(docs, trusted))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return similar_sets.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents free of benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Piece ids of each document."""
    return pieces.encode_texts(docs, pieces.corpus_vocabulary())


STAGES = [
    ("language", identify_languages),
    ("quality", select_quality),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_copies),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
