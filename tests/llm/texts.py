"""Small corpora that the tests build."""

import random

from pyspark.sql import types as T

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
                     T.StructField("score", T.StringType()), T.StructField("key", T.IntegerType()), T.StructField("shard", T.IntegerType())])


def documents(spark, texts, langs=None):
    """Texts numbered from 0, with extra columns that are named like the operators' own."""
    rows = [(i, t, langs[i] if langs else None, "x", 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed: int, words: int, sounds: str = "ka lo mi ten sur ev od pra") -> str:
    """Invented words of one invented language."""
    rng, parts = random.Random(seed), sounds.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


ODD = [None, "", "   \n\t", "!!! 123 ...", "one", "É\u00a0ñ ß", "a" * 100_000, "word " * 40_000]
