"""Count a byte-level BPE tokenizer's tokens without tokenizing every document.

A pre-token here is a word with the white space before it and the signs on it.
Byte-level BPE never merges across its edges, so it gives the same tokens
wherever it stands, and each distinct one is encoded once.  Documents then only
need their pre-token frequencies: common pre-tokens are looked up in a table of
bounded size inside the scan, and the rare rest is joined with the full table.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.llm.tables import read_table, saved

#: Unicode's white space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PRE_TOKEN = f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"
#: Most pre-tokens that the table sent to every task may hold, a few megabytes.
COMMON = 200_000


class _Known(dict):
    """Token counts by pre-token; those it lacks count 0 and are noted in ``rare``."""

    def __missing__(self, pre_token: str) -> int:
        self.rare.append(pre_token)
        return 0


def _splitter(tokenizer: str):
    """A function from a text to its pre-tokens and its number of special tokens."""
    spec = json.loads(tokenizer)
    if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("only byte-level BPE tokenizers without normalization are supported")
    added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
    special = re.compile("|".join(map(re.escape, added))) if added else None
    find = re.compile(PRE_TOKEN).findall

    def split(text: str) -> tuple[list[str], int]:
        if special is None or not special.search(text):
            return find(text), 0
        parts = special.split(text)
        return [p for part in parts for p in find(part)], len(parts) - 1

    return split


def pre_token_table(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Every distinct pre-token of the corpus with its occurrences and its number of tokens.

    ``tokenizer`` is the text of a tokenizer's JSON file.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = _splitter(tokenizer)
        for batch in batches:
            seen: Counter = Counter()
            for value in batch.column(0):
                seen.update(split(value.as_py() or "")[0])
            yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["pre_token", "n"])

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(tokenizer)
        for f in frames:
            ids = encoder.encode_batch(f["pre_token"].tolist(), add_special_tokens=False)
            yield f.assign(tokens=[len(x) for x in ids])

    found = docs.select(F.col(text)).mapInArrow(distinct, "pre_token string, n long")
    return found.groupBy("pre_token").agg(F.sum("n").alias("n")).mapInPandas(encode, "pre_token string, n long, tokens long")


def _most_common(table: DataFrame, most: int) -> DataFrame:
    """The most frequent pre-tokens, ``most`` at most, cut where frequencies differ by about a tenth.

    A sorted limit would send that many rows from every task to the driver.
    """
    band = F.floor(F.log2("n") * 8)
    total, least = 0, float("inf")
    for row in table.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["band"]
    return table.filter(band >= F.lit(least))


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", common: int = COMMON) -> DataFrame:
    """Number of tokens of every text, as the tokenizer in ``tokenizer_file`` would give them.

    Returns key, n_bytes (UTF-8) and n_tokens, one row for each input row.
    Special tokens' strings inside a text count as those tokens; none are added
    around it.  A null or empty text has 0 of both.  Repeated rows and null keys
    are counted like any other; other columns are ignored.  ``common`` bounds
    the table sent to the tasks and has no effect on the counts.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    table = saved(pre_token_table(docs, tokenizer, text))
    top = _most_common(table, common).select("pre_token", "tokens").toPandas()
    head = dict(zip(top["pre_token"], top["tokens"].tolist()))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = _splitter(tokenizer), _Known(head)
        for batch in batches:
            size, total, rare = [], [], []
            for value in batch.column(1):
                body = value.as_py() or ""
                known.rare = []
                pre_tokens, special = split(body)
                total.append(sum(map(known.__getitem__, pre_tokens)) + special)
                size.append(len(body.encode()))
                rare.append(list(Counter(known.rare).items()))
            kind = pa.map_(pa.string(), pa.int64())
            yield pa.record_batch([batch.column(0), pa.array(size, pa.int64()), pa.array(total, pa.int64()), pa.array(rare, kind)],
                                  ["key", "n_bytes", "n", "rare"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    counted = saved(docs.select(F.col(key), F.col(text)).mapInArrow(
        add_up, f"key {kind}, n_bytes long, n long, rare map<string,long>")).withColumn("row", F.monotonically_increasing_id())
    rest = (counted.select("row", F.explode("rare").alias("pre_token", "times")).join(table, "pre_token")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("more")))
    return counted.drop("rare").join(rest, "row", "left").select(
        F.col("key").alias(key), "n_bytes", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document and whether it exceeds a context of 512."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, tables, "documents"), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
