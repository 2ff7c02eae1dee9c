"""Draw the documents that resemble a target collection, by importance resampling.

Words and short phrases are hashed into buckets.  A bucket's gain is how much
likelier it is in the target than in the corpus, and a document's weight is the
sum over its features, looked up in one array.  With a random number added to
each weight, the highest scores are a weighted draw without replacement.

Nothing is sorted to find where the draw ends: a quantile sketch gives a bracket
around that score, exact counts outside it prove the bracket or widen it, and
only the rows inside are put in order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.llm.tables import free_name, read_table, saved
from dropload.sinks.writers import with_global_index

#: A word is a run of ASCII digits, letters and all signs beyond ASCII.
WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BUCKETS = 10_000
#: Ranks that the sketch may be wrong by are at most the number of rows over this.
ACCURACY = 10_000


def text_words(text: str) -> Column:
    """The words of column ``text``, with A-Z in lower case.  A null text has none."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), CAPITALS, CAPITALS.lower())
    return F.regexp_extract_all(plain, F.lit(WORD), F.lit(1))


def _phrase(words: Column, n: int):
    return lambda i: F.concat_ws(" ", *(F.get(words, i + k) for k in range(n)))


def feature_buckets(words: Column, longest: int = 1, buckets: int = BUCKETS) -> Column:
    """The bucket of every run of 1 to ``longest`` consecutive words, repeats included.  ``words`` should be a plain column."""
    phrases = [F.when(F.size(words) >= n, F.transform(F.sequence(F.lit(0), F.size(words) - n), _phrase(words, n))).otherwise(
        F.array().cast("array<string>")) for n in range(2, longest + 1)]
    features = F.concat(words, *phrases) if phrases else words
    return F.transform(features, lambda f: (F.crc32(f.cast("binary")) % buckets).cast("int"))


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> list[int]:
    """How many features of all texts fall into each bucket."""
    found = docs.select(text_words(text).alias("words")).select(F.explode(feature_buckets(F.col("words"), longest, buckets)).alias("bucket"))
    counts = [0] * buckets
    for row in found.groupBy("bucket").count().collect():
        counts[row["bucket"]] = row["count"]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down, one added to all counts."""
    whole, wanted = sum(corpus) + len(corpus), sum(target) + len(target)
    return [math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * wanted))) for s, t in zip(corpus, target)]


def _noise(key: str, seed: int) -> Column:
    """A thousand times a Gumbel variate that the key and the seed decide, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def highest(rows: DataFrame, score: str, ties: list[str], wanted: int) -> DataFrame:
    """The ``wanted`` rows of ``rows`` with the highest score, ties going to the least ``ties``, which no two rows share.

    ``rows`` is read several times and should be a stored table.  Scores are never null.
    """
    total = rows.count()
    if wanted >= total:
        return rows
    if wanted <= 0:
        return rows.limit(0)
    place, margin = 1 - wanted / total, 2 / ACCURACY
    while True:
        ends = F.array(F.lit(max(0.0, place - margin)), F.lit(min(1.0, place + margin)))
        low, high = rows.agg(F.percentile_approx(score, ends, ACCURACY)).first()[0]
        above, reached = rows.agg(F.count_if(F.col(score) > high), F.count_if(F.col(score) >= low)).first()
        if above < wanted <= reached:
            break
        margin *= 4
    within = rows.filter(F.col(score).between(low, high)).select(score, *ties)
    order = [F.desc(score), *(F.asc_nulls_first(c) for c in ties)]
    last = with_global_index(within, order, free_name(within, "place"), 1).filter(
        F.col(free_name(within, "place")) == wanted - above).first()
    kinds = {f.name: f.dataType for f in rows.schema}
    mine = F.struct(*ties)
    theirs = F.struct(*(F.lit(last[c]).cast(kinds[c]).alias(c) for c in ties))
    return rows.filter((F.col(score) > last[score]) | (F.col(score) == last[score]) & (mine <= theirs))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, key: str = "doc_id", text: str = "text",
             target_text: str = "text", longest: int = 1, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` percent of the documents with ``least_words`` words or more, those like ``target`` being likelier.

    Returns key, n_features, weight, score and rank (from 1, highest score
    first; null for documents that are not drawn), one row for each input row.
    Null and empty texts have no features and weight 0, and are never drawn
    while ``least_words`` is positive.  Ties go to the smaller key, null keys
    first; repeated rows are drawn one by one.  An empty target makes rare
    words likelier and is no error.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest), bucket_counts(target, target_text, longest))
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<long>")  # folded into one constant
    parts = docs.select(F.col(key).alias("key"), text_words(text).alias("words")).select(
        "key", F.size("words").alias("n_words"), feature_buckets(F.col("words"), longest).alias("buckets"))
    weight = F.aggregate("buckets", F.lit(0).cast("long"), lambda total, b: total + table[b])
    scored = saved(parts.select(
        "key", "n_words", F.size("buckets").cast("long").alias("n_features"), weight.alias("weight"),
        (weight + _noise("key", seed)).alias("score"), F.monotonically_increasing_id().alias("row")))
    eligible = scored.filter(F.col("n_words") >= least_words)
    drawn = highest(eligible, "score", ["key", "row"], percent * eligible.count() // 100)
    ranked = with_global_index(drawn, [F.desc("score"), F.asc_nulls_first("key"), "row"], "rank", 1)
    rest = scored.join(ranked.select("row"), "row", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("key").alias(key), "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the corpus, drawn by likeness to the benchmark texts."""
    return resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
