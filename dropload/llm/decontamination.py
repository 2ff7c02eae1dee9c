"""Find benchmark passages inside documents with Wu-Manber multi-pattern search.

Patterns are runs of consecutive benchmark words.  A document is read at the
end of a window: the last two words there tell how far the window can move
before any pattern could end (the shift table), so most words are never
compared.  Where the shift is zero, the two words select the few patterns that
end with them, and comparing all words confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.llm.tables import free_name, read_table, saved

WINDOW = 13
#: Most patterns that one pass over the documents looks for; a larger benchmark takes more passes.
PATTERNS_PER_PASS = 200_000
#: Letters, digits and everything beyond ASCII make words, A-Z in lower case; all other bytes part them.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class WordSearch:
    """Shift and suffix tables for patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list]):
        self.length = len(next(iter(patterns)))
        self.block = min(2, self.length)
        self.far = self.length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending = defaultdict(list)
        for p, owners in patterns.items():
            for end in range(self.block, self.length + 1):
                block = p[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.far), self.length - end)
            self.ending[p[-self.block:]].append((list(p), owners))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list]]:
        """The start and the owners of every occurrence."""
        length, far, shift = self.length, self.far, self.shift.get
        blocks = list(zip(words, words[1:])) if self.block == 2 else [(w,) for w in words]
        at, last = length - self.block, len(blocks)
        while at < last:
            step = shift(blocks[at], far)
            if step:
                at += step
                continue
            start = at + self.block - length
            for pattern, owners in self.ending[blocks[at]]:
                if words[start:start + length] == pattern:
                    yield start, owners
            at += 1


def benchmark_windows(benchmark: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Each distinct window of the benchmark's words, with the items that hold it (as text).

    An item of fewer words than ``window`` is one window; one without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, found = [], []
            for owner, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(value.as_py())
                for i in range(max(1, len(words) - window + 1) if words else 0):
                    owners.append(owner)
                    found.append(b" ".join(words[i:i + window]))
            yield pa.record_batch([pa.array(owners, pa.string()), pa.array(found, pa.binary())], ["item", "words"])

    items = benchmark.select(F.col(key).cast("string"), F.col(text))
    return items.mapInArrow(cut, "item string, words binary").groupBy("words").agg(F.collect_set("item").alias("items"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", window: int = WINDOW,
                   patterns_per_pass: int = PATTERNS_PER_PASS) -> DataFrame:
    """Where benchmark passages occur in each document.

    Returns key, n_words, spans (array of start and end word, overlapping
    windows merged, end exclusive) and items (sorted ids, as text, of the
    benchmark items with an occurring window), one row for each input row.
    Null and empty texts have no words and no spans; an item without id counts
    in spans only.  Other columns are ignored.
    """
    windows = benchmark_windows(benchmark, item_key, item_text, window)
    found = _with_hits(docs.select(F.col(key), F.col(text)), windows, text, "found", patterns_per_pass)
    return found.select(key, "found.*")


def _no_hits() -> Column:
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.struct(F.lit(0).cast("long").alias("n_words"), empty.alias("spans"), F.array().cast("array<string>").alias("items"))


def _with_hits(docs: DataFrame, windows: DataFrame, text: str, name: str, size: int) -> DataFrame:
    """``docs`` with the hits of all ``windows`` as column ``name``.

    Windows are searched in portions of about ``size``.  The hits of a portion
    are written before the next one is read, so the driver and the workers hold
    one portion at a time, however large the benchmark.
    """
    windows = saved(windows)
    portions = max(1, -(-windows.count() // size))
    if portions == 1:
        return docs.withColumn(name, _search(_portion(windows, 1, 0))(F.col(text), _no_hits()))
    row = free_name(docs, "row")
    docs = saved(docs.withColumn(row, F.monotonically_increasing_id()))  # written, so that every pass sees the same numbers
    parts = []
    for n in range(1, portions):
        found = _search(_portion(windows, portions, n))(F.col(text), _no_hits()).alias("found")
        parts.append(saved(docs.select(row, found).filter(F.size("found.spans") > 0)))
        del found  # holds its portion
    spans, items = (F.flatten(F.collect_list(f"found.{x}")).alias(x) for x in ("spans", "items"))
    earlier = reduce(DataFrame.union, parts).groupBy(row).agg(F.struct(F.lit(0).cast("long").alias("n_words"), spans, items).alias(name))
    last = _search(_portion(windows, portions, 0))(F.col(text), F.coalesce(F.col(name), _no_hits()))
    return docs.join(earlier, row, "left").withColumn(name, last).drop(row)


def _portion(windows: DataFrame, portions: int, n: int) -> dict:
    rows = windows.filter(F.pmod(F.xxhash64("words"), F.lit(portions)) == n).collect()
    return {tuple(bytes(r["words"]).split(b" ")): r["items"] for r in rows}


def _search(patterns: dict):
    by_length = defaultdict(dict)
    for p, items in patterns.items():
        by_length[len(p)][p] = items

    @F.arrow_udf("struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>>")
    def search(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        searches = [WordSearch(p) for p in by_length.values()]
        for texts, before in columns:
            out = []
            for value, earlier in zip(texts, before):
                words = words_of(value.as_py())
                known = earlier.as_py()
                spans, items = [(s["start"], s["end"]) for s in known["spans"]], set(known["items"])
                for s in searches:
                    for start, owners in s.find(words):
                        spans.append((start, start + s.length))
                        items.update(owners)
                out.append({"n_words": len(words), "spans": _merged(spans), "items": sorted(items)})
            yield pa.array(out, pa.struct([
                ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ("items", pa.list_(pa.string()))]))

    return search


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def hit_words(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """Whether benchmark passages make up a twentieth of the words or more."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      patterns_per_pass: int = PATTERNS_PER_PASS) -> DataFrame:
    """``docs`` without the rows that benchmark passages contaminate, with all their columns."""
    name = free_name(docs, "found")
    hits = _with_hits(docs, benchmark_windows(benchmark), text, name, patterns_per_pass)
    return hits.filter(~is_contaminated(F.col(name)["n_words"], hit_words(F.col(name)["spans"]))).select(*docs.columns)


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is taken from the benchmark, and from which items."""
    found = benchmark_hits(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    hits = found.withColumn("n_hit", hit_words(F.col("spans")))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))
