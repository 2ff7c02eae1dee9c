"""Find stretches of text that repeat themselves, like a loop of the same phrase, and collapse them.

The suffixes of a text are put in order, with the number of words that each
shares with the next.  Starting with the longest shared beginnings, suffixes are
united into classes, each an ordered set of positions.  Two positions that
become neighbours in such a set, no further apart than the words they share,
belong to a run whose period is their distance.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a run has at least.
LEAST_WORDS = 12
#: Text bytes that are searched at once; a longer text is searched alone.
SLICE_BYTES = 2_000_000
#: Positions that one block of an ordered set holds at most.
BLOCK = 2048
RUNS = "array<struct<start:long,length:long,period:long>>"


class _Positions:
    """An ordered set of positions, in blocks so that adding one moves few others."""

    def __init__(self, first: int):
        self.blocks, self.size = [[first]], 1

    def __iter__(self) -> Iterator[int]:
        return (x for block in self.blocks for x in block)

    def add(self, x: int) -> tuple[int, int]:
        """Add ``x``; returns the positions before and after it, -1 where there is none."""
        at = max(0, bisect_right(self.blocks, x, key=itemgetter(0)) - 1)
        block = self.blocks[at]
        place = bisect_right(block, x)
        before = block[place - 1] if place else -1
        after = block[place] if place < len(block) else self.blocks[at + 1][0] if at + 1 < len(self.blocks) else -1
        insort(block, x)
        self.size += 1
        if len(block) > BLOCK:
            self.blocks[at:at + 1] = [block[:BLOCK // 2], block[BLOCK // 2:]]
        return before, after


def _suffix_levels(codes: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    ``codes`` are the words of several texts, no code in two of them; ``ends``
    has the end of each word's text.  One more rank, -1, stands for the place after the last word.
    """
    n, active, step = len(codes), np.arange(len(codes)), 1
    rank, key = np.zeros(n + 1, np.int64), codes.astype(np.int64)
    rank[n] = -1
    levels = []
    while True:
        order = np.argsort(rank[active] * (int(key.max(initial=0)) + 1) + key, kind="stable")
        active, key = active[order], key[order]
        old, index = rank[active], np.arange(len(active))
        outer = np.append(True, old[1:] != old[:-1])[:len(active)]
        inner = outer | np.append(True, key[1:] != key[:-1])[:len(active)]
        first = np.maximum.accumulate(np.where(inner, index, 0))
        rank[active] = old + first - np.maximum.accumulate(np.where(outer, index, 0))
        levels.append(rank.astype(np.int32))
        alone = inner & np.append(inner[1:], True)[:len(active)]
        active = active[~alone]
        if not len(active):
            return levels
        ahead = np.minimum(active + step, n)
        key = np.where(active + step < ends[active], rank[ahead] + 1, 0)
        step *= 2


def _neighbour_suffixes(levels: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes next to each other in order that share ``least`` words or more, and how many; most shared words first."""
    order = np.argsort(levels[-1][:-1])
    left, right = order[:-1], order[1:]
    x, y = left.copy(), right.copy()
    for k in reversed(range(len(levels))):
        same = levels[k][x] == levels[k][y]
        x[same] += 1 << k
        y[same] += 1 << k
    shared = x - left
    some = np.flatnonzero(shared >= least)
    some = some[np.argsort(-shared[some], kind="stable")]
    return left[some], right[some], shared[some]


def _seeds(left: np.ndarray, right: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Rows (position, distance, shared words) of positions that become neighbours no further apart than they share words."""
    parent: dict[int, int] = {}
    classes: dict[int, _Positions] = {}
    found = []

    def root(x: int) -> int:
        if x not in parent:
            parent[x], classes[x] = x, _Positions(x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b, words in zip(left.tolist(), right.tolist(), shared.tolist()):
        a, b = root(a), root(b)
        if classes[a].size < classes[b].size:
            a, b = b, a
        parent[b] = a
        large, small = classes[a], [*classes.pop(b)]
        last = -1
        for x, following in zip(small, [*small[1:], float("inf")]):
            before, after = large.add(x)
            if before != last and x - before <= words:
                found.append((before, x - before, words))
            if x < after < following and after - x <= words:
                found.append((x, after - x, words))
            last = x
    return np.array(found, np.int64).reshape(-1, 3)


def _word_codes(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, equal for equal words of one text only, and the number of words of each text."""
    sizes = np.array([len(own) for own in words], np.int64)
    flat = np.empty(int(sizes.sum()), object)
    flat[:] = [w for own in words for w in own]
    codes, known = pd.factorize(flat)
    return codes + np.repeat(np.arange(len(words)), sizes) * max(1, len(known)), sizes


def _may_repeat(codes: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
    """Numbers of the texts in which ``least`` words in a row seem to occur twice."""
    n = len(codes) - least + 1
    if n < 2:
        return np.zeros(0, np.int64)
    mix = np.random.default_rng(7).integers(1, 2**63, least, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    rolled = np.zeros(n, np.uint64)
    for i in range(least):
        rolled += codes[i:i + n].astype(np.uint64) * mix[i]
    order = np.argsort(rolled)
    twice = order[1:][rolled[order[1:]] == rolled[order[:-1]]]
    return np.unique(np.repeat(np.arange(len(sizes)), sizes)[twice])


def text_runs(words: list[list[bytes]], least_words: int = LEAST_WORDS) -> dict[int, np.ndarray]:
    """The runs of each text that has any, by the text's number: rows (start, length, period) in that order.

    A run is a stretch of at least ``least_words`` words and two periods whose
    words repeat after its smallest period, and which no word beside it extends.
    """
    least = max(1, (least_words + 1) // 2)  # a run's first and second period share that many words at least
    codes, sizes = _word_codes(words)
    some = _may_repeat(codes, sizes, least)
    if not len(some):
        return {}
    begins = np.cumsum(sizes) - sizes
    codes = np.concatenate([codes[begins[i]:begins[i] + sizes[i]] for i in some])
    ends = np.cumsum(sizes[some])
    starts = ends - sizes[some]
    seeds = _seeds(*_neighbour_suffixes(_suffix_levels(codes, np.repeat(ends, sizes[some])), least))
    text = np.searchsorted(ends, seeds[:, 0], side="right")
    at, period, shared = seeds.T
    first = (at == starts[text]) | (codes[at - 1] != codes[at + period - 1])  # no word before it extends the run
    whole = first & (period + shared >= least_words)
    runs = np.stack([at - starts[text], period + shared, period], axis=1)[whole]
    text = text[whole]
    order = np.lexsort((runs[:, 2], runs[:, 0], text))
    runs, text = runs[order], text[order]
    found, begin = np.unique(text, return_index=True)
    return {int(some[i]): part for i, part in zip(found, np.split(runs, begin[1:]))}


def _collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that a run repeats."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Every run of repeated words in each text, and the text without the repetitions.

    Returns key, runs (array of start, length and period in words, by start and
    then period) and collapsed (the words that no run repeats, joined by one
    space), one row for each input row.  Words are parted by ASCII white space
    and compared exactly.  A null or empty text has no runs and collapses to an
    empty one.  Repeated rows and null keys are treated like any other; other columns are ignored.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < batch.num_rows:
                before = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES)))
                rows = batch.slice(start, stop - start)
                start = stop
                words = [(t or "").encode().split() for t in rows.column(1).to_pylist()]
                found = text_runs(words, least_words)
                listed = [[dict(zip(("start", "length", "period"), r)) for r in found[i].tolist()] if i in found else []
                          for i in range(len(words))]
                kept = [b" ".join(_collapsed(own, found[i]) if i in found else own) for i, own in enumerate(words)]
                yield pa.record_batch([rows.column(0), pa.array(listed, runs_type), pa.array(kept, pa.binary()).cast(pa.string())],
                                      ["key", "runs", "collapsed"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(
        search, f"key {kind}, runs {RUNS}, collapsed string").withColumnRenamed("key", key)


def run_summary(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the collapsed text, from :func:`find_runs`.

    Of runs of equal length the one that starts first is reported, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("fine"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    ended = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(key, F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), ended.alias("lines"), "collapsed").select(
        key, "n_runs", (-F.col("top.back")).alias("start"), F.col("top.length").alias("length"), (-F.col("top.fine")).alias("period"),
        F.floor(F.col("top.length") * 1000 / -F.col("top.fine")).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
