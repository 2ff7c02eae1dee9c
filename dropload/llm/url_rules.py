"""Judge URLs by many wildcard rules at once with a bit-parallel automaton.

Rules are globs over a canonical address, ``.host/path``.  All globs are packed
side by side into the bits of a few machine words (extended Shift-And): one
shift, one mask and one self-loop mask per character advance every rule
together, so the cost of a URL hardly depends on the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ONE = np.uint64(1)


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``.

    ``host`` and ``path`` may hold wildcards: ``*`` is any run of characters but
    ``/``, ``**`` any run at all, and ``?`` one character but ``/``.
    """

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return f"{self.host}{self.path}"

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


#: The crawl's standing rules: where two fit, the longer one decides.
CRAWL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


class GlobAutomaton:
    """Finds the last of ``globs`` that matches each whole text.

    Bit 0 of a glob's field is its start; each literal or ``?`` takes one more
    bit, and a wildcard run is a self-loop on the bit before it.
    """

    def __init__(self, globs: list[str]):
        letters = sorted({c for g in globs for c in g if c not in "*?"} | {"/"})
        self.letters = np.array([ord(c) for c in letters], dtype=np.uint32)
        other = len(letters)  # stands for every character that no glob names
        steps, loops, starts, ends = [], [], [], []
        for g in globs:
            starts.append(len(steps))
            steps.append(set())
            loops.append(set())
            i = 0
            while i < len(g):
                if g[i] == "*":
                    run = len(g[i:]) - len(g[i:].lstrip("*"))
                    loops[-1] |= set(range(other + 1)) - (set() if run > 1 else {letters.index("/")})
                    i += run
                    continue
                some = set(range(other + 1)) - {letters.index("/")} if g[i] == "?" else {letters.index(g[i])}
                steps.append(some)
                loops.append(set())
                i += 1
            ends.append(len(steps) - 1)
        self.words = max(1, -(-len(steps) // 64))
        self.step = np.zeros((other + 1, self.words), np.uint64)
        self.loop = np.zeros((other + 1, self.words), np.uint64)
        for bit, (some, again) in enumerate(zip(steps, loops)):
            word, mask = bit // 64, ONE << np.uint64(bit % 64)
            for c in some:
                self.step[c, word] |= mask
            for c in again:
                self.loop[c, word] |= mask
        self.first = self._mask(starts)
        self.last = self._mask(ends)
        self.owner = np.full(self.words * 64, -1, np.int64)
        self.owner[ends] = np.arange(len(globs))

    def _mask(self, bits: list[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for b in bits:
            out[b // 64] |= ONE << np.uint64(b % 64)
        return out

    def last_match(self, texts: list[str]) -> np.ndarray:
        """For each text the index of the last glob that matches it, or -1."""
        found = np.full(len(texts), -1, np.int64)
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")  # texts that have ended are a tail that is cut off
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        place = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        classes = np.where(self.letters[place] == points, place, len(self.letters))
        begins = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        state = np.tile(self.first, (len(texts), 1))
        live = len(texts)
        for at in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-sizes[:live], -at, side="left"))
            c = classes[begins[:live] + at]
            now = state[:live]
            shifted = now << ONE
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (shifted & self.step[c]) | (now & self.loop[c])
        accepted = state & self.last
        for word in range(self.words):
            for half in (0, 32):
                bits = (accepted[:, word] >> np.uint64(half)) & np.uint64(0xFFFFFFFF)
                hit = bits > 0
                top = np.frexp(bits[hit].astype(np.float64))[1] - 1
                found[order[hit]] = self.owner[word * 64 + half + top]
        return found


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = CRAWL_RULES, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """Verdict of the longest fitting rule for each row's URL.

    Returns key, host, path, rule (text of the deciding rule, null when none
    fits) and verdict (``default`` when none fits), one row for each input row.
    A null URL or one without ``://`` has an empty host and path, which no rule
    fits.  Of rules with equally long text the later one wins.  Other columns of
    ``pages`` are ignored, whatever their names; repeated rows stay repeated.
    """
    ranked = sorted(rules, key=lambda r: len(r.text))
    automaton = GlobAutomaton([r.glob for r in ranked])
    names = np.array([r.text for r in ranked] + [None], dtype=object)
    verdicts = np.array([r.verdict for r in ranked] + [default], dtype=object)

    @F.pandas_udf("rule string, verdict string")
    def decide(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for host, path in parts:
            which = automaton.last_match(("." + host + path).tolist())
            yield pd.DataFrame({"rule": names[which], "verdict": verdicts[which]})

    parts = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = parts.select(key, "host", "path", decide("host", "path").alias("judged"))
    return judged.select(key, "host", "path", "judged.rule", "judged.verdict")


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Crawl verdict for every page's URL by the standing rules."""
    return judge_urls(read_table(spark, tables, "pages"))
