"""Find credentials in texts: by fixed patterns, and by formats learned from what the patterns find.

Credentials that the patterns find are labelled with their kind.  From those of
each kind a probabilistic automaton is inferred: a prefix tree of all of them,
whose states are merged as long as the signs that follow are distributed alike.
Every other long token is then scored by how much likelier it is under one of
these formats than under an automaton of ordinary tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.llm.tables import read_table, saved

#: Fixed patterns with the least length of what they find; the first one's value is its second group.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGN, LEAST_ACCESS = 6, 20
KINDS = ["assign", "access", "hex", "format"]
#: One of these is in every text that has an assignment.
NAMES = ["password", "passwd", "secret", "token", "api"]

#: Tokens that may be credentials of a learned format: 16 signs or more, with up to two signs of padding.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{16,}={0,2}")
SIGNS = 66
#: Distinct credentials of each kind, and ordinary tokens, that automata are inferred from at most, about, and their longest.
SAMPLE_TOKENS, LONGEST_LEARNED = 2000, 256
#: Fewer labelled credentials of a kind than this teach no format.
LEAST_LEARNED = 20
#: How sure a difference between two states must be to keep them apart (0.05: 95 %).
DOUBT = 0.05
#: Bits by which a format must explain a token better than the automaton of ordinary tokens does.
MARGIN_BITS = 10.0
#: A token may take so many times the bits per sign that 98 of 100 labelled credentials stay below.
SLACK = 1.15


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, number of the kind, end, value) of what the fixed patterns find, in that order."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGN]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def other_tokens(text: str, spans: list[tuple[int, int, int, str]]) -> Iterator[tuple[int, str]]:
    """(start, token) of every candidate that no span touches, without the dots and dashes around it."""
    at, reached = 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            reached = max(reached, spans[at][2])
            at += 1
        if reached <= m.start():
            token = m[0].lstrip("./-")
            start = m.end() - len(token)
            token = token.rstrip("./-")
            if len(token) >= 16:
                yield start, token


@dataclass
class Automaton:
    """States with their visits, ends and, by sign, the next state and how often it was taken."""

    visits: list[int] = field(default_factory=lambda: [0])
    ends: list[int] = field(default_factory=lambda: [0])
    steps: list[dict[str, list[int]]] = field(default_factory=lambda: [{}])

    def bits(self, token: str) -> float:
        """How many bits the token takes: little for what the automaton expects."""
        state, total = 0, 0.0
        for at, sign in enumerate(token):
            step = self.steps[state].get(sign)
            total -= math.log2(((step[1] if step else 0) + 1 / SIGNS) / (self.visits[state] + 1 + 1 / SIGNS))
            if step is None:  # what follows an unforeseen sign is as likely as any
                return total + (len(token) - at - 1) * math.log2(SIGNS)
            state = step[0]
        return total - math.log2((self.ends[state] + 1 / SIGNS) / (self.visits[state] + 1 + 1 / SIGNS))


def _prefix_tree(tokens: list[str]) -> Automaton:
    tree = Automaton()
    for token in tokens:
        state = 0
        tree.visits[0] += 1
        for sign in token:
            step = tree.steps[state].setdefault(sign, [len(tree.steps), 0])
            if step[0] == len(tree.steps):
                tree.visits.append(0)
                tree.ends.append(0)
                tree.steps.append({})
            step[1] += 1
            state = step[0]
            tree.visits[state] += 1
        tree.ends[state] += 1
    return tree


def _alike(tree: Automaton, kept: int, other: int) -> bool:
    """Whether no sign or end after ``kept`` and ``other`` differs in frequency by more than chance allows (Hoeffding's bound)."""
    doubt, todo = math.sqrt(0.5 * math.log(2 / DOUBT)), [(kept, other)]
    while todo:
        a, b = todo.pop()
        n, m = tree.visits[a], tree.visits[b]
        allowed = doubt * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        if allowed >= 1 or m < 2:  # too few visits to tell anything here or below
            continue
        if abs(tree.ends[a] / n - tree.ends[b] / m) > allowed:
            return False
        mine, theirs = tree.steps[a], tree.steps[b]
        for sign in mine.keys() | theirs.keys():
            x, y = mine.get(sign), theirs.get(sign)
            if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > allowed:
                return False
            if x and y:
                todo.append((x[0], y[0]))
    return True


def _merge(tree: Automaton, kept: int, other: int) -> None:
    """Add the subtree of ``other`` to what follows ``kept``."""
    todo = [(kept, other)]
    while todo:
        a, b = todo.pop()
        tree.visits[a] += tree.visits[b]
        tree.ends[a] += tree.ends[b]
        for sign, (state, times) in tree.steps[b].items():
            if step := tree.steps[a].get(sign):
                step[1] += times
                todo.append((step[0], state))
            else:
                tree.steps[a][sign] = [state, times]


def infer_automaton(tokens: list[str]) -> Automaton:
    """Merge the states of the tokens' prefix tree that are alike, the most visited first."""
    tree, final = _prefix_tree(sorted(tokens)), [0]
    while True:
        settled = set(final)
        open_steps = [(-tree.visits[step[0]], state, sign) for state in final for sign, step in tree.steps[state].items() if step[0] not in settled]
        if not open_steps:
            break
        _, state, sign = min(open_steps)
        step = tree.steps[state][sign]
        match = next((kept for kept in final if _alike(tree, kept, step[0])), None)
        if match is None:
            final.append(step[0])
        else:
            other, step[0] = step[0], match
            _merge(tree, match, other)
    number = {state: i for i, state in enumerate(final)}
    return Automaton([tree.visits[s] for s in final], [tree.ends[s] for s in final],
                     [{sign: [number[to], n] for sign, (to, n) in tree.steps[s].items()} for s in final])


@dataclass
class SecretFormats:
    """Automata of credentials, each with the most bits a sign may take, and the automaton of ordinary tokens."""

    formats: list[tuple[Automaton, float]]
    ordinary: Automaton

    def gain(self, token: str) -> float:
        """Bits by which the best format explains ``token`` better than ordinary tokens do; minus infinity if none fits."""
        fitting = [bits for automaton, most in self.formats if (bits := automaton.bits(token)) <= most * len(token)]
        return self.ordinary.bits(token) - min(fitting) if fitting else -math.inf


def learn_formats(docs: DataFrame, text: str = "text", sample: int = SAMPLE_TOKENS) -> SecretFormats:
    """Infer the formats of the credentials that the fixed patterns find in ``docs``.

    All texts are read; each automaton learns from about ``sample`` distinct tokens,
    chosen by hash, or all if there are fewer.  Kinds with too few credentials teach no format.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for value in batch.column(0):
                body = value.as_py() or ""
                spans = pattern_spans(body)
                found |= {(kind, token) for _, kind, _, token in spans if len(token) <= LONGEST_LEARNED}
                found |= {(len(KINDS), token) for _, token in other_tokens(body, spans) if len(token) <= LONGEST_LEARNED}
            kinds, values = zip(*found) if found else ((), ())
            yield pa.record_batch([pa.array(kinds, pa.int32()), pa.array(values, pa.string())], ["kind", "token"])

    known = saved(docs.select(F.col(text)).mapInArrow(tokens, "kind int, token string").distinct())
    totals = {r["kind"]: r["count"] for r in known.groupBy("kind").count().collect()}
    share = F.lit(1.0)
    for kind, n in totals.items():
        share = F.when(F.col("kind") == kind, min(1.0, sample / n)).otherwise(share)
    chosen: dict[int, list[str]] = {}
    for row in known.filter(F.pmod(F.xxhash64("token"), F.lit(1_000_003)) < share * 1_000_003).collect():
        chosen.setdefault(row["kind"], []).append(row["token"])
    formats = []
    for kind in range(len(KINDS)):
        if len(chosen.get(kind, [])) >= LEAST_LEARNED:
            automaton = infer_automaton(chosen[kind])
            bits = sorted(automaton.bits(t) / len(t) for t in chosen[kind])
            formats.append((automaton, SLACK * bits[int(0.98 * (len(bits) - 1))]))
    return SecretFormats(formats, infer_automaton(chosen.get(len(KINDS), [])))


def find_secrets(docs: DataFrame, formats: SecretFormats, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every credential in each text.

    Returns key and secrets, an array of kind, start, end (characters, end
    exclusive) and bits (what a learned format gains over ordinary tokens; null
    for the fixed patterns), by start and then kind, one row for each input row.
    Kinds are ``assign``, ``access`` and ``hex`` for the fixed patterns and
    ``format`` for learned formats, which only mark what no pattern touches.  A
    null or empty text has none.  Repeated rows and null keys are treated like
    any other; other columns are ignored.
    """
    kind_of_key = docs.select(key).schema[0].dataType.simpleString()
    secrets = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("bits", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column(1):
                body = value.as_py() or ""
                spans = pattern_spans(body)
                found = [(start, kind, end, None) for start, kind, end, _ in spans]
                if formats.formats:
                    for start, token in other_tokens(body, spans):
                        gain = formats.gain(token)
                        if gain >= MARGIN_BITS:
                            found.append((start, 3, start + len(token), gain))
                out.append([{"kind": KINDS[k], "start": s, "end": e, "bits": b} for s, k, e, b in sorted(found, key=lambda f: f[:3])])
            yield pa.record_batch([batch.column(0), pa.array(out, secrets)], ["key", "secrets"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(
        scan, f"key {kind_of_key}, secrets array<struct<kind:string,start:long,end:long,bits:double>>").withColumnRenamed("key", key)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: their number by pattern, where they are, and a digest of those that patterns find."""
    docs = read_table(spark, tables, "documents")
    found = find_secrets(docs, learn_formats(docs))
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "format")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"), number("format"))
