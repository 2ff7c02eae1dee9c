import random

import pytest

from dropload.llm import periodic_runs
from dropload.llm.periodic_runs import find_runs, run_summary
from tests.llm.texts import ODD, documents, prose


def brute(words, least=12):
    """All maximal stretches by trying every period; a stretch counts under its smallest one."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(least, 2 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + length for s, length, q in runs))


def looping_texts():
    rng = random.Random(3)
    texts = ["a " * 30, "a b " * 20, "a b a b a b a b a b a b c a b a b a b a b a b a b", "x\ty\nz " * 9 + "x y"]
    for i in range(250):  # few different words, so that runs overlap and nest
        texts.append(" ".join(rng.choices("ab" if i % 2 else "abc", k=rng.randint(0, 90))))
    for i in range(60):
        phrase = rng.choices("abcdef", k=rng.randint(1, 12)) * rng.randint(2, 9)
        for _ in range(rng.randint(0, 2)):
            phrase[rng.randrange(len(phrase))] = "x"
        texts.append(" ".join([*prose(i, 5).split(), *phrase, *phrase[:3], "end"]))
    return texts


@pytest.mark.parametrize("slice_bytes,block", [(2_000_000, 2048), (300, 4)])
def test_runs_equal_brute_force(spark, monkeypatch, slice_bytes, block):
    monkeypatch.setattr(periodic_runs, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(periodic_runs, "BLOCK", block)
    texts = looping_texts()
    for row in find_runs(documents(spark, texts).repartition(3)).collect():
        words = texts[row["doc_id"]].split()
        runs = brute(words)
        assert [tuple(r) for r in row["runs"]] == runs, texts[row["doc_id"]]
        assert row["collapsed"] == collapse(words, runs)


def test_odd_texts(spark):
    rows = {r["doc_id"]: r for r in run_summary(find_runs(documents(spark, ODD))).collect()}
    assert len(rows) == len(ODD)
    assert [rows[i]["n_runs"] for i in range(len(ODD))] == [0] * (len(ODD) - 1) + [1]
    last = rows[len(ODD) - 1]
    assert (last["start"], last["length"], last["period"], last["exponent_milli"]) == (0, 40_000, 1, 40_000_000)
    assert rows[0]["start"] is None and rows[0]["runs_sha256"] == rows[1]["collapsed_sha256"]
    assert find_runs(documents(spark, [])).count() == 0
