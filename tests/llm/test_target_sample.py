import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from dropload.llm import target_sample
from dropload.llm.target_sample import highest, resample
from tests.llm.texts import ODD, documents, prose

WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")


def features(text, longest):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(texts, target, percent, longest):
    docs = [features(t, longest) for t in texts]
    s, t = Counter(b for _, own in docs for b in own), Counter(b for text in target for b in features(text, longest)[1])
    whole, wanted = s.total() + 10_000, t.total() + 10_000
    rows = []
    for i, (n, own) in enumerate(docs):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * whole / ((s[b] + 1) * wanted))) for b in own)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    eligible = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(eligible[:percent * len(eligible) // 100], 1)}
    return {r[0]: (*r[1:4], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("percent,longest", [(10, 1), (35, 2), (0, 1), (100, 3)])
def test_draw_equals_a_plain_version(spark, percent, longest):
    texts = [prose(i, 10 + i % 40, "ka lo mi ten" if i % 3 else "SUR ev Ód pra") for i in range(400)] + ODD
    target = [prose(1000 + i, 60, "sur ev ód") for i in range(20)] + [None]
    got = resample(documents(spark, texts).repartition(4), documents(spark, target), percent, longest=longest).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == plain(texts, target, percent, longest)


def test_likeness_decides_and_odd_tables_pass(spark):
    texts = [prose(i, 50, "ka lo mi" if i % 10 else "sur ev od") for i in range(200)]
    like = documents(spark, [prose(999, 500, "sur ev od")])
    drawn = {r["doc_id"] for r in resample(documents(spark, texts), like).collect() if r["rank"]}
    assert drawn == set(range(0, 200, 10))
    assert resample(documents(spark, []), like).count() == 0
    assert resample(documents(spark, texts), documents(spark, [])).filter("rank is not null").count() == 20


@pytest.mark.parametrize("accuracy", [10_000, 5])
def test_cutoff_among_ties(spark, monkeypatch, accuracy):
    monkeypatch.setattr(target_sample, "ACCURACY", accuracy)  # a coarse sketch must widen its bracket
    rng = random.Random(1)
    rows = [(rng.choice([1, 2, 2, 2, 5, 9]), rng.choice([None, 1, 2, 3]), i) for i in range(500)]
    table = spark.createDataFrame(rows, "score long, key long, row long").cache()
    order = sorted(rows, key=lambda r: (-r[0], r[1] is not None, r[1] or 0, r[2]))
    for wanted in (1, 77, 250, 499, 500):
        assert {tuple(r) for r in highest(table, "score", ["key", "row"], wanted).collect()} == set(order[:wanted])
