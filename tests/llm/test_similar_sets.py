import random

import pytest

from dropload.llm import similar_sets
from dropload.llm.similar_sets import keep_one_of_each, similar_texts
from tests.llm.texts import ODD, documents, prose


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(texts):
    sets, parent, links = [shingles(t) for t in texts], list(range(len(texts))), [0] * len(texts)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                parent[max(root(i), root(j))] = min(root(i), root(j))
                links[i] += 1
                links[j] += 1
    return {i: (len(s), root(i), links[i]) for i, s in enumerate(sets)}


def corpus():
    rng = random.Random(6)
    texts = [prose(i, rng.randint(1, 80)) for i in range(120)] + ODD + ["a b", "A\tB", "a b c"]
    passage = prose(77, 60)
    for group in range(8):  # near copies around the limit, and texts that share a passage
        base = prose(500 + group, 90).split()
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = f"w{rng.random()}"
            texts.append(" ".join(copy))
        texts += [f"{passage} {prose(900 + 10 * group + i, 60)}" for i in range(4)]
    return texts + texts[:10]


@pytest.mark.parametrize("block", [1_000_000, 800])
def test_components_and_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", block)
    texts = corpus()
    rows = similar_texts(documents(spark, texts).repartition(5)).collect()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in rows}
    assert got == brute(texts)


def test_one_of_each_group_stays(spark):
    text = prose(1, 50)
    docs = documents(spark, [text, text + " more", prose(2, 50), None, None, text])
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4]
    assert similar_texts(documents(spark, [])).count() == 0


def test_long_lists_are_compared_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", 4000)
    compared, sizes = similar_sets._partners, spark.sparkContext.accumulator(0)

    def counted(group):
        sizes.add(int(group["shingles"].map(len).sum() > 3 * 4000))
        return compared(group)

    monkeypatch.setattr(similar_sets, "_partners", counted)
    shared = prose(1, 174)  # 170 shingles in all texts and 30 in one: no two are similar
    texts = [f"{shared} {prose(100 + i, 30)}" for i in range(150)]
    assert {r["n_links"] for r in similar_texts(documents(spark, texts)).collect()} == {0}
    assert sizes.value == 0

def test_texts_of_one_vocabulary_are_hardly_compared(spark, monkeypatch):
    compared, rows = similar_sets._partners, spark.sparkContext.accumulator(0)

    def counted(group):
        rows.add(len(group))
        return compared(group)

    monkeypatch.setattr(similar_sets, "_partners", counted)
    rng, passages = random.Random(3), [prose(i, 40) for i in range(60)]  # nine in ten shingles are in other texts too
    texts = [" ".join(rng.sample(passages, 10)) for _ in range(300)]
    got = similar_texts(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in got} == brute(texts)
    assert rows.value < 20 * len(texts)
