import numpy as np

from dropload.llm.quality import keep_good, learn_quality, score_quality
from tests.llm.texts import ODD, documents, prose


def junk(i: int) -> str:
    words = prose(i, 80).split()
    return [" ".join(w + "%%%" for w in words), " ".join([words[0]] * 60), " | ".join(words), "!! ".join(words).upper()][i % 4]


def test_learns_from_good_texts_only(spark):
    good = [prose(i, 40 + i % 60).capitalize() + "." for i in range(500)]
    bad = [junk(i) for i in range(100)]
    docs = documents(spark, good + bad)
    model = learn_quality(docs, docs.filter("doc_id < 250").select("doc_id"))
    assert 0.7 < model.prior < 0.95
    fresh = documents(spark, [prose(5000 + i, 70).capitalize() + "." for i in range(200)] + [junk(5000 + i) for i in range(80)])
    score = np.array([r[0] for r in fresh.orderBy("doc_id").select(score_quality(model)("text")).collect()])
    assert (score[:200] >= 0.3).mean() > 0.95 and (score[200:] < 0.3).mean() > 0.9
    odd = documents(spark, ODD)
    assert all(0 <= r[0] <= 1 for r in odd.select(score_quality(model)("text")).collect())
    assert keep_good(odd, model).columns == odd.columns


def test_share_of_good_text_is_that_of_all_documents(spark):
    # The damaged texts are made up for the test.
    docs = documents(spark, [prose(i, 40 + i % 60) for i in range(400)] + [junk(i) for i in range(200)])
    trusted = docs.filter("doc_id < 50").select("doc_id")
    assert learn_quality(docs, trusted, sample_docs=50).prior == learn_quality(docs, trusted).prior


def test_without_trusted_texts_every_score_is_one_half(spark):
    docs = documents(spark, ["a text", None])
    model = learn_quality(docs, docs.limit(0).select("doc_id"))
    assert [r[0] for r in docs.select(score_quality(model)("text")).collect()] == [0.5, 0.5]
