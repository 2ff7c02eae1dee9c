import numpy as np
from pyspark.sql import functions as F

from dropload.llm.toxicity import label_model, learn_toxicity, score_toxicity
from tests.llm.texts import ODD, documents, prose


def rude(i: int) -> str:
    """Made up for the test: invented prose with invented insults that all begin with ``grulb``."""
    words = prose(i, 60).split()
    for at in (5, 20, 40):
        words[at] = "grulb" + ["ka", "lo", "mi", "ten"][(i + at) % 4]
    return " ".join(words)


def test_finds_unseen_toxic_texts(spark):
    texts = [rude(i) if i % 8 == 0 else prose(i, 60) for i in range(800)]
    docs = documents(spark, texts)
    model = learn_toxicity(docs, docs.withColumn("toxic", (F.col("doc_id") % 8 == 0).cast("int")))
    fresh = documents(spark, [rude(9000 + i) for i in range(50)] + [prose(9000 + i, 60) for i in range(200)] + ["such a stupid idiot"] + ODD)
    score = np.array([r[0] for r in fresh.orderBy("doc_id").select(score_toxicity(model)("text")).collect()])
    assert (score[:50] >= 0.5).all() and (score[50:250] < 0.5).all() and score[250] >= 0.5
    assert (score[251:] < 0.5).all()


def test_signs_that_are_rare_in_the_corpus_count(spark):
    # made up for the test: ten invented insults, each in many reviewed texts but in one of 4,000 others
    insults = "grulb snarv blick drozz whumf jexit quorp fyxen thrub zibbo".split()
    toxic = lambda i: f"{prose(i, 30)} {insults[i % 10]} {prose(i + 50_000, 30)}"
    reviewed = documents(spark, [toxic(i) if i < 150 else prose(i, 60) for i in range(600)])
    docs = documents(spark, [toxic(1000 + i) if i < 10 else prose(1000 + i, 60) for i in range(4000)])
    model = learn_toxicity(docs, reviewed.withColumn("toxic", (F.col("doc_id") < 150).cast("int")), sample_docs=600)
    fresh = documents(spark, [toxic(9000 + i) if i < 20 else prose(9000 + i, 60) for i in range(200)])
    score = np.array([r[0] for r in fresh.orderBy("doc_id").select(score_toxicity(model)("text")).collect()])
    assert (score[:20] >= 0.5).all() and (score[20:] < 0.5).all()


def test_without_any_rows_insults_still_count(spark):
    none = documents(spark, [])
    model = learn_toxicity(none, none.withColumn("toxic", F.lit(1)))
    rows = documents(spark, ["a pathetic loser", "a fine day"]).select(score_toxicity(model)("text").alias("s")).collect()
    assert rows[0]["s"] > 0.5 > rows[1]["s"]


def test_repeated_voters_share_one_vote():
    rng = np.random.default_rng(2)
    truth = rng.random(20_000) < 0.1
    fire = lambda hit, alarm: np.where(truth, rng.random(truth.size) < hit, rng.random(truth.size) < alarm)
    good, other, weak = fire(0.8, 0.01), fire(0.7, 0.01), fire(0.5, 0.1)
    votes = np.column_stack([good, other, weak, weak, weak]).astype(float)
    distinct, place, times = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    toxic = label_model(distinct, times.astype(float))[place.ravel()] >= 0.5
    assert (toxic == truth).mean() > 0.96
