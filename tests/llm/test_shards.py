import zlib

import pytest

from dropload.llm.shards import assign_shards, write_shards
from tests.llm.texts import ODD, documents, prose


def test_sizes_are_near_equal_and_slots_gapless(spark):
    texts = [prose(i, i % 90) for i in range(900)] + ["the same text"] * 450 + ODD[:6]
    rows = assign_shards(documents(spark, texts), 16).toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(texts)))
    for r in rows.itertuples():
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(body) + 1, zlib.crc32(body))
    sizes = rows.groupby("shard")["size"].sum()
    assert sorted(sizes.index) == list(range(16))
    assert sizes.max() - sizes.min() <= 2 * rows["size"].max()
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


@pytest.mark.parametrize("texts", [[], [None], ["same"] * 40])
def test_few_or_equal_rows(spark, texts):
    docs = documents(spark, texts)
    rows = assign_shards(docs.withColumn("doc_id", docs["doc_id"] * 0), 4).toPandas()
    assert len(rows) == len(texts) and rows["shard"].between(0, 3).all()


def test_written_shards_keep_all_columns(spark, tmp_path):
    texts = [prose(i, 20) for i in range(60)]
    docs = documents(spark, texts).drop("shard").withColumnRenamed("score", "_slot").withColumnRenamed("lang", "slot")
    write_shards(docs, str(tmp_path / "out"), 4)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert {r["doc_id"]: r["text"] for r in back.collect()} == dict(enumerate(texts))
    assert {"slot", "_slot", "key", "shard"} <= set(back.columns)
