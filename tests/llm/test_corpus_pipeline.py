"""Stages of the corpus pipeline on made-up rows whose ids are null or repeated."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def words(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randint(0, 5000)}" for _ in range(n))


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_of_one_id_are_judged_each_by_their_text(spark, workdir, doc_id):
    good, bad, leaked = words(1), "too short", words(2)
    docs = spark.createDataFrame([(doc_id, good, "a"), (doc_id, bad, "a")], SCHEMA)
    assert [r.text for r in corpus_pipeline.drop_low_quality(spark, docs, workdir).collect()] == [good]
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.createDataFrame([(doc_id, good, "a"), (doc_id, leaked, "a")], SCHEMA)
    assert [r.text for r in corpus_pipeline.drop_contaminated(spark, docs, workdir).collect()] == [good]


def test_one_row_of_each_group_of_copies_stays(spark, workdir):
    texts = [words(i) for i in range(4)]
    docs = spark.createDataFrame([(None, texts[0], "a"), (5, texts[0], "a"), (3, texts[0], "a"), (3, texts[0], "a"), (3, texts[1], "a"),
                                  (None, texts[2], "a"), (None, texts[2], "a"), (None, texts[3], "a")], SCHEMA)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, workdir)
    assert left.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in left.collect()) == sorted(zip(texts, (3, 3, None, None), strict=True))
