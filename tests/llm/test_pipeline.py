"""Pipeline stages on rows whose ids are missing or repeat."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import jobs

SCHEMA = "doc_id long, text string, lang string"


def words(start: int) -> str:
    return " ".join(f"w{n * n}" for n in range(start, start + 40))


@pytest.fixture()
def docs(spark):
    rows = [(None, words(0), "en"), (None, words(100), "en"), (1, words(200), "en"), (1, words(200), "en")]
    return spark.createDataFrame([*rows, (2, words(300), "en"), (2, words(400), "en"), (3, words(300), "en")], SCHEMA)


@pytest.mark.parametrize(("stage", "id_of_copy"), [("drop_exact_copies", 3), ("drop_near_copies", 2)])
def test_one_row_of_each_text_stays(spark, docs, stage, id_of_copy):
    found = getattr(corpus_pipeline, stage)(spark, docs, "")
    want = [(None, words(0)), (None, words(100)), (1, words(200)), (id_of_copy, words(300)), (2, words(400))]
    assert found.columns == docs.columns and Counter((r.doc_id, r.text) for r in found.collect()) == Counter(want)


def test_mixing_keeps_every_row_at_rate_one(spark, docs, monkeypatch):
    unlabelled = spark.createDataFrame([], "doc_id long, domain string")
    monkeypatch.setattr(jobs, "quality_labels", lambda spark, source_dir: unlabelled)
    found = corpus_pipeline.mix_by_quality(spark, docs, "")
    assert Counter(found.collect()) == Counter(docs.collect())


def test_columns_named_like_those_of_a_stage_stay(spark, docs, monkeypatch):
    unlabelled = spark.createDataFrame([], "doc_id long, domain string")
    monkeypatch.setattr(jobs, "quality_labels", lambda spark, source_dir: unlabelled)
    docs = docs.withColumns({name: F.col("doc_id") for name in ("row_key", "copy", "kept", "member_of", "tokens", "rate")})
    for stage in corpus_pipeline.STAGES[:-1]:
        docs = stage[1](spark, docs, "")
        assert len(docs.columns) == 9 and {r.row_key for r in docs.collect()} == {None, 1, 2, 3}


def test_whole_pipeline_packs_every_kept_document(spark, data_root):
    source = f"{data_root}/sf0.001"
    packed = corpus_pipeline.run(spark, source)
    totals = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert totals.where("n > 2048 or n <> end").count() == 0
    ids = jobs.read_table(spark, source, "documents").select("doc_id")
    assert packed.join(ids, "doc_id", "left_anti").count() == 0
    assert packed.select("doc_id").distinct().count() > 0.5 * ids.count()


def test_unlabelled_texts_keep_their_place(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !?", None), (3, None, None), (4, "é", None)], SCHEMA)
    found = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in found.collect()) == [1, 4]
