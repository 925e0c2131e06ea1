"""Language prediction on texts that were not learned from."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventide.llm.languages import keep_clear_languages, language, learn_languages
from eventide.llm.queries import document_languages
from tests.conftest import sf_dir


def test_held_out_accuracy(spark):
    found = document_languages(spark, sf_dir()).where("held_out")
    truth = spark.read.parquet(os.path.join(sf_dir(), "documents.parquet")).select("doc_id", "lang")
    right = found.join(truth, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_odd_texts(spark):
    rows = [("the cat and the dog went to the old house " * 3, "en", 1), ("der hund und die katze gehen in das haus " * 3, "de", 2),
            (None, "en", 3), ("1234 !?", None, 4), ("", "en", 5), ("é" * 100_000, None, 6)]
    docs = spark.createDataFrame(rows, "text string, lang string, score int")
    samples = learn_languages(docs)
    assert set(samples) == {"en", "de"}
    got = {r.score: r.found for r in docs.select("score", language(spark, F.col("text"), samples).alias("found")).collect()}
    assert [got[i].lang for i in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].score == 0
    kept = keep_clear_languages(docs, samples)
    assert kept.columns == docs.columns and {1, 2} <= {r.score for r in kept.collect()} <= {1, 2, 6}
    none = learn_languages(docs.limit(0))
    assert none == {} and docs.select(language(spark, F.col("text"), none)["lang"]).distinct().first()[0] == "und"


def test_copies_take_no_place_among_the_samples(spark):
    rows = [("the same words again " * 20, "en")] * 500 + [(f"text number {i} of many " * 20, "en") for i in range(50)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert learn_languages(docs) == learn_languages(docs.distinct())
