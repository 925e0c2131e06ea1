"""Encodings against the model's own library, and the way back."""

from __future__ import annotations

import random

import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from eventide.llm.pieces import Pieces, decode, encode, encode_and_verify
from eventide.llm.queries import vocabulary


def test_ids_equal_the_library(spark):
    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(8)
    letters = "etaoin shrdlu'ABC 0129 .,!?\n\t éßñ中\U0001f600\x1c\x85 "
    texts = ["", " ", " " * 100, "a" * 5000, "aaaa aaa  aa", "mississippi", "<s> <0x0A> <unk>", None]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(500)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, ids int")
    found = docs.select("text", encode(spark, F.col("text"), model).alias("ids"))
    rows = found.withColumn("back", decode(spark, F.col("ids"), model)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == (None if r.text is None else library.encode(r.text)), r
        assert r.back == r.text


def test_encoding_and_verifying_in_one_step(spark):
    model = vocabulary("piece_bpe_32k.model")
    texts = ["some words, some more", "", None, "spaces  and\nlines ▁", "word " * 30_000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    rows = docs.select("n", encode_and_verify(spark, F.col("text"), model).alias("f"), encode(spark, F.col("text"), model).alias("ids"))
    for r in rows.collect():
        assert r.f.piece_ids == r.ids and r.f.same
    assert rows.where("n < 0").count() == 0


def test_words_remembered_are_bounded(monkeypatch):
    model = vocabulary("piece_bpe_32k.model")
    pieces = Pieces(model)
    monkeypatch.setattr("eventide.llm.pieces.REMEMBERED_CHARS", 500)
    monkeypatch.setattr("eventide.llm.pieces.LEARNED_CHARS", 100)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [f"text{i} of number {i * i} again" for i in range(200)]
    assert [i.tolist() for i in pieces.encode(pa.array(texts))] == library.encode(texts)
    assert len(pieces) < 40
