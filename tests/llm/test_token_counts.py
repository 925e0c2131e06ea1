"""Token counts against the tokenizer's own library."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.token_counts import token_counts


def test_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    letters = "etaoin shrdlu'ABC 0129 .,!?\n\t éßñ中\U0001f600\x1c\x85 "
    texts = ["", "a", "<|endoftext|>", "x<|endoftext|> <|endoftext|>y", "it's they'll 'S", "a" * 3000, " \n \n ", "\x00\x01"]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 200))) for _ in range(300)]
    library = Tokenizer.from_file(path)
    want = {t: len(library.encode(t, add_special_tokens=False).ids) for t in texts}
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    with open(path, encoding="utf-8") as f:
        got = docs.select("text", token_counts(spark, F.col("text"), f.read()).alias("n")).collect()
    assert {r.text: r.n for r in got} == want | {None: 0}
