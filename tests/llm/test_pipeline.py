"""The corpus pipeline over small tables, with the rows that each stage removes.

All texts and personal data are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(6)
    syllables = {"en": ["the", "ing", "tion", "and", "er"], "de": ["der", "sch", "ung", "ein", "ch"]}

    def text(lang, n=300):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(n))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 20)]
    item = text("en", 40)
    rows += [(100, rows[0][1], "en"), (101, "123 456", "en"), (102, None, None), (103, item + " " + text("en", 100), "en"),
             (104, text("en") + " call +1 (988) 555-2485", "en")]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r.piece_ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(40), 104}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs.limit(0), str(tmp_path))
        assert out.columns == docs.columns and out.count() == 0
    hidden = corpus_pipeline.without_personal_data(spark, docs, str(tmp_path)).where("doc_id = 104").first().text
    assert "555-2485" not in hidden and hidden.split(" call ")[0] == rows[-1][1].split(" call ")[0]
