"""Operators that keep all columns do so whatever these are called."""

from __future__ import annotations

from eventide.llm import contamination, languages, pseudonyms, repeats, simhash

HELPERS = ["found", "_found", "text_hash", "key", "cuts", "both", "pattern", "Changed", "row", "kept_", "id"]


def test_input_columns_survive(spark):
    rows = [(i, text, *range(len(HELPERS))) for i, text in enumerate(
        ["the cat went to the old house with a dog " * 5, None, "a card of a@b.example and more words " * 20])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, " + ", ".join(f"`{h}` int" for h in HELPERS))
    items = spark.createDataFrame([(1, "nothing in common")], "item_id int, text string")
    for out in (languages.keep_clear_languages(docs, {"en": b"the cat went home", "de": b"der hund ging heim"}, narrow=0),
                contamination.drop_contaminated(docs, items), simhash.keep_one_of_each(docs),
                pseudonyms.pseudonymise(docs, "made up"), repeats.remove_repeats(docs).drop("kept", "removed")):
        assert out.columns == docs.columns
        got = out.collect()
        assert got and all(tuple(r)[2:] == tuple(range(len(HELPERS))) for r in got)
