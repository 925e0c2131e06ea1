"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, root), where root is the folder of the stored
tables, and returns a DataFrame.  ``run`` writes what each stage returns to
the shared checkpoint folder and gives it to the next, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import contamination, languages, pieces, pseudonyms, simhash
from eventide.llm.queries import pseudonym_key, vocabulary
from eventide.llm.storage import stored
from eventide.sources.tables import read_table


def clear_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is clear."""
    return languages.keep_clear_languages(docs, languages.learn_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document, with its language and source."""
    ids = pieces.encode(spark, F.col("text"), vocabulary("piece_bpe_32k.model"))
    return docs.select("doc_id", "lang", "source", ids.alias("piece_ids"))


STAGES = [
    ("language", clear_language),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("pieces", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The encoded documents that pass all stages."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
