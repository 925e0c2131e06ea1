"""The operators applied to whole stored tables, one function (spark, root) each."""

from __future__ import annotations

import functools
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    contamination, languages, neighbours, periodicity, pieces, prefix_trie, pseudonyms, repeats, shards,
    simhash, token_counts, url_rules, warc)
from eventide.session import state_path
from eventide.sources.tables import read_table


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file in a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text again."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", pieces.encode_and_verify(
        spark, F.col("text"), vocabulary("piece_bpe_32k.model", tokenizer_dir)).alias("found"))
    return found.select("doc_id", F.coalesce(F.size("found.piece_ids"), F.lit(0)).alias("n_pieces"),
                        "found.piece_ids", F.col("found.same").alias("round_trip"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    n = token_counts.token_counts(spark, F.col("text"), vocabulary("byte_bpe_50k.json", tokenizer_dir).decode())
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       n.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > 512)


#: Rules of a crawl that keeps English pages of two domains: host, path, verdict.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the url rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, root, "pages", ["page_id", "url"]), rules).drop("url")


def _held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by their id, that no language is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"]).withColumn("held_out", _held_out(F.col("doc_id")))
    found = languages.language(spark, F.col("text"), languages.learn_languages(docs.where("not held_out")))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
        (F.col("found.score") < languages.NARROW).alias("narrow"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = contamination.find_benchmark(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))
    items = F.col("found.item_ids")
    return found.select(
        "doc_id", "found.n_words", F.size("found.hit_words").cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("found")).alias("contaminated"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in random order over sixteen shards of equal row counts."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    text = F.coalesce("text", F.lit(""))
    return shards.shuffled_shards(docs, 16).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


@functools.cache
def _own_key() -> str:
    return secrets.token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the session setting ``spark.eventide.pseudonymKey``.

    Without the setting a random key is drawn, which links equal values within
    one application and nobody can undo afterwards.
    """
    return spark.conf.get("spark.eventide.pseudonymKey", None) or _own_key()


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark), count_col="n_replaced")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and what is left.

    ``text`` is the rest as text; where a passage began or ended inside a
    character, a replacement character stands for its remaining bytes.
    """
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeats.remove_repeats(docs).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the one with most repetitions, and digests of all.

    ``docs`` has ``doc_id`` and ``text``.  Among equally strong runs the first
    counts, then the one of the shorter period; without a run its columns are null.
    """
    found = docs.select("doc_id", periodicity.periodic_runs(docs.sparkSession, F.col("text")).alias("found"))
    runs = F.col("found.runs")
    best = F.reduce(runs, F.get(runs, F.lit(0)), lambda a, b: F.when(
        b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    return (found.withColumns({"best": best, "lines": F.transform(runs, lambda r: F.concat(line(r), F.lit("\n")))})
            .select("doc_id", F.size(runs).cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
                    F.sha2("found.kept", 256).alias("collapsed_sha256")))


def shared_conversation_starts(conversations: DataFrame) -> DataFrame:
    """The tree of first turns that conversations share, with what storing each once would save."""
    return prefix_trie.prefix_trie(conversations).withColumnRenamed("saved_bytes", "saved_tokens")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Store all pages as web archives, equal payloads once, and list the records read back."""
    warc.register(spark)
    path = state_path(spark, "llm", "archives", fresh=True)
    name = lambda page: F.concat(F.lit("urn:page:"), page.cast("string"))
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    records = pages.select(name(F.col("page_id")).alias("record_id"), "page_id", F.col("url").alias("target_uri"),
                           F.col("html").cast("binary").alias("payload"))
    (warc.with_revisits(records, F.col("page_id")).select("record_id", "target_uri", "payload", "refers_to")
     .write.format("warc").mode("append").save(path))
    columns = "record_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"
    back = spark.read.format("warc").schema(columns).load(path).where(F.col("record_type").isin("response", "revisit"))
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return back.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       page("refers_to").alias("refers_to"))
