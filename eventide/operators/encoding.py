"""Feature encoders fitted on a table and reused: one-hot vocabularies, min-max scaling, TF-IDF with SVD.

A fitted encoder is a handful of numbers and category names (bounded by the
number of encoded columns and categories, not by the rows), kept as a small
table so new rows are encoded with exactly the fitted state.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_package


@dataclass
class Encoder:
    """Fitted min-max bounds per numeric column and sorted vocabularies per categorical column."""

    bounds: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    vocab: dict[str, list[str]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"bounds": self.bounds, "vocab": self.vocab}, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Encoder":
        d = json.loads(text)
        return Encoder({k: tuple(v) for k, v in d["bounds"].items()}, d["vocab"])


def fit_encoder(df: DataFrame, numeric: list[str], categorical: list[str]) -> Encoder:
    """Min and max of each numeric column and the sorted distinct values of each categorical one.

    Categories sort in binary text order; none is dropped.
    """
    enc = Encoder()
    if numeric:
        row = df.agg(*[F.min(c).alias(f"{c}__min") for c in numeric],
                     *[F.max(c).alias(f"{c}__max") for c in numeric]).first()
        enc.bounds = {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in numeric}
    for c in categorical:
        vals = df.where(F.col(c).isNotNull()).select(c).distinct().orderBy(c).collect()
        enc.vocab[c] = [r[0] for r in vals]
    return enc


def scaled(c: str, lo: float | None, hi: float | None) -> Column:
    """``(v - min) / (max - min)`` without clipping; 0 when the fitted column is constant."""
    if lo is None or hi is None or hi == lo:
        return F.when(F.col(c).isNotNull(), F.lit(0.0))
    return (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def one_hot(c: str, values: list[str], prefix: str | None = None) -> list[Column]:
    """One 0/1 double column per fitted value; an unseen value gives all zeros."""
    p = prefix if prefix is not None else f"{c}_"
    return [F.when(F.col(c) == v, 1.0).otherwise(0.0).alias(f"{p}{v}") for v in values]


def save_encoder(spark: SparkSession, enc: Encoder, path: str) -> None:
    from eventide.session import write_pointer
    write_pointer(spark, path, enc.to_json())


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    from eventide.session import read_pointer
    return Encoder.from_json(read_pointer(spark, path))


def tfidf(docs: DataFrame, key: str, text: Column, pattern: str = r"(?U)\b\w\w+\b") -> DataFrame:
    """L2-normalised TF-IDF weights per (document, term) with smoothed IDF ``ln((1+n)/(1+df)) + 1``.

    Tokens are lower-cased runs of two or more word characters; a null text
    counts as empty.  Everything is joins and aggregates over (doc, term).
    """
    toks = docs.select(key, F.explode(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))),
                                                          F.lit(pattern), 0)).alias("term"))
    tf = toks.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
    n = docs.select(F.count(F.lit(1))).scalar()
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    w = tf.join(df_, "term").withColumn("w", F.col("tf") * (F.log((1 + n) / (1 + F.col("df"))) + 1))
    norm = w.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    return w.join(norm, key).select(key, "term", (F.col("w") / F.col("_norm")).alias("weight"))


#: Numbers that a document's term weights are first projected to; one bit of a term's hash for each.
PROJECTED = 64


def projected(weights: DataFrame, key: str) -> DataFrame:
    """Each document's weights as PROJECTED numbers, whose distances are close to those of the weights.

    A number is the sum of the weights, each with the sign that one bit of its
    term's hash gives, so no vocabulary is built.
    """
    bit = lambda i: F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(1))
    sums = [F.sum(F.col("weight") * (1 - 2 * bit(i))) / PROJECTED ** 0.5 for i in range(PROJECTED)]
    return (weights.select(key, "weight", F.xxhash64("term").alias("hash")).groupBy(key)
            .agg(*[x.alias(f"p{i}") for i, x in enumerate(sums)])
            .select(key, F.array(*[f"p{i}" for i in range(PROJECTED)]).alias("point")))


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros((PROJECTED, PROJECTED))
    for pdf in batches:
        if len(pdf):
            points = np.stack(list(pdf["point"]))
            total += points.T @ points
    yield pd.DataFrame({"i": range(PROJECTED), "row": list(total)})


def svd_embedding(weights: DataFrame, key: str, k: int = 10, prefix: str = "txt_") -> DataFrame:
    """The ``k`` strongest components of each document's term weights.

    Documents are projected to a few dozen numbers, and the singular vectors
    come from the products of these, a matrix of fixed size; only that matrix
    reaches the driver.  Signs are fixed so that each component's largest
    coefficient is positive.
    """
    ship_package(weights.sparkSession)
    points = projected(weights, key).persist()
    rows = (points.select("point").mapInPandas(_products, "i int, row array<double>").groupBy("i")
            .agg(*[F.sum(F.col("row")[j]).alias(f"s{j}") for j in range(PROJECTED)]).orderBy("i").collect())
    gram = np.array([r[1:] for r in rows]) if rows else np.zeros((PROJECTED, PROJECTED))
    _, vectors = np.linalg.eigh(gram)
    strongest = vectors[:, ::-1][:, :k].T
    signs = np.sign([v[np.abs(v).argmax()] for v in strongest])
    dot = lambda v: F.reduce(F.zip_with("point", F.array(*map(F.lit, v.tolist())), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return points.select(key, *[dot(v * sign).alias(f"{prefix}{i}") for i, (v, sign) in enumerate(zip(strongest, signs))])
