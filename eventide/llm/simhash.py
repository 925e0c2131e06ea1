"""Near-duplicate documents by SimHash fingerprints and Hamming-ball hashing.

Two fingerprints at most three bits apart always have a value between them
that is one flip from the one and at most two from the other.  Every
fingerprint emits the values around it, equal values meet in one shuffle, and
all that meet at a value are joined to one hub there: links grow with the
number of fingerprints, never with the square of a group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.storage import stored, unused
from eventide.llm.words import buffers, shingles, xxh64
from eventide.session import ship_package

#: Fingerprints link at this many differing bits or fewer; the ball hashing below is made for it.
MAX_BITS = 3

SINGLE = [1 << b for b in range(64)]
#: Of any three bits two lie in the same half of the word, so pairs within a half suffice.
PAIRS = [1 << a | 1 << b for half in (range(32), range(32, 64)) for a, b in combinations(half, 2)]


def majority_bits(texts: list[str | None], shingle: int) -> np.ndarray:
    """64-bit fingerprints: a bit is set if over half of a text's shingle hashes have it set."""
    out = []
    ones = np.uint64(0x0101010101010101)
    for part in buffers(texts):
        data, start, end, text = shingles(part, shingle)
        value = np.zeros(len(part), np.uint64)
        if len(text):
            hashes = xxh64(data, start, end)
            count = np.bincount(text, minlength=len(part))
            has = np.flatnonzero(count)
            begin = np.concatenate(([0], np.cumsum(count[has])[:-1]))
            # Eight byte-wide counters share a word, so runs are summed 255 hashes at a time.
            runs = np.flatnonzero((np.arange(len(text)) - np.repeat(begin, count[has])) % 255 == 0)
            first = np.searchsorted(runs, begin)
            for b in range(8):
                sums = np.add.reduceat((hashes >> np.uint64(b)) & ones, runs)
                bits = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
                major = (2 * bits > count[has][:, None]).astype(np.uint64)
                value[has] |= (major << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(b))).sum(
                    axis=1, dtype=np.uint64)
        out.append(value)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a long; null and empty texts give zero."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(majority_bits(texts.to_pylist(), shingle).view(np.int64))

    return simhash(text)


def _variants(points: DataFrame, masks: list[int], columns: dict[str, Column]) -> DataFrame:
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return (points.select("point", F.explode(F.lit(signed)).alias("mask"))
            .select("point", F.col("point").bitwiseXOR(F.col("mask")).alias("meets"),
                    *[c.alias(name) for name, c in columns.items()]))


def _sharing_a_half(points: DataFrame) -> DataFrame:
    """Fingerprints that may have a neighbour: one half of theirs is at most a bit from another's.

    Three differing bits leave at most one in one of the halves.  The test is
    exact in that it loses no link, and leaves out most isolated fingerprints
    before the large ball is emitted.
    """
    halves = points.select("point", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("point").bitwiseAND(0xFFFFFFFF).alias("half")),
        F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("point", 32).alias("half")))).alias("h"))
    around = halves.select("point", "h.side", "h.half", F.explode(F.lit([0, *SINGLE[:32]])).alias("mask")).select(
        "point", "side", F.col("half").bitwiseXOR(F.col("mask")).alias("key"), (F.col("mask") == 0).alias("own"))
    key = Window.partitionBy("side", "key")
    return (around.withColumn("met", (F.min("point").over(key) != F.max("point").over(key)) & F.max("own").over(key))
            .where("met").select("point").distinct())


def link_points(points: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``point`` at most three bits apart.

    Fingerprints that meet at a value get one link each, to a hub one flip or
    less from the value; whoever reaches one reaches all that it is near to.
    """
    near = stored(_sharing_a_half(points), "near-fingerprints")
    flips = F.bit_count("mask")
    around = _variants(near, [0, *SINGLE], {"flips": flips})
    odd = near.where(F.bit_count("point") % 2 == 1)
    around = around.unionByName(_variants(odd, PAIRS, {"flips": flips}))
    meeting = Window.partitionBy("meets")
    hub = F.min(F.when(F.col("flips") <= 1, F.col("point"))).over(meeting)
    return (around.select("point", hub.alias("hub"))
            .where((F.col("point") != F.col("hub"))
                   & (F.bit_count(F.col("point").bitwiseXOR(F.col("hub"))) <= MAX_BITS))
            .select(F.col("point").alias("a"), F.col("hub").alias("b")).distinct())


def _components(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, text hash, fingerprint, root, component_id) of every row."""
    ship_package(docs.sparkSession)
    marked = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                fingerprint(F.col(text_col), shingle).alias("fingerprint")), "fingerprints")
    points = stored(marked.groupBy(F.col("fingerprint").alias("point")).agg(F.min("id").alias("smallest")),
                    "distinct-fingerprints")
    roots = connected_components(link_points(points.select("point")))
    rooted = points.join(roots, F.col("point") == F.col("node"), "left").select(
        "point", "smallest", F.coalesce("root", "point").alias("root"))
    least = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = rooted.join(least, "root").select(F.col("point").alias("fingerprint"), "root", "component_id")
    return marked.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3) -> DataFrame:
    """The component of every document among texts whose fingerprints lie within three bits.

    Returns one row per input row: the id, ``fingerprint`` (long) and
    ``component_id``, the smallest id reachable over links, the row's own
    included.  Null and empty texts share fingerprint zero and link like any
    other; null ids are passed over when the smallest is taken, so only a
    component without any id has a null one.  Repeated rows stay, other
    columns are not read, and an empty table gives an empty result.
    """
    return _components(docs, id_col, text_col, shingle).select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The documents without near copies: of each component the row with the smallest id stays.

    All columns are kept.  Rows that repeat both id and text count once; an empty table stays empty.
    """
    kept = (_components(docs, id_col, text_col, shingle)
            .groupBy("root").agg(F.min(F.struct("id", "text_hash")).alias("kept"))
            .select("kept.*").alias("kept"))
    text_hash = unused(docs, "text_hash")
    hashed = docs.withColumn(text_hash, F.xxhash64(text_col)).alias("docs")
    same = (F.col(f"docs.{id_col}").eqNullSafe(F.col("kept.id"))
            & (F.col(f"docs.{text_hash}") == F.col("kept.text_hash")))
    return hashed.join(kept, same, "left_semi").dropDuplicates([id_col, text_hash]).drop(text_hash)
