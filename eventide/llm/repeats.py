"""Removal of long passages that stand anywhere else in a corpus.

A byte goes if some string of ``WINDOW`` bytes around it occurs twice.  All
strings with one anchor form a run (see ``anchors``), and most runs are
settled by hashes alone: a run whose anchor is unique holds nothing repeated,
and one whose whole extent occurs twice goes altogether.  The others, at the
ends of repeated passages, are cut at fixed distances from their anchor into
stretches that are settled likewise, and what is then still open is compared
window by window.  Only hashes are brought together, so a phrase may stand amid
any number of different texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.anchors import WINDOW, Hashes, anchored_runs
from eventide.llm.storage import stored, unused
from eventide.session import ship_package

#: Texts are hashed in buffers of about this many bytes.
BUFFER_BYTES = 1_000_000

#: Neighbouring windows of a run that are compared together before they are compared one by one.
TOGETHER = 20


def _buffers(column: pa.Array):
    """Neighbouring texts in one buffer each: their first row and the row after them, the bytes, and where each ends."""
    texts = [t or b"" for t in column.to_pylist()]
    sizes = np.cumsum([len(t) for t in texts])
    begin = 0
    while begin < len(texts):
        base = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, base + BUFFER_BYTES, "right")))
        yield begin, end, np.frombuffer(b"".join(texts[begin:end]), np.uint8), sizes[begin:end] - base
        begin = end


def _all_runs(batches):
    for batch in batches:
        keys = batch["key"].to_numpy()
        for begin, end, data, ends in _buffers(batch["bytes"]):
            text, first, last, anchor, core, extent = anchored_runs(data, ends)
            offset = np.concatenate(([0], ends[:-1]))[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[begin:end][text]), pa.array(core.view(np.int64)), pa.array(extent.view(np.int64)),
                 *(pa.array(n.astype(np.int32)) for n in (first - offset, last - first, anchor - first))],
                ["key", "core", "extent", "first", "more", "anchor"])


def _stretches(batches, together: int):
    """The windows of each extent or part of one, in stretches that begin at multiples of ``together`` before the anchor.

    ``inner`` is the hash of the bytes that all windows of a whole stretch
    share, so stretches with an equal window have it in common; ``outer`` is
    that of all bytes the windows cover.
    """
    for batch in batches:
        names, firsts = batch["extent"].to_numpy(), batch["first"].to_numpy()
        anchors = batch["anchor"].to_numpy().astype(np.int64) - firsts
        for begin, end, data, ends in _buffers(batch["bytes"]):
            start, anchor = np.concatenate(([0], ends[:-1])), anchors[begin:end]
            last = ends - start - WINDOW
            nearest = (anchor - last) // together
            count = anchor // together - nearest + 1
            owner = np.repeat(np.arange(end - begin), count)
            near = (np.arange(len(owner)) + np.repeat(nearest - np.cumsum(count) + count, count)) * together
            low = np.maximum(anchor[owner] - near - together + 1, 0)
            high = np.minimum(anchor[owner] - near, last[owner])
            hashes = Hashes(data)
            inner = (start + anchor)[owner] - near
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[begin:end][owner]),
                 pa.array(hashes.slices(inner, inner + WINDOW - together + 1).view(np.int64)),
                 pa.array(hashes.slices(start[owner] + low, start[owner] + high + WINDOW).view(np.int64)),
                 *(pa.array((n + firsts[begin:end][owner]).astype(np.int32)) for n in (low, high))],
                ["extent", "inner", "outer", "low", "high"])


def _shared_windows(extents: DataFrame) -> DataFrame:
    """The first and last window of each extent that another extent holds too."""
    def cut(parts: DataFrame, together: int) -> DataFrame:
        return parts.mapInArrow(lambda batches: _stretches(batches, together),
                                "extent long, inner long, outer long, low int, high int")

    extents = stored(extents, "compared")
    stretches = stored(cut(extents.withColumn("first", F.lit(0)), TOGETHER), "stretches")
    alike = stretches.groupBy("inner", "outer").agg(F.count("*").alias("n"), F.min("extent").alias("one"))
    kinds = alike.groupBy("inner").agg(F.count("*").alias("kinds"))
    shared = stored(stretches.join(alike.join(kinds, "inner").where("n > 1 or kinds > 1"), ["inner", "outer"])
                    .select("extent", "low", "high", "n", F.expr("kinds > 1 and extent = one").alias("mixed")), "shared")
    mixed = shared.where("mixed").groupBy("extent").agg(F.collect_set(F.struct("low", "high")).alias("parts"))
    parts = (extents.join(mixed, "extent").select("extent", "anchor", "bytes", F.explode("parts").alias("p"))
             .select("extent", "anchor", F.col("p.low").alias("first"),
                     F.expr("substring(bytes, p.low + 1, p.high - p.low + %d)" % WINDOW).alias("bytes")))
    windows = stored(cut(parts, 1).select("extent", "outer", "low", "high"), "windows")
    twice = windows.groupBy("outer").agg(F.count("*").alias("n")).where("n > 1")
    return (shared.where("n > 1").select("extent", "low", "high")
            .unionByName(windows.join(twice, "outer", "left_semi").select("extent", "low", "high"))
            .groupBy("extent").agg(F.min("low").alias("low"), F.max("high").alias("high")))


def _without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    out = []
    for text, ranges in zip(texts, cuts):
        text, kept, removed = text.as_py(), [], []
        for r in sorted(ranges.as_py() or [], key=lambda r: r["start"]):
            if removed and r["start"] <= removed[-1]["end"]:
                removed[-1]["end"] = max(removed[-1]["end"], r["end"])
            else:
                removed.append(r)
        at = 0
        for r in removed:
            kept.append(text[at:r["start"]])
            at = r["end"]
        out.append({"kept": b"".join(kept) + (text or b"")[at:], "removed": removed})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", pa.list_(
        pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with ``kept``, its text's bytes without repeated passages, and ``removed``, their places.

    Passages may repeat within a text or between texts, overlaps included;
    all occurrences go, so texts that occur twice vanish if they are long
    enough.  Places are byte ranges of the UTF-8 text.  Null and empty texts
    keep no bytes, repeated rows count as copies of each other, and columns of
    the input named kept or removed are replaced.

    Strings are equal here if their 64-bit hashes are.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("kept", "removed")
    row_key, cuts_of, both = (unused(docs, n) for n in ("key", "cuts", "both"))
    keyed = docs.withColumn(row_key, F.xxhash64(id_col, text_col))
    runs = stored(keyed.where(F.octet_length(text_col) >= WINDOW)
                  .select(F.col(row_key).alias("key"), F.col(text_col).cast("binary").alias("bytes"))
                  .mapInArrow(_all_runs, "key long, core long, extent long, first int, more int, anchor int"), "runs")

    extents = stored(runs.groupBy("core", "extent").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "more", "anchor")).alias("one")), "extents")
    mixed = extents.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    asked = (extents.join(mixed, "core").groupBy("one.key")
             .agg(F.collect_list(F.struct("extent", "one.first", "one.more", "one.anchor")).alias("asked")))
    partly = _shared_windows(
        keyed.select(F.col(row_key).alias("key"), F.col(text_col).cast("binary").alias("bytes")).join(asked, "key")
        .select("bytes", F.explode("asked").alias("a"))
        .select("a.extent", "a.anchor", F.expr("substring(bytes, a.first + 1, a.more + %d)" % WINDOW).alias("bytes")))

    # All windows of a run hold its anchor, so what they cover together has no gap.
    cut = stored(extents.where("n > 1").select("extent", F.lit(0).alias("low"), F.col("one.more").alias("high"))
                 .unionByName(partly.join(extents.where("n = 1").select("extent"), "extent")), "cuts")
    cuts = (runs.join(cut, "extent")
            .select("key", (F.col("first") + F.col("low")).alias("start"),
                    (F.col("first") + F.col("high") + WINDOW).alias("end"))
            .distinct().groupBy(F.col("key").alias(row_key)).agg(F.collect_list(F.struct("start", "end")).alias(cuts_of)))
    without = F.arrow_udf(_without, "kept binary, removed array<struct<start: int, end: int>>")
    found = keyed.join(cuts, row_key, "left").withColumn(both, without(F.col(text_col).cast("binary"), F.col(cuts_of)))
    return found.select(*docs.columns, f"{both}.kept", f"{both}.removed")
