"""Approximate nearest neighbours by multiprobe p-stable hashing.

Random projections, cut into cells, give each vector one bucket in each
table.  A query visits its own bucket and the ones around it in the order in
which a neighbour is likely to lie there, until that is likely enough.  The
candidates of all tables are then ranked by their exact distance.

The first visits assume the distance at which most vectors have their
neighbours.  A query whose neighbours turn out to lie farther away goes on to
the buckets that its own distance asks for, and one that found too few, or
would visit too many buckets, is compared with all rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.session import ship_package

#: The cell width and a neighbour's distance are measured on so many vectors at most.
SAMPLE_ROWS = 2000

#: Rows and queries of a bucket are compared in blocks of about this many.
BLOCK_ROWS, BLOCK_QUERIES = 4096, 1024

TABLES = 2

#: A query leaves a table when the visited buckets hold a neighbour with this estimated probability.
SUCCESS = 0.8

#: A query that would visit more buckets of a table is compared with all rows instead.
MOST_BUCKETS = 20_000

#: All rows once more, dealt out over this bucket and those numbered below it.
EVERYTHING = -1


class Hashing:
    """The projections of all tables, for vectors of one length."""

    def __init__(self, size: int, functions: int, width: float, near: float, blocks: int, seed: int = 0):
        rng = np.random.default_rng([seed, size])
        self.slopes = rng.standard_normal((TABLES, functions, size))
        self.shifts = rng.uniform(0, width, (TABLES, functions))
        self.width, self.near = width, near
        self.everything = EVERYTHING - np.arange(blocks)
        self.odd = rng.integers(1, 1 << 62, (TABLES, functions + 1)) | 1

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Positions in cell widths: vectors by tables by functions."""
        return (np.einsum("nd,tfd->ntf", vectors, self.slopes) + self.shifts) / self.width

    def bucket(self, table: int, cells: np.ndarray) -> np.ndarray:
        """One number for the cells (rows by functions) of a table."""
        odd = self.odd[table]
        return (cells.astype(np.int64) * odd[1:]).sum(axis=1) * odd[0] + table

    def visits(self, table: int, place: np.ndarray, near: float) -> np.ndarray | None:
        """Buckets around one query, most likely first, up to the wanted success; None if they are too many.

        A neighbour's projection differs by a normal value with the
        neighbour's distance as deviation, so each cell has a known chance.
        """
        most = min(8 ** len(place), MOST_BUCKETS)
        near = max(near, 1e-6 * self.width)
        if near > most * self.width:
            return None
        reach = math.ceil(3 * near / self.width)
        steps = np.arange(-reach, reach + 2)
        chance, cells = np.ones(1), np.zeros((1, 0))
        for p in place:
            if len(chance) * len(steps) > 10 * most:
                return None
            edges = (math.floor(p) + steps - p) * self.width / (near * math.sqrt(2))
            below = np.array([0.5 + 0.5 * math.erf(e) for e in edges])
            chance = np.outer(chance, np.diff(below)).ravel()
            cells = np.column_stack((np.repeat(cells, len(steps) - 1, axis=0),
                                     np.tile(math.floor(p) + steps[:-1], len(cells))))
            order = np.argsort(-chance, kind="stable")
            enough = np.searchsorted(np.cumsum(chance[order]), 1 - (1 - SUCCESS) / (2 * len(place))) + 1
            chance, cells = chance[order[:enough]], cells[order[:enough]]
        cells = cells[:int(np.searchsorted(np.cumsum(chance), SUCCESS)) + 1]
        return self.bucket(table, cells) if len(cells) <= most else None

    def around(self, place: np.ndarray, near: float) -> np.ndarray:
        """The buckets of all tables that a query visits for neighbours at a distance."""
        found = [self.visits(table, p, near) for table, p in enumerate(place)]
        return self.everything if any(f is None for f in found) else np.concatenate(found)

    def further(self, place: np.ndarray, reached: float) -> np.ndarray:
        """What a query still has to visit whose last neighbour was found at a distance, infinite if there are too few."""
        before = self.around(place, self.near)
        if reached <= self.near or before[0] == EVERYTHING:
            return before[:0]
        return np.setdiff1d(self.around(place, reached), before)


def fit(vectors: DataFrame, k: int) -> tuple[dict[int, Hashing], int]:
    """Hashing for each length of vector, measured on a bounded sample, and the number of blocks for all rows.

    The more rows there are, the more functions share out a table's buckets.
    """
    counts = {r["size"]: r["n"] for r in vectors.groupBy("size").agg(F.count("*").alias("n")).collect()}
    out, blocks = {}, max(1, -(-sum(counts.values()) // BLOCK_ROWS))
    for size, n in counts.items():
        rows = (vectors.where(F.col("size") == size).select("vector").distinct()
                .orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).collect())
        x = np.array([r["vector"] for r in rows], float)
        apart = np.sqrt(np.maximum(0, (x ** 2).sum(1)[:, None] + (x ** 2).sum(1) - 2 * x @ x.T))
        np.fill_diagonal(apart, np.inf)
        wide = float(np.median(apart[np.isfinite(apart)])) if len(x) > 1 else 1.0
        near = float(np.median(np.partition(apart, min(k, len(x) - 1) - 1, axis=1)[:, min(k, len(x) - 1) - 1])) \
            if len(x) > 1 else 1.0
        out[size] = Hashing(size, max(1, int(math.log(n, 4)) - 5), wide / math.sqrt(2), near, blocks)
    return out, blocks


def _numbers(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _in_buckets(vectors: DataFrame, hashing: dict[int, Hashing], buckets) -> DataFrame:
    """(id, vector, size, bucket): a row for each bucket that ``buckets(hashing, places, batch)`` lists for a vector."""
    def hashed(batches):
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                h = hashing[int(size)]
                found = buckets(h, h.places(_numbers(part["vector"], int(size))), part)
                rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
                bucket = np.concatenate(found).astype(np.int64)
                for i in range(0, len(rows), 10_000):
                    taken = part.take(pa.array(rows[i:i + 10_000]))
                    yield pa.RecordBatch.from_arrays(
                        [taken["id"], taken["vector"], taken["size"], pa.array(bucket[i:i + 10_000])],
                        ["id", "vector", "size", "bucket"])

    return vectors.mapInArrow(hashed, "id long, vector array<double>, size int, bucket long")


def _own(h: Hashing, places: np.ndarray, _) -> np.ndarray:
    return np.column_stack([h.bucket(table, np.floor(places[:, table])) for table in range(TABLES)])


def _first(h: Hashing, places: np.ndarray, _) -> list[np.ndarray]:
    return [h.around(p, h.near) for p in places]


def _further(h: Hashing, places: np.ndarray, part: pa.RecordBatch) -> list[np.ndarray]:
    return [h.further(p, reached) for p, reached in zip(places, part["reached"].to_pylist())]


def _closest(k: int):
    """The k nearest rows of each query within one block of a bucket."""
    def closest(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out_query, out_id, out_score = [], [], []
        if queries.num_rows and rows.num_rows:
            size = queries["size"][0].as_py()
            q, x = _numbers(queries["vector"], size), _numbers(rows["vector"], size)
            ids = rows["id"].to_numpy()
            spare = k + 1 + len(ids) - len(np.unique(ids))  # for the query itself and for repeated ids
            rough = (q ** 2).sum(1)[:, None] + (x ** 2).sum(1) - 2 * q @ x.T
            for query, v, r in zip(queries["id"].to_pylist(), q, rough):
                limit = np.partition(r, spare - 1)[spare - 1] if spare < len(r) else np.inf
                some = np.flatnonzero((r <= limit + 1e-9 * (1 + abs(limit))) & (ids != query)) \
                    if np.isfinite(limit) else np.flatnonzero(ids != query)
                exact = np.sqrt(((x[some] - v) ** 2).sum(1))
                order = np.lexsort((ids[some], exact))
                _, first = np.unique(ids[some][order], return_index=True)
                best = order[np.sort(first)[:k]]
                out_query += [query] * len(best)
                out_id += ids[some][best].tolist()
                out_score += exact[best].tolist()
        return pa.table({"query_id": pa.array(out_query, pa.int64()), "vec_id": pa.array(out_id, pa.int64()),
                         "score": pa.array(out_score, pa.float64())})

    return closest


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, size) of the vectors that have a direction: not null, zero, or partly null or not finite."""
    vector = F.col(vector_col).cast("array<double>")
    return (vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where("id is not null and vector is not null")
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))
                   & F.exists("vector", lambda x: x != 0))
            .withColumn("size", F.size("vector")))


def _compared(filed: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the k nearest rows in each block of the visited buckets.

    Rows and queries of a bucket are cut into blocks by their number, so a
    bucket that holds much of the table is shared out.
    """
    blocks = (filed.groupBy("bucket", "size").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks"))
              .join(visits.groupBy("bucket", "size").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")),
                    ["bucket", "size"]))
    every = {name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{name}_blocks") - 1)) for name in ("row", "query")}
    one = {name: F.pmod(F.xxhash64("id", "vector"), f"{name}_blocks") for name in ("row", "query")}
    key = ["bucket", "size", "row_block", "query_block"]
    filed = (filed.join(blocks, ["bucket", "size"]).withColumn("row_block", one["row"])
             .withColumn("query_block", every["query"]).select("id", "vector", *key))
    visits = (visits.join(blocks, ["bucket", "size"]).withColumn("query_block", one["query"])
              .withColumn("row_block", every["row"]).select("id", "vector", *key))
    return visits.groupBy(*key).cogroup(filed.groupBy(*key)).applyInArrow(
        _closest(k), "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    merged = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return merged.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): up to k nearest found rows of each query.

    Distances are Euclidean, in double precision on the vectors as given; ties
    go to the smaller id.  A query's own id is no candidate.  An id that
    repeats counts once, with its nearest vector.  Vectors that are null, zero
    or hold null or non-finite parts take no part, and vectors of different
    length never meet.  An empty table gives no rows, and a query with no more
    than k candidates gets them all.
    """
    ship_package(vectors.sparkSession)
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col).distinct()
    asked = asked.join(rows.select("size").distinct(), "size", "left_semi").select("id", "vector", "size")
    hashing, blocks = fit(rows, k)
    all_rows = rows.withColumn("bucket", EVERYTHING - F.pmod(F.xxhash64("id", "vector"), F.lit(blocks).cast("long")))
    filed = stored(_in_buckets(rows, hashing, _own), "buckets").unionByName(all_rows)
    found = stored(_ranked(_compared(filed, stored(_in_buckets(asked, hashing, _first), "visits"), k), k), "found")
    reached = found.groupBy(F.col("query_id").alias("id")).agg(F.max(F.when(F.col("rank") == k, F.col("score"))).alias("reached"))
    again = asked.join(reached, "id", "left").withColumn("reached", F.coalesce("reached", F.lit(math.inf)))
    more = _compared(filed, stored(_in_buckets(again, hashing, _further), "visits"), k)
    return _ranked(found.drop("rank").unionByName(more), k)
