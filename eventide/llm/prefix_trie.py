"""The tree of conversations that share their first turns.

Each distinct sequence of first turns is a node.  Nodes are found by peeling:
from the greatest depth on, conversations that end at a depth are merged with
the nodes that survive there, every node is finished, its last turn is taken
off, and what is left is grouped again one turn higher.

A subtree is a contiguous range of all distinct conversations in the order of
their turns, so tasks peel ranges of equal size however many conversations
share a beginning.  Only nodes on the first or last path of a batch can
continue outside it.  They stay open, as at most two rows per batch, and the
same peeling finishes them at the end of the partition and finally over all
partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.session import ship_package

#: Bytes that stand for one turn in a path.
TURN = 16

#: Ids of equal conversations are joined in blocks of 2^12 neighbouring values before they meet.
ID_BLOCK = 12

COUNTS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
NODE = [*COUNTS, "ends_sha256"]

#: Finished nodes; ``key`` names a node whose children may have been finished before it, ``parent`` such a node
#: from below.  Rows with a path hold what is known so far of the open nodes along it.
PEELED = (" bigint, ".join(COUNTS) + " bigint, ends_sha256 string, key binary, parent binary, path binary, "
          "sizes array<bigint>, sums array<bigint>, ends array<string>")

NO_ENDS = hashlib.sha256(b"").hexdigest()
NONE = np.iinfo(np.int64).max


class Paths:
    """Distinct conversations in order, with what is known of the nodes along their paths.

    ``sums`` holds five numbers per known node: conversations, smallest id,
    finished children, childless nodes below, and bytes saved below.
    """

    def __init__(self) -> None:
        self.path: list[bytes] = []
        self.sizes: list[np.ndarray] = []
        self.row: list[np.ndarray] = []
        self.depth: list[np.ndarray] = []
        self.sums: list[np.ndarray] = []
        self.ends: list[list[str]] = []

    def add(self, path: bytes, sizes: np.ndarray, sums: np.ndarray, ends: list[str], depth: np.ndarray) -> None:
        self.row.append(np.full(len(depth), len(self.path)))
        self.path.append(path)
        self.sizes.append(sizes)
        self.depth.append(depth)
        self.sums.append(sums)
        self.ends.append(ends)

    def add_open(self, path: bytes, sizes: np.ndarray, sums: np.ndarray, ends: list[str]) -> None:
        self.add(path, sizes, sums.reshape(-1, 5), ends, np.arange(len(path) // TURN + 1))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[:mid * TURN] == b[:mid * TURN] else (low, mid - 1)
    return low


def _key(path: bytes, depth: int) -> bytes:
    return hashlib.blake2b(path[:depth * TURN], digest_size=16).digest()


def peel(paths: Paths, final: bool = False, keyed: bool = False) -> tuple[list[dict], list[tuple]]:
    """Finished nodes of a range of paths, and the open rest along its first and last path.

    With ``final`` nothing lies outside the range, so nothing stays open.  With
    ``keyed`` nodes carry their key, by which children finished earlier find them.
    """
    count = len(paths.path)
    if not count:
        return [], []
    common = np.array([-1] + [shared_turns(a, b) for a, b in zip(paths.path, paths.path[1:])])
    row, depth = np.concatenate(paths.row), np.concatenate(paths.depth)
    sums = np.concatenate(paths.sums)
    ends = [e for part in paths.ends for e in part]
    mark = np.array([i if e != NO_ENDS else -1 for i, e in enumerate(ends)])
    order = np.argsort(-depth, kind="stable")
    bounds = np.searchsorted(-depth[order], np.arange(-int(depth.max()), 2))
    edges = [] if final else sorted({0, count - 1})
    last_open = [len(paths.path[e]) // TURN for e in edges]
    open_sums = [np.tile(np.array([0, NONE, 0, 0, 0]), (n + 1, 1)) for n in last_open]
    open_ends = [[NO_ENDS] * (n + 1) for n in last_open]
    finished: list[dict] = []
    up_row, up_sums = np.zeros(0, np.int64), np.zeros((0, 5), np.int64)
    waiting: dict | None = None
    for level, (begin, stop) in zip(range(int(depth.max()), -1, -1), zip(bounds, bounds[1:])):
        here = order[begin:stop]
        rows = np.concatenate((up_row, row[here]))
        if not len(rows):
            continue
        values = np.concatenate((up_sums, sums[here]))
        marks = np.concatenate((np.full(len(up_row), -1), mark[here]))
        breaks = np.flatnonzero(common < level)
        node = np.searchsorted(breaks, rows, "right")
        by = np.argsort(node, kind="stable")
        first = np.flatnonzero(np.diff(node[by], prepend=-1))
        which = node[by[first]]
        merged = np.add.reduceat(values[by], first)
        merged[:, 1] = np.minimum.reduceat(values[by, 1], first)
        marks = np.maximum.reduceat(marks[by], first)
        rows = breaks[which - 1]
        is_open = np.zeros(len(which), bool)
        for e, edge in enumerate(edges):
            for at in np.flatnonzero(which == np.searchsorted(breaks, edge, "right")):  # one or none
                if last_open[e] >= level and not is_open[at]:
                    is_open[at] = True
                    open_sums[e][level] = merged[at]
                    open_ends[e][level] = ends[marks[at]] if marks[at] >= 0 else NO_ENDS
        if waiting is not None:  # the nodes one turn deeper learn their parents
            at = np.searchsorted(which, np.searchsorted(breaks, waiting["row"], "right"))
            unknown = is_open[at]
            waiting["parent_conv_id"] = np.where(unknown, NONE, merged[at, 1])
            keys = {int(a): _key(paths.path[rows[a]], level) for a in np.flatnonzero(is_open)}
            waiting["parent"] = [keys.get(a) for a in at.tolist()]
            finished.append(waiting)
            waiting = None
        done = np.flatnonzero(~is_open)
        up_row, values = rows[done], merged[done]
        if len(done):
            leaf = values[:, 2] == 0
            size = np.array([paths.sizes[r][level - 1] if level else 0 for r in up_row])
            leaves = np.where(leaf, 1, values[:, 3])
            saved = values[:, 4] + (values[:, 0] - 1) * size
            waiting = {"row": up_row, "conv_id": values[:, 1], "depth": np.full(len(done), level),
                       "n_convs": values[:, 0], "n_children": values[:, 2], "n_leaves": leaves, "saved_bytes": saved,
                       "ends_sha256": [ends[m] if m >= 0 else NO_ENDS for m in marks[done]],
                       "key": [_key(paths.path[r], level) if keyed else None for r in up_row]}
            up_sums = np.stack((values[:, 0], values[:, 1], np.ones(len(done), np.int64), leaves, saved), axis=1)
        else:
            up_sums = np.zeros((0, 5), np.int64)
    if waiting is not None:
        nobody = np.full(len(waiting["row"]), NONE)
        finished.append(waiting | {"parent_conv_id": nobody, "parent": [None] * len(nobody)})
    rest = [(paths.path[e], paths.sizes[e], s, t) for e, s, t in zip(edges, open_sums, open_ends)]
    return finished, rest


def _batch(finished: list[dict], rest: list[tuple]) -> pa.RecordBatch:
    """Finished nodes and open paths as rows of the type PEELED."""
    n, m = sum(len(f["row"]) for f in finished), len(rest)
    types = {"ends_sha256": pa.string(), "key": pa.binary(), "parent": pa.binary()}
    columns = {}
    for name in [*COUNTS, *types]:
        if name in types:
            columns[name] = pa.array([x for f in finished for x in f[name]] + [None] * m, types[name])
        else:
            values = np.concatenate([*(f[name] for f in finished), np.full(m, NONE)]).astype(np.int64)
            columns[name] = pa.array(values, mask=values == NONE)
    columns["path"] = pa.array([None] * n + [r[0] for r in rest], pa.binary())
    columns["sizes"] = pa.array([None] * n + [r[1].tolist() for r in rest], pa.list_(pa.int64()))
    columns["sums"] = pa.array([None] * n + [r[2].ravel().tolist() for r in rest], pa.list_(pa.int64()))
    columns["ends"] = pa.array([None] * n + [r[3] for r in rest], pa.list_(pa.string()))
    return pa.RecordBatch.from_pydict(columns)


def _reopened(rows: list[tuple]) -> Paths:
    """Open paths of neighbouring ranges, to be peeled together."""
    paths = Paths()
    for path, sizes, sums, ends in rows:
        paths.add_open(path, np.asarray(sizes, np.int64), np.asarray(sums, np.int64), list(ends))
    return paths


def _peel_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel sorted blocks of equal conversations, batch by batch, then what the batches left open."""
    rest: list[tuple] = []
    paths, digest, current = Paths(), None, None

    def close() -> None:
        path, sizes, n, least = current
        paths.add(path, sizes, np.array([[n, least, 0, 0, 0]]), [digest.hexdigest()], np.array([len(path) // TURN]))

    for batch in batches:
        for path, sizes, n, least, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if current and current[0] == path:
                digest.update(b"," + ids.encode())
                current = (path, current[1], current[2] + n, min(current[3], least))
                continue
            if current:
                close()
            digest, current = hashlib.sha256(ids.encode()), (path, np.array(sizes, np.int64), n, least)
        finished, edge = peel(paths)
        rest += edge
        paths = Paths()
        yield _batch(finished, [])
    if current:
        close()
        finished, edge = peel(paths)
        yield _batch(finished, [])
        yield _batch(*peel(_reopened([*rest, *edge]), keyed=True))


def _peel_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes that partitions left open."""
    rows = [r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("path", "sizes", "sums", "ends")))]
    yield _batch(peel(_reopened(rows), final=True, keyed=True)[0], [])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without turns on.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs whose
    ``role`` and ``text`` make two turns equal; nulls in them count as empty.
    Rows that repeat a conversation (same id, equal turns) count once; rows without
    an id are left out, and a null array has no turns.  Other columns do not
    matter.  An empty table has no nodes.

    A node is named by its smallest ``conv_id`` and its ``depth``.  ``n_leaves``
    counts the childless nodes of its subtree, itself included.  ``saved_bytes``
    is what its subtree saves if the text of each node is stored or encoded
    once instead of once per conversation.  ``ends_sha256`` is the digest of the
    ascending ids of the conversations that end here, joined by commas.

    Texts are reduced to digests before anything is moved.  A task holds the
    turns of a conversation as 24 bytes each; the last step holds two paths
    for each partition.
    """
    ship_package(conversations.sparkSession)
    part = lambda t, name: F.coalesce(t[name].cast("string"), F.lit(""))
    digest = lambda t: F.md5(F.concat(F.octet_length(part(t, "role")).cast("string"), F.lit(":"),
                                      part(t, "role"), part(t, "text")))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.octet_length(part(t, "text")).cast("long")).alias("sizes"))
    blocks = (rows.groupBy("path", F.shiftright("conv_id", ID_BLOCK).alias("block"))
              .agg(F.first("sizes").alias("sizes"), F.sort_array(F.collect_set("conv_id")).alias("ids"))
              .select("path", "sizes", F.size("ids").cast("long").alias("n"), F.get("ids", F.lit(0)).alias("least"),
                      F.array_join("ids", ",").alias("ids")))
    peeled = stored(blocks.repartitionByRange("path").sortWithinPartitions("path", "least")
                    .mapInArrow(_peel_partition, PEELED), "prefix-trie")
    rest = (peeled.where("path is not null").select("path", "sizes", "sums", "ends")
            .repartition(1).sortWithinPartitions("path").mapInArrow(_peel_rest, PEELED))
    nodes = peeled.where("path is null").unionByName(stored(rest, "prefix-trie-top"))
    late = nodes.where("parent is not null").drop("parent_conv_id", "key")
    parents = nodes.where("key is not null").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.where("parent is null").select(NODE).unionByName(late.join(parents, "parent").select(NODE))
