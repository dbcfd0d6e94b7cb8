"""The prefix trie of a set of conversations: who shares which first turns, and what that saves.

Conversations become sequences of turn hashes. Equal sequences are merged first, so a
conversation copied a million times is one row. The distinct sequences are sorted over
the cluster and cut into blocks. Within a block, neighbours' common prefixes are measured
once and kept in a sparse table of range minima. A node of the trie is a prefix that a
row has and the row before it has not; from there each one binary-searches the table to
the left and to the right for the rows that share it. Everything else a node needs to
know (members, leaves, saved text) is a difference of running sums over that interval.

A prefix can go on in the next block. Such nodes, a few per block, carry the hash of
their path and are added up afterwards. All sums are made so that this gives the exact
result: a block knows the last row before it and the first one behind it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.scratch import Scratch

BLOCK_ROWS = 16_384  # sequences in a block, at most
BLOCK_TURNS = 1 << 18  # turns after which a block ends; a longer conversation is a block of its own
ID_SPAN = 4096  # consecutive ids that are joined into text together
_TURN = 16  # bytes of a turn's hash
_NO_ENDS = hashlib.sha256(b"").hexdigest()

_BLOCK = (
    "part int, block int, first_key binary, last_key binary, keys array<binary>, sizes array<array<int>>, "
    "conv_ids array<long>, members array<long>, ends array<string>"
)
_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, path binary, parent_path binary"
)


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation (conv_id, turns) from one row per turn (conv_id, turn, role, text).

    Turns are in the order of ``turn``, those without a number first; equal numbers are
    ordered by role and text, and repeated rows stay. An absent role or text is empty.
    Rows without a conv_id belong to no conversation.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    gathered = rows.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def _sequences(conversations: DataFrame) -> DataFrame:
    """conv_id, key (the hashes of all turns, end to end), sizes (code points per turn) and the key's digest."""

    def hashed(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))

    return conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.unhex(F.coalesce(F.array_join(F.transform("turns", hashed), ""), F.lit(""))).alias("key"),
        F.coalesce(F.transform("turns", lambda t: F.length(F.coalesce(t["text"], F.lit("")))), F.array().cast("array<int>"))
        .alias("sizes"),
    ).withColumn("digest", F.md5("key"))


def _member_digests(sequences: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of every group of equal sequences.

    Ids are first joined over short spans of ids, wherever these lie; the last step only
    streams the joined texts in order, so no group has to fit in memory.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if key == digest:
                    state.update(b",")
                else:
                    done += [(digest, state.hexdigest())] if digest else []
                    digest, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield _rows(done)
        yield _rows([(digest, state.hexdigest())] if digest else [])

    def _rows(done: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([d[i] for d in done], pa.string()) for i in range(2)], ["digest", "ends"]
        )

    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    spans = sequences.groupBy("digest", F.floor(F.col("conv_id") / ID_SPAN).alias("span")).agg(F.array_join(ids, ",").alias("ids"))
    return spans.repartition("digest").sortWithinPartitions("digest", "span").mapInArrow(stream, "digest string, ends string")


def _blocks(distinct: DataFrame) -> DataFrame:
    """The distinct sequences in sorted order, a block of them to a row."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, held, turns = TaskContext.get().partitionId(), 0, [], 0

        def ready() -> pa.RecordBatch:
            keys, sizes, ids, members, ends = (list(column) for column in zip(*held))
            values = [part, block, keys[0], keys[-1], keys, sizes, ids, members, ends]
            kinds = [
                pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.list_(pa.int32())),
                pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.string()),
            ]
            names = [field.split()[0] for field in _BLOCK.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                held.append(row)
                turns += len(row[1])
                if len(held) >= BLOCK_ROWS or turns >= BLOCK_TURNS:
                    yield ready()
                    block, held, turns = block + 1, [], 0
        if held:
            yield ready()

    ordered = distinct.select("key", "sizes", "conv_id", "members", "ends").repartitionByRange("key").sortWithinPartitions("key")
    return ordered.mapInArrow(gather, _BLOCK)


def common_prefixes(turns: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many turns two sequences share from the start: they begin at ``a`` and ``b`` in ``turns``."""
    pair = np.repeat(np.arange(len(limit)), limit)
    step = np.arange(len(pair)) - np.repeat(np.cumsum(limit) - limit, limit)
    differs = (turns[a[pair] + step] != turns[b[pair] + step]).any(axis=1)
    shared = limit.copy()
    np.minimum.at(shared, pair[differs], step[differs])
    return shared


class RangeMinima:
    """A sparse table: the minimum of every run of values whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Minima of the values from ``low`` to ``high``, both included."""
        out = np.zeros(len(low), dtype=self.levels[0].dtype)
        level = np.frexp(high - low + 1)[1] - 1
        for k in np.unique(level):
            here = level == k
            out[here] = np.minimum(self.levels[k][low[here]], self.levels[k][high[here] + 1 - (1 << k)])
        return out

    def last_above(self, row: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The furthest row to the right such that all values behind ``row`` up to it reach ``least``."""
        for k in range(len(self.levels) - 1, -1, -1):
            fits = row + (1 << k) < len(self.levels[0])
            reach = self.levels[k][np.where(fits, row + 1, 0)]
            row = np.where(fits & (reach >= least), row + (1 << k), row)
        return row

    def first_above(self, row: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The furthest row to the left such that all values behind it up to ``row`` reach ``least``."""
        for k in range(len(self.levels) - 1, -1, -1):
            fits = row - (1 << k) >= 0
            reach = self.levels[k][np.where(fits, row + 1 - (1 << k), 0)]
            row = np.where(fits & (reach >= least), row - (1 << k), row)
        return row


def _paths(key: bytes, depth: int) -> list[bytes]:
    """A hash of each of the first ``depth`` prefixes of a sequence, the empty one included."""
    state, out = hashlib.md5(), []
    for d in range(depth + 1):
        out.append(state.copy().digest())
        state.update(key[d * _TURN : (d + 1) * _TURN])
    return out


def _shared(key: bytes, other: bytes | None) -> int:
    """Turns that two sequences share from the start; -1 if there is no other."""
    if other is None:
        return -1
    both = np.frombuffer(key + other, dtype=np.uint64).reshape(-1, 2)
    limit = min(len(key), len(other)) // _TURN
    return int(common_prefixes(both, np.array([0]), np.array([len(key) // _TURN]), np.array([limit]))[0])


def block_nodes(
    keys: list[bytes], sizes: list[list[int]], conv_ids: np.ndarray, members: np.ndarray, ends: list[str],
    before: bytes | None, behind: bytes | None,
) -> list:
    """The columns of the nodes of one block of sorted, distinct sequences (see ``_NODE``).

    ``before`` and ``behind`` are the sequences next to the block. A node that one of them
    has too gets its path, and its numbers are this block's share.
    """
    rows = np.arange(len(keys))
    length = np.array([len(s) for s in sizes], dtype=np.int64)
    first = np.cumsum(length) - length
    turns = np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2)
    text = np.concatenate([[0], np.cumsum(np.fromiter((n for s in sizes for n in s), dtype=np.int64, count=length.sum()))])

    def text_upto(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return text[first[row] + np.maximum(depth, 0)] - text[first[row]]

    shared = np.full(len(keys), -1, dtype=np.int64)  # with the row before, in this block
    shared[1:] = common_prefixes(turns, first[:-1], first[1:], np.minimum(length[:-1], length[1:]))
    known = shared.copy()  # with the row before, wherever it is
    known[0], onward = _shared(keys[0], before), _shared(keys[-1], behind)

    # The nodes: prefixes that a row has and the one before it in the block has not.
    opened = length - shared
    start = np.cumsum(opened) - opened
    row = np.repeat(rows, opened)
    depth = np.arange(len(row)) - start[row] + shared[row] + 1
    minima = RangeMinima(shared)
    last = minima.last_above(row, depth)
    above = minima.first_above(row, depth - 1)
    parent = np.where(depth > 0, start[above] + depth - 2 - shared[above], -1)
    new = depth > known[row]

    def over_rows(values: np.ndarray, low: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[last + 1] - sums[low]

    n_convs = over_rows(members, row)
    every = over_rows(members * text_upto(rows, length), row) - n_convs * text_upto(row, depth - 1)
    once = over_rows(text_upto(rows, length) - text_upto(rows, known), row + 1)
    once += text_upto(row, length[row]) - text_upto(row, np.maximum(depth - 1, known[row]))
    leaf = np.append(known[1:], onward) < length
    children = np.bincount(parent[new & (depth > 0)], minlength=len(row))
    smallest = RangeMinima(conv_ids).between(row, last)

    path: list[bytes | None] = [None] * len(row)
    if known[0] >= 0:
        for d, digest in enumerate(_paths(keys[0], int(known[0]))):
            path[d] = digest  # the first row opens all its prefixes
    if onward >= 0:
        to_end = np.flatnonzero((last == len(keys) - 1) & (depth <= onward))
        digests = _paths(keys[-1], onward)
        for node in to_end.tolist():
            path[node] = digests[depth[node]]
    up = parent.tolist()
    return [
        pa.array(smallest), pa.array(depth), pa.array(smallest[parent], mask=parent < 0), pa.array(n_convs),
        pa.array(children.astype(np.int64)), pa.array(over_rows(leaf.astype(np.int64), row)), pa.array(every - once),
        pa.array([ends[r] if d == n else None for r, d, n in zip(row.tolist(), depth.tolist(), length[row].tolist())], pa.string()),
        pa.array(path, pa.binary()), pa.array([path[p] if p >= 0 else None for p in up], pa.binary()),
    ]


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (depth 0) included.

    ``conversations`` has a conv_id and its turns, an array of (role, text). Columns:
    conv_id (smallest member), depth, parent_conv_id (the parent's conv_id, NULL at the
    root), n_convs (members: the conversations that start this way), n_children, n_leaves
    (childless nodes in the subtree, itself included), saved_tokens (over the subtree,
    the code points of each node's last text times its members but one) and ends_sha256 (of the
    ids of members that end here, ascending and joined by commas).

    Absent turns, roles and texts count as empty. Rows without a conv_id are left out,
    rows that share one are members each. Without conversations there is no node. A
    single conversation has to fit in a task, as 20 bytes a turn.
    """
    spark = conversations.sparkSession
    scratch = Scratch(spark, "trie")
    sequences = scratch.write("sequences", _sequences(conversations))
    distinct = sequences.groupBy("digest").agg(
        F.first("key").alias("key"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("members"),
    ).join(_member_digests(sequences), "digest")
    blocks = scratch.write("blocks", _blocks(distinct))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _NODE.split(", ")]
        for batch in batches:
            for r in range(batch.num_rows):
                keys, sizes, conv_ids, members, ends, before, behind = (column[r].as_py() for column in batch.columns)
                columns = block_nodes(keys, sizes, np.array(conv_ids), np.array(members), ends, before, behind)
                yield pa.RecordBatch.from_arrays(columns, names)

    # One row per block: the only window over all of them is over these.
    in_order = Window.orderBy("part", "block")
    borders = blocks.select(
        "part", "block", F.lag("last_key").over(in_order).alias("before"), F.lead("first_key").over(in_order).alias("behind")
    )
    nodes = scratch.write("nodes", blocks.join(borders, ["part", "block"]).select(
        "keys", "sizes", "conv_ids", "members", "ends", "before", "behind"
    ).mapInArrow(build, _NODE))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spanning = scratch.write("spanning", nodes.filter("path is not null").groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"), *sums,
        F.max("ends_sha256").alias("ends_sha256"), F.max("parent_path").alias("parent_path"),
    ))
    all_nodes = nodes.filter("path is null").unionByName(spanning)
    parents = spanning.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("_above"))
    found = all_nodes.filter("parent_path is not null").join(parents, "parent_path").withColumn("parent_conv_id", F.col("_above"))
    return all_nodes.filter("parent_path is null").unionByName(found.select(all_nodes.columns)).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"),
    )
