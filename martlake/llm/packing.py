"""Pack documents into fixed-length training windows with next to no padding.

Best-fit decreasing: a document longer than a window is first cut into full
windows; what remains of each document is placed, longest first, into the open
window that it fills best. A segment tree indexed by remaining capacity finds that
window in a few steps, however many are open.

Tokens are made once, where the text is read. Only the pieces' lengths are dealt out to
be packed, and every task packs tens of thousands of them, so the few windows it can't
fill hardly count. The ids join their places afterwards: no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.scratch import Scratch
from martlake.llm.shingles import text_bytes
from martlake.llm.tokens import encoder, vocabulary_path

WINDOW = 2048
END_ID = 1  # closes every document


class OpenWindows:
    """Windows by remaining capacity; finds the fullest one that still takes a piece."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)  # open windows below each tree node
        self.held: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def add(self, room: int, window: tuple[int, int]) -> None:
        self.held[room].append(window)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, tuple[int, int]] | None:
        """Remove and return (room, window) with the least room of ``length`` or more."""
        node = length + self.size
        while not self.count[node]:
            while node & 1:  # a right child: nothing to its right below this parent
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.held[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(window number, offset) for each length, given in descending order and at most ``capacity``."""
    windows, placed, opened = OpenWindows(capacity), [], 0
    for length in lengths:
        found = windows.take(length)
        if found:
            room, (number, offset) = found
        else:
            room, number, offset = capacity, opened, 0
            opened += 1
        placed.append((number, offset))
        if room > length:
            windows.add(room - length, (number, offset + length))
    return placed


def cut_documents(docs: DataFrame, window: int = WINDOW, vocabulary: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Each document's ids in pieces: full windows from its start, then the remainder.

    Columns: doc_id, start (ids of the document before the piece), length, doc_tokens
    and ids (little-endian unsigned 32-bit). An absent text counts as empty: the
    document is its end id alone. Rows that share a doc_id are cut one by one.
    """
    vocabulary = vocabulary or vocabulary_path()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), text_bytes(batch.column(1))
            for at in range(0, len(texts), 1024):
                rows = []
                for doc_id, ids in zip(doc_ids[at : at + 1024], encoder(vocabulary).encode(texts[at : at + 1024])):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        rows.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
                types = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece (doc_id, start, length, any others) a place: sequence_id and offset.

    Sequences are numbered apart in each task; within one, offsets are gapless from 0.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if not held:
            return
        rows = pd.concat(held, ignore_index=True).sort_values(
            ["length", "doc_id", "start"], ascending=[False, True, True], kind="stable", ignore_index=True
        )
        placed = np.array(best_fit_decreasing(rows["length"].tolist(), window), dtype=np.int64).reshape(-1, 2)
        rows["sequence_id"] = (TaskContext.get().partitionId() << 40) + placed[:, 0]
        rows["offset"] = placed[:, 1]
        yield rows

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"
    return pieces.repartition("doc_id", "start").mapInPandas(pack, schema)


def pack_documents(docs: DataFrame, window: int = WINDOW, vocabulary: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Cut and pack whole documents (doc_id, text): one row per piece with its ids, sequence_id and offset."""
    numbered = cut_documents(docs, window, vocabulary, end_id).withColumn("piece", F.monotonically_increasing_id())
    pieces = Scratch(docs.sparkSession, "packing").write("pieces", numbered)
    return pieces.select("piece", "ids").join(pack_pieces(pieces.drop("ids"), window), "piece").select(
        "doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"
    )


def sequences(packed: DataFrame, window: int = WINDOW, padding_id: int = END_ID) -> DataFrame:
    """The packed training windows: sequence_id, its ids padded to ``window``, and the documents in it.

    ``packed`` is the result of ``pack_pieces`` with the pieces' ids.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    gathered = packed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("filled"))
    padding = F.expr(f"unhex(repeat('{padding_id.to_bytes(4, 'little').hex()}', cast({window} - filled as int)))")
    joined = F.aggregate("parts", F.expr("x''"), lambda ids, part: F.concat(ids, part["ids"]))
    return gathered.select(
        "sequence_id", F.concat(joined, padding).alias("ids"), F.col("parts.doc_id").alias("doc_ids"), "filled"
    )
