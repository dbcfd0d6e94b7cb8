"""Vectors as short codes: every vector is cut into parts, and every part becomes the
number of the codebook entry nearest to it.

All arithmetic is on integers (256 steps to one), so the result is the same however
Spark deals out the rows. A code is found through a trie: the distinct parts of a batch
are sorted, so parts with the same first dimensions stand together, and one walk, depth
first, adds up the distances to all entries dimension by dimension. What a prefix has
gathered is shared by every part below it; at a leaf the smallest sum names the entry.

Codebooks start from the vectors with the smallest ids and move to the mean of their
parts in a few rounds. A round reads the vectors once and shuffles only one row of sums
per codebook entry and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 256  # integer steps to one
PARTS = 16
ENTRIES = 64  # per codebook; two hexadecimal digits hold up to 256
ROUNDS = 2
LARGEST = 1 << 18  # beyond it squared distances would not fit 64-bit integers
SUBTREE = 4096  # leaves whose distances are held together


def _below(parts: np.ndarray, depth: int, gathered: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Distances of all ``parts`` (one subtree's leaves, sorted) to all entries, level by level."""
    sums, node = gathered[None, :], np.zeros(len(parts), dtype=np.int64)
    opens = np.zeros(len(parts), dtype=bool)
    opens[0] = True
    for k in range(depth, parts.shape[1]):
        opens[1:] |= parts[1:, k] != parts[:-1, k]
        first = np.flatnonzero(opens)
        sums = sums[node[first]] + (parts[first, k, None] - entries[:, k]) ** 2
        node = np.cumsum(opens) - 1
    return sums[node]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part and its squared distance; ties go to the lower number.

    ``parts`` are distinct integer rows in lexicographic order.
    """
    nearest, distance = np.zeros(len(parts), dtype=np.int64), np.zeros(len(parts), dtype=np.int64)
    stack = [(0, len(parts), 0, np.zeros(len(entries), dtype=np.int64))] if len(parts) else []
    while stack:
        low, high, depth, gathered = stack.pop()
        if high - low <= SUBTREE or depth == parts.shape[1]:
            sums = _below(parts[low:high], depth, gathered, entries)
            nearest[low:high] = sums.argmin(axis=1)
            distance[low:high] = sums.min(axis=1)
            continue
        values = parts[low:high, depth]
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), high - low]
        for start, end in zip(cuts[:-1], cuts[1:]):
            reached = gathered + (values[start] - entries[:, depth]) ** 2
            stack.append((low + start, low + end, depth + 1, reached))
    return nearest, distance


def _cut(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow list column as integers: vector, part, dimension within the part."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    padded = np.zeros((len(column), PARTS * width), dtype=np.int64)
    padded[:, : values.shape[1]] = np.floor(values * STEPS)
    return padded.reshape(len(column), PARTS, width)


def _assign(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry number and squared distance of every part of every vector."""
    codes = np.zeros(vectors.shape[:2], dtype=np.int64)
    distances = np.zeros_like(codes)
    for part in range(PARTS):
        distinct, place = np.unique(vectors[:, part], axis=0, return_inverse=True)
        nearest, distance = nearest_entries(distinct, codebooks[part])
        codes[:, part], distances[:, part] = nearest[place.ravel()], distance[place.ravel()]
    return codes, distances


def _comparable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding of the rows whose vectors can be coded."""
    missing = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST))
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    kept = rows.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~missing)
    first = kept.select("vec_id", F.size("embedding").alias("n")).orderBy(F.col("vec_id").asc_nulls_last(), "n").first()
    return kept.filter(F.size("embedding") == (first.n if first else 0))


def _moved(kept: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the mean of its parts, rounded down."""
    width = codebooks.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*codebooks.shape[:2], width + 1), dtype=np.int64)  # the last column counts
        for batch in batches:
            vectors = _cut(batch.column(0), width)
            codes, _ = _assign(vectors, codebooks)
            for part in range(PARTS):
                np.add.at(sums[part, :, :width], codes[:, part], vectors[:, part])
                sums[part, :, width] += np.bincount(codes[:, part], minlength=codebooks.shape[1])
        part, entry = np.nonzero(sums[:, :, width])
        columns = [part, entry, *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["part", "entry", *[f"sum{k}" for k in range(width)], "n"]
    sums = kept.select("embedding").mapInArrow(add_up, ", ".join(f"{name} long" for name in names))
    moved = codebooks.copy()
    for row in sums.groupBy("part", "entry").agg(*[F.sum(name).alias(name) for name in names[2:]]).collect():
        moved[row.part, row.entry] = [row[f"sum{k}"] // row.n for k in range(width)]
    return moved


def train_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks (part, entry, dimension) learned from all rows of ``vectors``.

    There are as many entries as there are vectors, ``ENTRIES`` at most.
    """
    kept = _comparable(vectors)
    seeds = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").collect()
    if not seeds:
        return np.zeros((PARTS, 0, 1), dtype=np.int64)
    width = -(-len(seeds[0].embedding) // PARTS)
    codebooks = _cut(pa.array([row.embedding for row in seeds], pa.list_(pa.float64())), width).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        codebooks = _moved(kept, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hexadecimal digits per part) and error, the squared distance
    between the vector and what its code stands for, in integer steps.

    Rows without a vector, and vectors with missing, non-finite or huge components
    (beyond 2**18), have no code and are left out; so are vectors of another length than
    the one with the smallest id. A length that 16 does not divide is filled up with
    zeros. Repeated rows all stay.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, distances = _assign(_cut(batch.column(2), codebooks.shape[2]), codebooks)
            digits = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(digits, pa.string()), pa.array(distances.sum(axis=1))],
                ["vec_id", "label", "code", "error"],
            )

    kept = _comparable(vectors)
    label = kept.schema["label"].dataType.simpleString()
    return kept.mapInArrow(encode, f"vec_id long, label {label}, code string, error long")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and dimension, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_group_errors(coded: DataFrame) -> DataFrame:
    """Add label_error, the error summed over all rows of the same label (NULL is one label)."""
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
