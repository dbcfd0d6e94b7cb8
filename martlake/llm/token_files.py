"""Token ids of a corpus in compact, checkable files, in ascending document order.

A token table is a Parquet folder whose rows are *chunks* of whole documents. A
chunk's ids are cut into fixed-size blocks; each block is transposed into byte
planes (all lowest bytes, then all second bytes, and so on) and each plane is
compressed with zstandard. Ids below 65,536 leave the upper planes empty, and the
bytes within a plane resemble each other more than neighbouring ids do. Parquet
carries the planes without compressing them again, commits files atomically and
works on any file system that Spark can reach.

Beside the chunks lies the chunk index: which documents and how many ids each
chunk holds and the number of ids in all chunks before it, so a reader can find
any document or any position without touching the planes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.shingles import text_bytes
from martlake.llm.tokens import encoder, vocabulary_path

END_ID = 0  # closes every document
BLOCK = 1 << 16  # ids whose bytes are transposed together
CHUNK = 1 << 18  # ids after which a chunk ends; a longer document is a chunk of its own

_CHUNK = "part int, chunk int, doc_ids array<long>, lengths array<long>, planes array<binary>"


def to_planes(ids: np.ndarray, compress) -> list[bytes]:
    """Blocks of ids as compressed byte planes, four to a block."""
    planes = []
    for i in range(0, len(ids), BLOCK):
        block = ids[i : i + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [compress(np.ascontiguousarray(block[:, k])) for k in range(4)]
    return planes


def from_planes(planes: list[bytes], decompress) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    blocks = []
    for i in range(0, len(planes), 4):
        columns = [np.frombuffer(decompress(p), dtype=np.uint8) for p in planes[i : i + 4]]
        blocks.append(np.stack(columns, axis=1).reshape(-1).view("<u4"))
    return np.concatenate(blocks) if blocks else np.zeros(0, dtype="<u4")


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write a token table to ``path``.

    An absent text counts as empty: the document is its end id alone. Documents
    without an id come first. Rows that share a doc_id all stay, next to each other.
    """
    vocabulary = vocabulary or vocabulary_path()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=3).compress
        part = TaskContext.get().partitionId()
        chunk, doc_ids, held, size = 0, [], [], 0

        def ready() -> pa.RecordBatch:
            columns = [[part], [chunk], [doc_ids], [[len(h) for h in held]], [to_planes(np.concatenate(held), compress)]]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["part", "chunk", "doc_ids", "lengths", "planes"]
            )

        for batch in batches:
            texts = text_bytes(batch.column(1))
            ids = batch.column(0).to_pylist()
            for at in range(0, len(texts), 256):
                for doc_id, tokens in zip(ids[at : at + 256], encoder(vocabulary).encode(texts[at : at + 256])):
                    doc_ids.append(doc_id)
                    held.append(np.append(tokens, np.uint32(end_id)))
                    size += len(held[-1])
                    if size >= CHUNK:
                        yield ready()
                        chunk, doc_ids, held, size = chunk + 1, [], [], 0
        if held:
            yield ready()

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _CHUNK).write.option("compression", "none").parquet(f"{path}/chunks")

    chunks = spark.read.parquet(f"{path}/chunks").select(
        "part", "chunk", F.element_at("doc_ids", 1).alias("first_doc_id"), F.size("doc_ids").alias("documents"),
        F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n).alias("tokens"),
    )
    # One row per written part: the only window over all parts is over these totals.
    parts = chunks.groupBy("part").agg(F.sum("tokens").alias("in_part")).select(
        "part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before_part")
    )
    within = Window.partitionBy("part").orderBy("chunk")
    chunks.join(parts, "part").select(
        "part", "chunk", "first_doc_id", "documents", "tokens",
        (F.col("before_part") + F.sum("tokens").over(within) - F.col("tokens")).alias("start"),
    ).write.parquet(f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: doc_id, start (ids of all documents before it), n_tokens, and
    ids, its token ids as little-endian unsigned 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, planes = (batch.column(i)[row].as_py() for i in range(4))
                ids = from_planes(planes, decompress)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()),
                        pa.array(start + ends - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([ids[b - n : b].tobytes() for b, n in zip(ends, lengths)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    chunks = spark.read.parquet(f"{path}/chunks")
    index = spark.read.parquet(f"{path}/index").select("part", "chunk", "start")
    return chunks.join(index, ["part", "chunk"]).select("start", "doc_ids", "lengths", "planes").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )
