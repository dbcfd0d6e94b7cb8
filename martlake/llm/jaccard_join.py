"""Exact Jaccard self-join of documents on word shingles, size-aware and skew-safe.

Two documents link when their sets of five-word shingles are at least 80%
alike; linked documents form components. The join is exact: it compares few
pairs, but no linked pair can escape it.

1. *Rare shingles first.* A distributed count sketch finds the shingles that
   many documents share. Every set is ordered with those last. Two similar sets
   must share something among the first fifth of either, so only that prefix is
   indexed, and passages that a third of the corpus repeats rarely enter it.
2. *Light sets* (few shingles) are indexed by every pair of shingles in their
   prefix, *heavy sets* by single shingles whose inverted lists are scanned.
   Pairs are far more selective but their number grows with the square of the
   prefix; the boundary is the size at which enumerating them starts to cost
   more than scanning the lists, whose mean length the sketch has measured.
3. *Pivots instead of all pairs.* Every inverted list is compared with one
   member only, the one with the fewest rare shingles. Members of lists that
   still span several components are then compared across components. A group of
   thousands of near copies thus costs thousands of comparisons, not millions.

Exact copies are folded into one set before any pair is formed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.scratch import Scratch
from martlake.llm.shingles import mix, shingle_hashes, text_bytes
from martlake.operators.components import connected_components

SIMILARITY = 80  # percent
FREQUENT = 12  # documents that hold a shingle before it counts as frequent
CELL_BITS = 16  # counters per slice of the sketch, as a power of two
BITMAP_BITS = 26  # the frequent set travels as a bitmap of 2**26 bits, 8 MB at any corpus size
COMPARED = 64  # documents that one copy of a pivot's text is compared with, about
_FLUSH = 1 << 21  # hashes a task gathers before it ships its counts

_ENTRY = "doc_id long, n int, rest int, key long, digest binary"


def _slice_bits(spark: SparkSession) -> int:
    """Slices of the count sketch, as a power of two: eight per shuffle partition, 1024 at least.

    The number of shuffle partitions is what the user sizes to the data, so the
    counters grow with the corpus.
    """
    return min(20, max(10, (8 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()))


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, float]:
    """A bitmap over the top bits of a shingle hash, set where many documents share it, and the
    mean length of the inverted lists of all others."""
    spark = docs.sparkSession
    bits = _slice_bits(spark)

    def packed(hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if sum(map(len, hashes)):  # a task may hold empty texts only
            top = np.sort(np.concatenate(hashes) >> np.uint64(64 - bits - CELL_BITS))
            slices = (top >> np.uint64(CELL_BITS)).astype(np.int32)
            cells = top.astype(np.uint16)
            starts = np.flatnonzero(np.diff(slices, prepend=-1))
            parts = [c.tobytes() for c in np.split(cells, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(slices[starts]), pa.array(parts, pa.binary())], ["slice", "cells"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                hashes = shingle_hashes(text)
                held.append(hashes)
                size += len(hashes)
                if size >= _FLUSH:
                    yield from packed(held)
                    held, size = [], 0
        yield from packed(held)

    def select(table: pa.Table) -> pa.Table:
        counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for cells in table["cells"]:
            counts += np.bincount(np.frombuffer(cells.as_buffer(), dtype=np.uint16), minlength=1 << CELL_BITS)
        frequent, rare = counts >= FREQUENT, counts[counts < FREQUENT]
        fold = bits + CELL_BITS - BITMAP_BITS
        packed_bits = np.packbits(frequent.reshape(-1, 1 << fold).any(axis=1))
        return pa.table({
            "slice": table["slice"][:1].cast(pa.int32()),
            "bitmap": pa.array([packed_bits.tobytes()], pa.binary()),
            "rows": pa.array([float(rare.sum())]),
            "scanned": pa.array([float((rare * rare).sum())]),
        })

    counted = docs.select("text").mapInArrow(count, "slice int, cells binary").groupBy("slice").applyInArrow(
        select, "slice int, bitmap binary, rows double, scanned double"
    )
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), dtype=np.uint8)
    width = len(bitmap) >> bits
    rows = scanned = 0.0
    for row in counted.toLocalIterator():
        bitmap[row.slice * width : (row.slice + 1) * width] = np.frombuffer(row.bitmap, dtype=np.uint8)
        rows, scanned = rows + row.rows, scanned + row.scanned
    return bitmap, scanned / rows if rows else 1.0


def _prefix_length(n: int, similarity: int) -> int:
    """Shingles of a set of ``n`` of which any similar set holds at least one."""
    return n - -(-similarity * n // 100) + 1


def light_boundary(mean_list: float, similarity: int = SIMILARITY) -> int:
    """The largest set size for which enumerating pairs costs no more than scanning lists.

    A prefix of p shingles takes p(p+1)/2 pairs, or p lists of ``mean_list`` entries
    that are written and then read.
    """
    n = 4
    while _prefix_length(n + 1, similarity) + 1 <= 2 * (1 + mean_list):
        n += 1
    return n


def index_entries(docs: DataFrame, bitmap, light: int, similarity: int = SIMILARITY) -> DataFrame:
    """Per document one row with its set's size and digest, and one row per index key.

    ``rest`` bounds how many shingles the document can share with another one if
    this key is the first that both have.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.frombuffer(bitmap.value, dtype=np.uint8)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            heads, found = [], []
            for doc_id, text in zip(ids, text_bytes(batch.column(1))):
                hashes = shingle_hashes(text)
                n = len(hashes)
                heads.append((doc_id, n, hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()))
                if n < 4 or doc_id is None:  # so small a set is 80% like itself alone
                    continue
                at = (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
                frequent = (flags[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
                ordered = np.concatenate([hashes[~frequent], hashes[frequent]])
                p = _prefix_length(n, similarity)
                if n <= light:
                    first, second = np.triu_indices(p + 1, 1)
                    found.append((doc_id, n, n + 1 - second, mix(mix(ordered[first]) + ordered[second])))
                if 100 * n >= similarity * light:  # heavy, or near enough in size to a heavy set
                    found.append((doc_id, n, np.arange(n, n - p, -1), ordered[:p]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([h[0] for h in heads], pa.int64()),
                    pa.array([h[1] for h in heads], pa.int32()),
                    pa.nulls(len(heads), pa.int32()),
                    pa.nulls(len(heads), pa.int64()),
                    pa.array([h[2] for h in heads], pa.binary()),
                ],
                ["doc_id", "n", "rest", "key", "digest"],
            )
            if found:
                lengths = [len(keys) for *_, keys in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([f[0] for f in found], lengths), pa.int64()),
                        pa.array(np.repeat([f[1] for f in found], lengths).astype(np.int32)),
                        pa.array(np.concatenate([f[2] for f in found]).astype(np.int32)),
                        pa.array(np.concatenate([f[3] for f in found]).view(np.int64)),
                        pa.nulls(sum(lengths), pa.binary()),
                    ],
                    ["doc_id", "n", "rest", "key", "digest"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(emit, _ENTRY)


def _possible(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose id may be among ``wanted``, so that few texts are shuffled.

    The ids travel as a bitmap of 2**24 bits in 2**18 rows, whatever their number. A full
    bitmap lets every document through; the join behind it decides.
    """
    def bit(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(1 << 24))

    words = wanted.select(F.shiftright(bit("doc_id"), 6).alias("word"), F.pmod(bit("doc_id"), F.lit(64)).cast("int").alias("at"))
    bitmap = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("bits"))
    return docs.withColumn("word", F.shiftright(bit("doc_id"), 6)).join(F.broadcast(bitmap), "word").filter(
        F.getbit("bits", F.pmod(bit("doc_id"), F.lit(64)).cast("int")) == 1
    ).drop("word", "bits")


def linked_pairs(pairs: DataFrame, docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets are similar enough, compared in full.

    Texts are brought to the pairs by one join; a document that many pairs name as
    ``a`` is spread over as many tasks as its pairs need.
    """
    shares = pairs.groupBy("a").agg(F.ceil(F.count("*") / F.lit(COMPARED)).alias("shares"))
    dealt = pairs.join(shares, "a").select("a", "b", F.pmod(F.xxhash64("b"), "shares").alias("salt"))
    sides = dealt.select("a", "salt", F.col("b").alias("doc_id"), F.lit(1).alias("turn")).unionByName(
        dealt.select("a", "salt", F.col("a").alias("doc_id"), F.lit(0).alias("turn")).distinct()
    )
    texts = _possible(docs.select(F.col("doc_id").cast("long"), "text"), sides.select("doc_id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, first = None, []
        for batch in batches:
            found = []
            columns = [batch.column(i).to_pylist() for i in range(4)]
            for a, salt, b, turn, text in zip(*columns, text_bytes(batch.column(4))):
                hashes = shingle_hashes(text)
                if (a, salt) != at:
                    at, first = (a, salt), []
                if not len(hashes):  # an empty row beside another one with the same doc_id
                    continue
                if turn == 0:
                    first.append(hashes)
                    continue
                for other in first:
                    spot = np.minimum(np.searchsorted(other, hashes), len(other) - 1)
                    common = int((other[spot] == hashes).sum())
                    if 100 * common >= similarity * (len(other) + len(hashes) - common):
                        found.append((a, b))
                        break
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

    return (
        sides.hint("merge").join(texts, "doc_id")  # the pairs grow with the corpus: never broadcast them
        .select("a", "salt", "doc_id", "turn", "text")
        .repartition("a", "salt")
        .sortWithinPartitions("a", "salt", "turn")
        .mapInArrow(compare, "a long, b long")
    )


def _may_link(a: str, b: str, similarity: int) -> Column:
    """Whether two index entries of one key leave room for enough common shingles."""
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    need = F.ceil(F.lit(similarity) * total / F.lit(100 + similarity))
    return F.least(F.col(f"{a}.rest"), F.col(f"{b}.rest")) >= need


def _leads(similarity: int) -> Column:
    """Whether a set as large as this entry's, or larger, can be similar if the entry is the first in common.

    Of two similar sets the smaller one's entry always leads, so a list without such an entry links nothing.
    """
    return F.col("rest") >= F.ceil(F.lit(2 * similarity) * F.col("n") / F.lit(100 + similarity))


def similar_documents(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest linked doc_id).

    Documents without words or text have no shingles and stand alone. Rows that
    share a doc_id count as one document and are linked by it; a row without one
    has no component. Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "jaccard-join")
    docs = docs.select("doc_id", "text")
    flags, mean_list = frequent_shingles(docs)
    bitmap = spark.sparkContext.broadcast(flags.tobytes())
    index = scratch.write("index", index_entries(docs, bitmap, light_boundary(mean_list, similarity), similarity))
    sets = index.filter(F.col("digest").isNotNull()).select("doc_id", "n", "digest")
    first = sets.filter("n > 0").groupBy("digest").agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
    members = scratch.write("members", sets.join(first, "digest", "left").select(
        "doc_id", "n", F.coalesce("set_id", "doc_id").alias("set_id"), F.coalesce("copies", F.lit(1)).alias("copies")
    ))

    entries = index.filter(F.col("digest").isNull()).drop("digest")
    shared = entries.groupBy("key").agg(F.count("*").alias("held"), F.max(_leads(similarity)).alias("leads"))
    shared = shared.filter("held > 1 and leads").select("key", "held")
    lists = scratch.write("lists", entries.join(shared, "key"))
    scratch.drop("index")

    pivots = lists.groupBy("key").agg(
        F.min(F.struct((F.col("n") - F.col("rest")).alias("at"), "doc_id", "n", "rest")).alias("p")
    ).select("key", "p.doc_id", "p.n", "p.rest")
    # A set's first document stands in the same lists as its further copies, so only the first is compared.
    copies = members.filter("copies > 1 and doc_id != set_id").select("doc_id", "set_id").distinct()
    folded = scratch.write("folded", copies.join(members.filter("doc_id = set_id"), "doc_id", "left_anti").select("doc_id").distinct())
    near = scratch.write("near", lists.alias("x").join(pivots.alias("p"), "key").filter(
        (F.col("x.doc_id") != F.col("p.doc_id")) & _may_link("x", "p", similarity)
    ).select(F.col("p.doc_id").alias("a"), F.col("x.doc_id").alias("b")).distinct()
    .join(folded.select(F.col("doc_id").alias("b")), "b", "left_anti").select("a", "b"))
    # Rows with one doc_id but different texts belong together, whatever their sets.
    several = members.groupBy("doc_id").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).filter("low != high")
    same = members.join(several, "doc_id").select(F.col("set_id").alias("a"), F.col("doc_id").alias("b")).filter("a != b")
    links = scratch.write("links", linked_pairs(near, docs, similarity).unionByName(same))
    labels = scratch.write("labels", connected_components(links, "a", "b"))

    # A list of two holds nothing but its pivot and a document already compared with it.
    placed = labels.select(F.col("node").alias("doc_id"), "component")
    labelled = scratch.write("labelled", lists.filter("held > 2").drop("held").join(folded, "doc_id", "left_anti")
        .join(placed, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    mixed = labelled.groupBy("key").agg(
        F.min(F.struct((F.col("n") - F.col("rest")).alias("at"), "doc_id", "component")).alias("p"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    ).filter("low != high").select("key", F.col("p.doc_id").alias("pivot"), F.col("p.component").alias("main"))
    open_lists = scratch.write("open", labelled.join(mixed, "key"))
    across = open_lists.filter("component != main").alias("x").join(open_lists.alias("y"), "key").filter(
        (F.col("x.component") != F.col("y.component")) & (F.col("y.doc_id") != F.col("y.pivot"))
        & _may_link("x", "y", similarity)
    ).select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
    more = scratch.write("more", linked_pairs(scratch.write("across", across), docs, similarity))
    if not more.isEmpty():
        labels = scratch.write("final", connected_components(links.unionByName(more), "a", "b"))

    of_set = labels.select(F.col("node").alias("set_id"), "component")
    return members.join(of_set, "set_id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "set_id").alias("component_id")
    )
