"""Find benchmark items inside training documents, with DataFrame functions only.

A document is contaminated by an item when it holds at least 80% of the item's
distinct five-word shingles. Items are short and documents can be very long, so
the usual similarity of whole sets says nothing; what counts is containment.

*Search.* Items are partitioned by the size of their shingle sets. In each
partition every item is represented by its smallest shingle hashes, as many as the
partition's largest item needs for a guarantee: a document that holds 80% of the
item must hold at least one of them. Documents are probed with their own hashes
below the largest one kept, a fraction of the total.

*Verification.* Only documents with a hit are read again, and the share of each
hit item that they hold is counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.scratch import Scratch

WIDTH = 5
CONTAINMENT = 80  # percent of an item's shingles
_SPACE = " \t\n\x0b\f\r"


def with_shingles(rows: DataFrame, width: int = WIDTH) -> DataFrame:
    """Add ``shingles``: distinct hashes of all runs of ``width`` lower-cased words in ``text``.

    A shorter text is one run; NULL or blank texts have none.
    """
    words = F.split(F.btrim(F.lower("text"), F.lit(_SPACE)), "[ \\t-\\r]+")
    runs = F.transform(
        F.sequence(F.lit(1), F.size("words") - (width - 1)),
        lambda i: F.xxhash64(*[F.element_at("words", i + k) for k in range(width)]),
    )
    filled = F.col("text").isNotNull() & (F.btrim("text", F.lit(_SPACE)) != "")
    return rows.withColumn("words", F.when(filled, words)).withColumn(
        "shingles",
        F.when(F.col("words").isNull(), F.array().cast("array<long>"))
        .when(F.size("words") >= width, F.array_distinct(runs))
        .otherwise(F.array(F.xxhash64("words"))),
    ).drop("words")


def _kept(size: Column, containment: int) -> Column:
    """Hashes of an item of which a document that contains it must hold at least one."""
    return size - F.ceil(size * containment / 100) + 1


def contaminated(docs: DataFrame, benchmark: DataFrame, containment: int = CONTAINMENT) -> DataFrame:
    """Documents that contain a benchmark item: doc_id, item_id, containment (0.8 to 1).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. An item without words is found nowhere; one of fewer than five words only
    in documents that consist of it. Documents without an id can't be reported.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    docs = docs.select("doc_id", "text")
    items = with_shingles(benchmark.select("item_id", "text").distinct()).filter(F.size("shingles") > 0)
    # The largest size of a partition is one below the next power of two.
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles").cast("double"))) + 1).cast("int") - 1
    items = scratch.write("items", items.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", "shingles",
        F.slice(F.array_sort("shingles"), 1, _kept(largest, containment).cast("int")).alias("smallest"),
    ))
    sketch = scratch.write("sketch", items.select("item", F.explode("smallest").alias("hash")))
    highest = sketch.agg(F.max("hash")).first()[0]
    if highest is None:
        highest = -(2**63)
    probes = with_shingles(docs).select(
        "doc_id", F.explode(F.filter("shingles", lambda h: h <= F.lit(highest))).alias("hash")
    )
    hits = scratch.write("hits", probes.join(sketch, "hash").select("doc_id", "item").distinct())
    suspects = with_shingles(docs.join(hits.select("doc_id").distinct(), "doc_id", "left_semi"))
    held = F.size(F.array_intersect(suspects["shingles"], items["shingles"])) / F.size(items["shingles"])
    return (
        suspects.join(hits, "doc_id").join(items, "item")
        .select("doc_id", "item_id", held.alias("containment"))
        .filter(F.col("containment") * 100 >= containment)
        .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
    )
