"""From raw documents to packed training windows.

Each stage is a function of (spark, documents so far, source folder). Its result is
written and read again as the next stage's documents, so a lost executor never costs
more than the current stage. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import decontamination, jaccard_join, language, packing, toxicity
from martlake.llm.scratch import Scratch


def _without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Drop documents by id. The ids are written first, so Spark plans the join by their true number."""
    listed = Scratch(docs.sparkSession, "dropped").write("ids", doc_ids)
    return docs.join(listed, "doc_id", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that score as toxic; the model learns from all labels of these documents."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.filter(toxicity.scorer(spark, model)("text") < 0.5)


def remove_unknown_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays ambiguous."""
    return docs.filter(~language.identifier(spark, language.train(docs))("text")["ambiguous"])


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of similar ones.

    Of rows that share an id one stays. A document without an id goes by its text: it
    stays only if no document with an id is similar.
    """
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)  # beyond all ids
    keyed = docs.withColumn("_key", F.coalesce("doc_id", by_text))
    scratch = Scratch(spark, "copies")
    similar = jaccard_join.similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text"))
    copies = similar.filter("doc_id != component_id").select(F.col("doc_id").alias("_key")).distinct()
    repeated = scratch.write("repeated", keyed.groupBy("_key").count().filter("count > 1").select("_key"))
    copies = scratch.write("copies", copies)
    once = keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    rest = keyed.join(repeated, "_key", "left_anti").unionByName(once)
    return rest.join(copies, "_key", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return _without(docs, decontamination.contaminated(docs, benchmark).select("doc_id").distinct())


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the documents' tokens in windows of 2048; one row per piece, with its ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language", remove_unknown_languages),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.write(f"stage-{number}", stage(spark, docs, source_dir))
    return docs
