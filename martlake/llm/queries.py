"""The operators applied to whole tables: one function of (spark, source folder) each.

The folder holds ``documents.parquet`` (doc_id, text, lang), ``labels.parquet``
(doc_id, quality, toxic), ``benchmark.parquet`` (item_id, text), ``pages.parquet``
(page_id, url, html) and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import (
    decontamination, html_text, jaccard_join, language, licenses, packing, quality, substring_dedup, token_files,
    toxicity, vector_codes, vector_graph,
)
from martlake.llm.scratch import Scratch
from martlake.session import configure, new_run_root


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{source_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, fixed by its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are 80% alike: doc_id, n_shingles, component_id."""
    return jaccard_join.similar_documents(_table(spark, source_dir, "documents"))


def token_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as token ids, read it back, and fingerprint every document's ids."""
    path = new_run_root(configure(spark), "tokens")
    token_files.write_tokens(_table(spark, source_dir, "documents"), path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the corpus into windows of 2048 tokens; one row per piece of a document."""
    pieces = packing.cut_documents(_table(spark, source_dir, "documents"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity after learning from four fifths of the labels."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels").filter(_fold(5) != 0)
    model = toxicity.train(docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id"))
    scored = docs.select("doc_id", toxicity.scorer(spark, model)("text").alias("score"))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return html_text.main_text(_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and which one of each to keep."""
    return vector_graph.near_duplicates(_table(spark, source_dir, "embeddings"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for quality after learning from four fifths of the labels."""
    labels = _table(spark, source_dir, "labels").filter(_fold(5) != 0)
    return quality.score_documents(_table(spark, source_dir, "documents"), labels).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that carry a licence notice, with the licences named."""
    return licenses.license_notices(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that contain a benchmark item, with the item."""
    return decontamination.contaminated(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document after learning from three quarters of the corpus."""
    docs = _table(spark, source_dir, "documents")
    identify = language.identifier(spark, language.train(docs.filter(_fold(4) != 2)))
    return docs.select("doc_id", identify("text").alias("found")).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"
    )


def vector_code_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as a 16-part code, with the error of the code and of its label's vectors."""
    vectors = _table(spark, source_dir, "embeddings")
    codebooks = vector_codes.train_codebooks(vectors)
    coded = Scratch(spark, "codes").write("coded", vector_codes.encode_vectors(vectors, codebooks))
    return vector_codes.with_group_errors(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256")
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document after passages of 20 words or more that stood earlier in the corpus were removed."""
    return substring_dedup.remove_repeated_passages(_table(spark, source_dir, "documents"))
