"""The corpus pipeline over the smallest tables: every stage's decisions take effect."""

from __future__ import annotations

import corpus_pipeline


def test_stages_narrow_the_corpus_and_pack_the_rest(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    first = spark.read.parquet(f"{source}/documents.parquet")
    docs, sizes = first, [first.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source).checkpoint()
        assert docs.columns == first.columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.6 * sizes[0]
    packed = corpus_pipeline.run(spark, source)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    text = "one two three four five six seven eight nine ten".split()
    rows = [(7, " ".join(text)), (7, " ".join(text)), (None, " ".join(text)), (9, "\n".join(text)), (3, "quite another text"),
            (None, "a text without an id"), (None, "a text without an id"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.remove_near_copies(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [
        (7, " ".join(text)), (3, "quite another text"), (None, "a text without an id"), (4, None), (5, ""),
    ]))
