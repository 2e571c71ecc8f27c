"""The corpus pipeline on small made-up documents."""

from odd_rows import SCHEMA, documents, odd_documents, prose
from pyspark.sql import functions as F

import corpus_pipeline


def folder(docs, labels, path: str) -> str:
    docs.write.parquet(f"{path}/documents.parquet")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_take_effect(spark, tmp_dir):
    texts = [prose(i * 5 + 1, 90) for i in range(60)]
    junk = [prose(i * 3 + 2, 90).replace(" ", " ## ") for i in range(20)]
    copies = [texts[0], texts[1] + " end"]
    docs = documents(spark, [(t, "ab"[i % 2]) for i, t in enumerate(texts + copies + junk)])
    labels = docs.select("doc_id", (F.col("doc_id") < 62).cast("int").alias("quality"))
    path = folder(docs, labels, tmp_dir)
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, path).checkpoint()
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        if name == "quality":
            assert ids == set(range(62))
        if name == "near_duplicates":
            assert ids == set(range(60))
    assert corpus_pipeline.run(spark, path).agg(F.sum("length")).first()[0] > 0


def test_odd_and_empty_tables(spark, tmp_dir):
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int")
    assert corpus_pipeline.run(spark, folder(odd_documents(spark), labels, f"{tmp_dir}/odd")).count() > 0
    empty = folder(spark.createDataFrame([], SCHEMA), labels.limit(0), f"{tmp_dir}/empty")
    assert corpus_pipeline.run(spark, empty).count() == 0
