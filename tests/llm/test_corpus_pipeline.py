from __future__ import annotations

import corpus_pipeline
import pytest
from paytrail.llm import simhash, token_store
from pyspark.sql import functions as F


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_stages_hand_documents_on(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.stored(stage(spark, docs, data_dir), "stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.dtypes == docs.dtypes, name
        if name == "near duplicates":
            groups = simhash.near_duplicates(docs).select("component_id").distinct().count()
            assert out.count() == groups < before
        docs, before = out, out.count()
        assert before > 0
    assert docs.columns[:3] == ["doc_id", "start", "n_tokens"]


def test_stages_keep_columns_of_any_name(spark, sf_dir):
    names = ["row", "doc", "_row", "_position", "position", "_quality", "keep", "readings", "n_words", "a.b"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").limit(300)
    docs = docs.select("*", *(F.concat(F.lit(name), "doc_id").alias(name) for name in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stored(stage(spark, docs, sf_dir), "stage")
        assert out.dtypes == docs.dtypes, name
        assert out.count() and all(out.where(F.col(f"`{n}`") != F.concat(F.lit(n), "doc_id")).count() == 0 for n in names), name


def test_empty_tables_give_no_tokens(spark, sf_dir, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_token_files_keep_the_training_order(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").limit(600)
    mixed = corpus_pipeline.stored(corpus_pipeline.mix_sources(spark, docs, sf_dir), "mixed")
    wanted = [r.doc_id for r in mixed.orderBy(*token_store.stored_order()).collect()]
    index = corpus_pipeline.write_tokens(spark, mixed, sf_dir).orderBy("start").collect()
    assert [r.doc_id for r in index] == wanted != sorted(wanted)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(index, index[1:]))
    assert len(set(wanted)) < len(wanted) and all(a != b for a, b in zip(wanted, wanted[1:]))


def test_repeated_and_unnamed_rows_leave_one(spark):
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(5, text, "x"), (5, text, "x"), (9, text + " more", "y"), (None, text, "z"), (None, "other", "z")],
                                 "doc_id long, text string, root string")
    assert sorted((r.doc_id or 0, r.root) for r in simhash.keep_one_of_each(docs).collect()) == [(0, "z"), (5, "x")]
