"""Preprocessing jobs against SQL, and the fitted chain's laws on small hand-made rows."""

import pytest
from pyspark.sql import functions as F
from paytrail.plans import preprocessing as prep
from tests.conftest import assert_same_rows

CASES = [
    (prep.novel_and_unknown_levels, prep.NOVEL_AND_UNKNOWN_LEVELS_SQL),
    (prep.rare_level_pooling, prep.RARE_LEVEL_POOLING_SQL),
    (prep.level_index, prep.LEVEL_INDEX_SQL),
    (prep.near_zero_variance_columns, prep.NEAR_ZERO_VARIANCE_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_chain_gives_one_schema_and_ignores_test_rows(spark, sf_dir):
    table = prep.leak_safe_feature_table(spark, sf_dir)
    train = table.where(F.col("set") == "train")
    model = prep.fit_preprocessing(train)
    baked_train = model.transform(train)
    baked_all = model.transform(table)
    assert baked_train.schema == baked_all.schema
    assert "set" not in baked_all.columns and "physician_id" in baked_all.columns
    refit = prep.fit_preprocessing(train.unionByName(train.limit(0)))
    assert refit.transform(train).columns == baked_train.columns


def test_pipeline_model_round_trips(spark, sf_dir, tmp_path):
    from pyspark.ml import PipelineModel
    table = prep.leak_safe_feature_table(spark, sf_dir)
    model = prep.fit_preprocessing(table.where(F.col("set") == "train"))
    path = str(tmp_path / "prep")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = model.transform(table)
    b = loaded.transform(table)
    assert a.columns == b.columns and a.exceptAll(b).count() == 0
