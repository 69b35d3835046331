"""Preprocessing jobs over the feature-table physicians.

Feature-table physicians hold a licence slot and at least one payment row; training rows
have set 'train'. Every learned level set comes from training rows only and is applied
unchanged to all rows, so test rows never change what was learned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytrail.functions.levels import PRODUCT_LEVELS, SPECIALTY_LEVELS
from paytrail.operators import preprocess as pp
from paytrail.operators.entities import feature_physicians, nominal_columns
from paytrail.operators.rollup import LABEL
from paytrail.plans.payment_features import cleaned_payments, leak_safe_feature_table
from paytrail.plans.sql_text import clean_payments_select, typed_physicians_select
from paytrail.sources.tables import load_physicians
from paytrail.storage import stored

NOMINAL = ["set", "city", "state", *SPECIALTY_LEVELS]
ONE_HOT = [*SPECIALTY_LEVELS, "state"]
POOLED = ["set", "city"]
KEY = "physician_id"


def nominal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nominal columns of every feature-table physician, stored because every step reads them again."""
    physicians = feature_physicians(load_physicians(spark, data_dir), cleaned_payments(spark, data_dir))
    return stored(nominal_columns(physicians), "nominal-columns")


def _training(df: DataFrame) -> DataFrame:
    return df.where(F.col("set") == "train")


def novel_and_unknown_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nominal values outside the training vocabulary become 'new'; missing values 'none'."""
    rows = nominal_rows(spark, data_dir)
    return pp.with_novel_levels(rows, _training(rows), NOMINAL).select("id", *NOMINAL)


def _pooled_city(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = nominal_rows(spark, data_dir).select("id", "set", "city")
    leveled = pp.with_novel_levels(rows, _training(rows), ["city"])
    train = _training(leveled)
    kept = pp.kept_levels(pp.level_counts(train, ["city"]), F.lit(float(train.count())))
    return pp.pool_rare(leveled, kept, ["city"]).select("id", "set", "city")


def rare_level_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """City levels under 1% of training rows pooled into 'other'."""
    return _pooled_city(spark, data_dir)


def level_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of the pooled city among training rows, numbered from 0 in code-point order."""
    train = _training(_pooled_city(spark, data_dir))
    counts = train.groupBy(F.col("city").alias("level")).agg(F.count(F.lit(1)).alias("n_train"))
    # one row per kept level, at most about a hundred
    order = F.row_number().over(Window.orderBy("level")) - 1
    return counts.select("level", order.cast("int").alias("level_index"), "n_train")


def near_zero_variance_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-zero-variance decision for set and pooled city over training rows."""
    train = _training(_pooled_city(spark, data_dir))
    return pp.near_zero_variance(train, POOLED)


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of the training levels of the three specialty levels and the state."""
    rows = nominal_rows(spark, data_dir)
    leveled = pp.with_novel_levels(rows, _training(rows), ONE_HOT)
    model = pp.OneHot(inputCols=ONE_HOT).fit(_training(leveled))
    return model.transform(leveled.select("id", *ONE_HOT))


def fit_preprocessing(train: DataFrame):
    """Fit the whole chain on training feature rows (leak-safe or not); returns a ``PipelineModel``."""
    pipeline = pp.preprocessing_pipeline(
        zero_fill=list(PRODUCT_LEVELS), novel=NOMINAL, one_hot=ONE_HOT, pooled=POOLED,
        nominal_checked=POOLED, not_predictors=[KEY, LABEL])
    return pipeline.fit(train)


def preprocess_physician_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leak-safe feature table, preprocessed by a chain fitted on its training rows."""
    table = stored(leak_safe_feature_table(spark, data_dir), "features")
    model = fit_preprocessing(_training(table))
    return model.transform(table)


def constant_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictors that hold a single value over the preprocessed training rows, and are removed."""
    table = stored(leak_safe_feature_table(spark, data_dir), "features")
    model = fit_preprocessing(_training(table))
    dropped = model.stages[-1]._state()["drop"]
    return spark.createDataFrame([(c,) for c in dropped], "column_name string") if dropped else \
        spark.createDataFrame([], "column_name string")


_P = f"p AS ({clean_payments_select()})"
_FP = f"""{_P}, ph AS ({typed_physicians_select()}),
fp AS (SELECT id, "set", replace(city, ' ', '_') AS city, state,
  CASE WHEN len(string_split(primary_specialty, '|')) >= 1 THEN string_split(primary_specialty, '|')[1] END
    AS primary_specialty_1,
  CASE WHEN len(string_split(primary_specialty, '|')) >= 2 THEN string_split(primary_specialty, '|')[2] END
    AS primary_specialty_2,
  CASE WHEN len(string_split(primary_specialty, '|')) >= 3 THEN string_split(primary_specialty, '|')[3] END
    AS primary_specialty_3
  FROM ph WHERE coalesce(license_state_1, license_state_2, license_state_3, license_state_4, license_state_5)
    IS NOT NULL AND id IN (SELECT physician_id FROM p WHERE physician_id IS NOT NULL)),
tr AS (SELECT * FROM fp WHERE "set" = 'train')"""


def _novel(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'none' WHEN {c} IN (SELECT {c} FROM tr WHERE {c} IS NOT NULL) "
            f"THEN {c} ELSE 'new' END")


NOVEL_AND_UNKNOWN_LEVELS_SQL = f"WITH {_FP} SELECT id, " + ", ".join(
    f"{_novel(c if c != 'set' else chr(34) + 'set' + chr(34))} AS {c if c != 'set' else chr(34) + 'set' + chr(34)}"
    for c in NOMINAL) + " FROM fp"

_POOL = f"""{_FP},
lv AS (SELECT id, "set", {_novel('city')} AS city FROM fp),
cnt AS (SELECT city, count(*) AS n FROM lv WHERE "set" = 'train' GROUP BY city),
ntr AS (SELECT count(*) AS n FROM tr),
kept AS (SELECT city FROM cnt WHERE n >= 0.01 * (SELECT n FROM ntr)
  UNION SELECT city FROM (SELECT city FROM cnt ORDER BY n DESC, city LIMIT 1)
  WHERE NOT EXISTS (SELECT 1 FROM cnt WHERE n >= 0.01 * (SELECT n FROM ntr))),
pooled AS (SELECT id, "set", CASE WHEN city IN (SELECT city FROM kept) THEN city ELSE 'other' END AS city FROM lv)"""

RARE_LEVEL_POOLING_SQL = f"WITH {_POOL} SELECT id, \"set\", city FROM pooled"

LEVEL_INDEX_SQL = f"""WITH {_POOL}
SELECT city AS level, CAST(row_number() OVER (ORDER BY city) - 1 AS INTEGER) AS level_index, count(*) AS n_train
FROM (SELECT city FROM pooled WHERE "set" = 'train') GROUP BY city"""

NEAR_ZERO_VARIANCE_COLUMNS_SQL = f"""WITH {_POOL},
long AS (SELECT 'set' AS column_name, "set" AS level FROM pooled WHERE "set" = 'train'
  UNION ALL SELECT 'city', city FROM pooled WHERE "set" = 'train'),
c AS (SELECT column_name, level, count(*) AS n FROM long GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) AS rk FROM c),
s AS (SELECT column_name, count(*) AS n_distinct, max(CASE WHEN rk = 1 THEN n END) AS top,
  max(CASE WHEN rk = 2 THEN n END) AS second FROM r GROUP BY column_name)
SELECT column_name, n_distinct, CAST(top AS DOUBLE) / second AS freq_ratio,
  100.0 * n_distinct / (SELECT n FROM ntr) AS pct_unique,
  n_distinct = 1 OR (coalesce(CAST(top AS DOUBLE) / second > 19, false) AND 100.0 * n_distinct / (SELECT n FROM ntr) <= 10)
    AS dropped
FROM s"""
