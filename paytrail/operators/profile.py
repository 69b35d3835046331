"""Column profiles: type, rows, missing values, numeric summaries and boolean counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.operators.quantiles import interpolated_quantiles

NUMERIC = {"tinyint", "smallint", "int", "bigint", "float", "double"}
INTEGRAL = {"tinyint", "smallint", "int", "bigint"}

PROFILE_COLUMNS = ["column_name", "data_type", "n_rows", "n_missing", "min", "q1", "median", "mean", "q3",
                   "max", "n_true", "n_false"]


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column of ``df``.

    Counts, extremes, exact means and boolean counts come from one aggregate over the table;
    exact interpolated quartiles (position ``1 + (n - 1) p``) come from the distributed rank
    computation, grouped by column after an unpivot of the numeric columns. Means sum an
    exact decimal, so they do not depend on the order of summation.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c, t in df.dtypes:
        aggs.append(F.count(F.col(c)).alias(f"{c}__n"))
        if t in NUMERIC:
            exact = "decimal(38,0)" if t in INTEGRAL else "decimal(38,6)"
            aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max"),
                     (F.sum(F.col(c).cast(exact)).cast("double") / F.count(F.col(c))).alias(f"{c}__mean")]
        if t == "boolean":
            aggs += [F.count_if(F.col(c)).alias(f"{c}__t"), F.count_if(~F.col(c)).alias(f"{c}__f")]
    stats = df.agg(*aggs)

    def field(c: str, suffix: str, dtype: str) -> F.Column:
        name = f"{c}__{suffix}"
        return F.col(name) if name in stats.columns else F.lit(None).cast(dtype)

    rows = [F.struct(
        F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col("_rows").alias("n_rows"),
        (F.col("_rows") - F.col(f"{c}__n")).alias("n_missing"),
        field(c, "min", "double").alias("min"), field(c, "mean", "double").alias("mean"),
        field(c, "max", "double").alias("max"),
        field(c, "t", "bigint").alias("n_true"), field(c, "f", "bigint").alias("n_false"))
        for c, t in df.dtypes]
    base = stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

    numeric = [c for c, t in df.dtypes if t in NUMERIC]
    if numeric:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in numeric
        ])).alias("x")).select("x.*")
        quarts = interpolated_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"], ["q1", "median", "q3"])
        # both sides hold one row per column of the table
        base = base.join(F.broadcast(quarts), "column_name", "left")
    else:
        base = base.select("*", *[F.lit(None).cast("double").alias(q) for q in ["q1", "median", "q3"]])
    return base.select(*PROFILE_COLUMNS)


def profile_sql(source: str, columns: list[tuple[str, str]]) -> str:
    """The same profile in DuckDB SQL over ``source`` (a table or parenthesised query)."""
    parts = []
    for c, t in columns:
        num = t in NUMERIC
        exact = "DECIMAL(38,0)" if t in INTEGRAL else "DECIMAL(38,6)"
        parts.append(
            f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS n_rows, "
            f"CAST(count(*) - count({c}) AS BIGINT) AS n_missing, "
            + (f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
               f"CAST(sum(CAST({c} AS {exact})) AS DOUBLE) / count({c}) AS mean, quantile_cont({c}, 0.75) AS q3, "
               f"CAST(max({c}) AS DOUBLE) AS max, "
               if num else
               "CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, "
               "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max, ")
            + (f"CAST(count(*) FILTER (WHERE {c}) AS BIGINT) AS n_true, "
               f"CAST(count(*) FILTER (WHERE NOT {c}) AS BIGINT) AS n_false"
               if t == "boolean" else "CAST(NULL AS BIGINT) AS n_true, CAST(NULL AS BIGINT) AS n_false")
            + f" FROM {source}")
    return "\nUNION ALL\n".join(parts)
