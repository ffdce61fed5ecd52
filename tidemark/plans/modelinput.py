"""Model inputs: how well each feature separates defaults, and the training table as numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.running import totals_before
from tidemark.plans import features, reports
from tidemark.plans.model import KEYS, SPLIT_DATE, TARGET
from tidemark.plans.silver import _write
from tidemark.sources import tables

TEXTS = ("Occupation", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour")


def numeric_inputs(training: DataFrame) -> list[str]:
    return [c for c in reports.numeric_feature_columns(training) if c != TARGET]


def feature_power_of(training: DataFrame) -> DataFrame:
    """(feature, rows, defaults, auc) of every numeric feature, exactly.

    Equal values are counted together first; running totals over the sorted
    values then tell how many repaid loans lie below each default.
    """
    names = numeric_inputs(training)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names]))
    counts = (
        training.select(TARGET, pairs.alias("v")).select(TARGET, "v.*").where("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("feature", "value").agg(F.count_if(F.col(TARGET) == 1).alias("bad"), F.count_if(F.col(TARGET) != 1).alias("good"))
    )
    exact = lambda c: c.cast("decimal(19,0)")
    wins = F.sum(exact(F.col("bad")) * exact(2 * F.col("good_before") + F.col("good"))).cast("double")  # counted twice
    found = totals_before(counts, ["good"], ["value"], by=["feature"]).groupBy("feature").agg(
        F.sum("bad").alias("defaults"), F.sum("good").alias("repaid"), wins.alias("wins")
    )
    every = training.sparkSession.createDataFrame([(c,) for c in names], "feature string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return every.join(found, "feature", "left").select(
        "feature", count(F.col("defaults") + F.col("repaid")).alias("rows"), count(F.col("defaults")).alias("defaults"),
        F.when((F.col("defaults") > 0) & (F.col("repaid") > 0), F.col("wins") / 2 / F.col("defaults") / F.col("repaid")).alias("auc"),
    )


def feature_power(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of each numeric feature of the training table."""
    return feature_power_of(features.training_frame(spark, folder))


def _present(name: str) -> Column:
    """The value as a double; NULL if it is missing, NaN or infinite."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def fit_encoding(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the encoding needs to know, from training rows only.

    Scales: (feature, mean, deviation), with no deviation for features that have
    fewer than two values. Shares: (feature, value, share) of defaults for every
    text value; the row without a feature has the share of all rows.
    """
    names = numeric_inputs(train)
    stats = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), _present(c).alias("x")) for c in names]))
    scales = train.select(stats.alias("v")).select("v.*").groupBy("feature").agg(
        F.avg("x").alias("mean"), F.when(F.min("x") < F.max("x"), F.stddev_pop("x")).alias("deviation")
    )
    bad = (F.col(TARGET) == 1).cast("double")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in TEXTS]))
    shares = train.select(bad.alias("bad"), values.alias("v")).groupBy("v.feature", "v.value").agg(F.avg("bad").alias("share"))
    overall = train.agg(F.avg(bad).alias("share")).select(F.lit(None).cast("string").alias("feature"), F.lit(None).cast("string").alias("value"), "share")
    return scales, shares.unionByName(overall)


def encode(df: DataFrame, scales: DataFrame, shares: DataFrame) -> DataFrame:
    """``df`` with standardised numbers (missing ones 0) and default shares in place of texts."""
    scale = {r["feature"]: r for r in scales.collect()}  # one row a column
    overall = [r["share"] for r in shares.where("feature IS NULL").collect()][0]
    columns = {}
    for name in numeric_inputs(df):
        fitted = scale.get(name)
        usable = fitted is not None and bool(fitted["deviation"])
        columns[name] = F.coalesce((_present(name) - fitted["mean"]) / fitted["deviation"], F.lit(0.0)) if usable else F.lit(0.0)
    names = df.columns
    for name in TEXTS:
        own = shares.where(F.col("feature") == name).select(F.col("value").alias(f"{name}__value"), F.col("share").alias(f"{name}__share"))
        df = df.join(own, F.col(name).eqNullSafe(F.col(f"{name}__value")), "left")
        columns[name] = F.coalesce(f"{name}__share", F.lit(overall).cast("double"))
    return df.select(*[columns.get(c, F.col(c)).alias(c) for c in names])


def encoded_training_table(
    spark: SparkSession, folder: str, out: str | None = None, split: dt.date = SPLIT_DATE
) -> DataFrame:
    """Write the training table as numbers, fitted on applications before ``split``.

    The fitted scales and shares are saved beside it, for scoring later rows with
    :func:`encode`.
    """
    root = out or tables.run_folder(spark, "encoded")
    training = tables.written(features.training_frame(spark, folder), "training")
    early = F.col("loan_start_date") < F.lit(split)
    scales, shares = fit_encoding(training.where(early))
    scales = _write(spark, scales, "gold", "encoding_scales", root)
    shares = _write(spark, shares, "gold", "encoding_shares", root)
    part = F.when(early, "train").otherwise("test")
    return _write(spark, encode(training, scales, shares).withColumn("part", part), "gold", "encoded_training_table", root)


# ---- SQL statements (DuckDB) over the raw tables --------------------------------------------

_TRAINING = f"WITH {reports._GOLD}, {reports._TRAINING}"
_NUMBERS = reports._NUMERIC_FEATURES

FEATURE_POWER_SQL = (
    f"{_TRAINING}, v AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS x, default_flag AS y FROM training" for c in _NUMBERS)
    + "), r AS (SELECT feature, y, rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 "
    "AS place FROM v WHERE x IS NOT NULL AND NOT isnan(x)) "
    "SELECT feature, count(*) AS rows, count_if(y = 1) AS defaults, (sum(CASE WHEN y = 1 THEN place END) - defaults * (defaults + 1) / 2) "
    "/ nullif(defaults * (rows - defaults), 0) AS auc FROM r GROUP BY feature"
)

_SHARES = " ".join(
    f"LEFT JOIN (SELECT {c} AS v, avg(default_flag) AS s FROM early GROUP BY 1) s_{c} ON t.{c} IS NOT DISTINCT FROM s_{c}.v" for c in TEXTS
)


def _encoded_sql(name: str) -> str:
    if name in TEXTS:
        return f"coalesce(s_{name}.s, a.share) AS {name}"
    value = f"CASE WHEN isfinite(CAST(t.{name} AS DOUBLE)) THEN t.{name} END"
    return f"CASE WHEN a.d_{name} THEN coalesce(({value} - a.m_{name}) / a.s_{name}, 0.0) ELSE 0.0 END AS {name}"


def _fitted_sql(name: str) -> str:
    value = f"CASE WHEN isfinite(CAST({name} AS DOUBLE)) THEN {name} END"
    return f"avg({value}) AS m_{name}, stddev_pop({value}) AS s_{name}, min({value}) < max({value}) AS d_{name}"


_ORDER = [*_NUMBERS[:21], "Occupation", "SSN_valid", *reports.sqltext.FIN_FEATURES, *features.RATIOS]
ENCODED_TRAINING_TABLE_SQL = (
    f"{_TRAINING}, early AS (SELECT * FROM training WHERE loan_start_date < DATE '{SPLIT_DATE}'), "
    f"a AS (SELECT avg(default_flag) AS share, {', '.join(map(_fitted_sql, _NUMBERS))} FROM early) "
    f"SELECT {', '.join('t.' + k for k in KEYS)}, {', '.join(map(_encoded_sql, _ORDER))}, t.default_flag, "
    f"CASE WHEN t.loan_start_date < DATE '{SPLIT_DATE}' THEN 'train' ELSE 'test' END AS part FROM training t CROSS JOIN a {_SHARES}"
)
