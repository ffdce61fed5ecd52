"""Credit scorecards: default scores that are sums of readable points for each feature.

Numbers are cut into ranges at quantiles of the training rows; each range, text and
missing value gets the log-odds of default among its training rows, less the feature's
average. Features whose values differ no more than chance would have it shrink to nothing
(James-Stein, from the chi-square statistic). One common factor corrects for features
that tell the same story.

Everything is learnt from grouped counts, so any number of scorecards, told apart by
the column ``model``, takes the same few passes over the training rows as one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.plans.features import training_frame
from tidemark.plans.model import KEYS, SPLIT_DATE, TARGET
from tidemark.sources import tables

MODEL = "model"
RANGES = 10
SMOOTHING = 20.0  # rows of the overall default rate mixed into every value
REASONS = 3
NO_LIMIT = float("inf")
VALUE = ("value", "above", "up_to")


def feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (*KEYS, TARGET, MODEL)]


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def _number(name: str) -> Column:
    """The column as a double; NaN counts as missing."""
    return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def value_counts_of(training: DataFrame) -> DataFrame:
    """(model, feature, value, above, up_to, n, bad): training rows and defaults of every text or range of numbers."""
    training = training.where(F.col(MODEL).isNotNull())
    texts = [c for c in feature_names(training) if _is_text(training, c)]
    numeric = [c for c in feature_names(training) if c not in texts]
    at = [i / RANGES for i in range(1, RANGES)]
    cuts = training.groupBy(MODEL).agg(*[F.percentile_approx(_number(c), at, 10_000).alias(c) for c in numeric])
    # Nine numbers for each model and feature.
    limits = {r[MODEL]: [r[c] or [NO_LIMIT] * (RANGES - 1) for c in numeric] for r in cuts.collect()}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # By model: rows and defaults of every feature's ranges; missing numbers come last.
        found: dict[object, np.ndarray] = {}
        for pdf in batches:
            for model, rows in pdf.groupby(MODEL):
                counts = found.setdefault(model, np.zeros((len(numeric), 2, RANGES + 1)))
                for c, below, (n, bad) in zip(numeric, limits[model], counts):
                    v = rows[c].to_numpy(float)
                    place = np.where(np.isnan(v), RANGES, np.searchsorted(below, v))
                    n += np.bincount(place, minlength=RANGES + 1)
                    bad += np.bincount(place, rows[TARGET], RANGES + 1)
        for model, counts in found.items():
            for c, below, (n, bad) in zip(numeric, limits[model], counts):
                ranges = {"above": [-NO_LIMIT, *below, np.nan], "up_to": [*below, NO_LIMIT, np.nan], "n": n.astype(int), "bad": bad.astype(int)}
                yield pd.DataFrame({MODEL: model, "feature": c, "value": None, **ranges}).query("n > 0")

    kind = training.schema[MODEL].dataType.simpleString()
    numbers = training.select(MODEL, F.coalesce(TARGET, F.lit(0)).alias(TARGET), *[_number(c).alias(c) for c in numeric])
    counts = numbers.mapInPandas(counted, f"{MODEL} {kind}, feature string, value string, above double, up_to double, n long, bad long")
    counts = counts.groupBy(MODEL, "feature", *VALUE).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    if texts:
        at = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in texts])).alias("at")
        seen = training.select(MODEL, TARGET, at).groupBy(MODEL, "at.feature", "at.value").agg(F.count(F.lit(1)).alias("n"), F.sum(TARGET).alias("bad"))
        counts = counts.unionByName(seen, allowMissingColumns=True)
    return counts


def raw_points(counts: DataFrame, training: DataFrame) -> DataFrame:
    """(model, feature, value, above, up_to, points) before the common factor; points average 0 over the training rows."""
    overall = training.groupBy(MODEL).agg(((F.sum(TARGET) + 0.5) / (F.count(F.lit(1)) + 1)).alias("rate"))
    rate, n, bad = F.col("rate"), F.col("n"), F.col("bad")
    odds = counts.join(F.broadcast(overall), MODEL).withColumn(
        "odds", _logit((bad + SMOOTHING * rate) / (n + SMOOTHING)) - _logit(rate)
    )
    chi_square = F.sum(n * F.pow(bad / n - rate, 2) / (rate * (1 - rate)))
    by_feature = odds.groupBy(MODEL, "feature").agg(
        (F.sum(n * F.col("odds")) / F.sum(n)).alias("mean"),
        F.greatest(F.lit(0.0), 1 - F.try_divide(F.count(F.lit(1)) - 1, chi_square)).alias("trust"),
    )
    points = F.coalesce(F.col("trust"), F.lit(0.0)) * (F.col("odds") - F.col("mean"))
    # A model has one row for each feature here.
    return odds.join(F.broadcast(by_feature), [MODEL, "feature"]).select(MODEL, "feature", *VALUE, points.alias("points"))


def with_points(rows: DataFrame, card: DataFrame) -> DataFrame:
    """``rows`` with ``<feature>_points`` for every feature; values that the card doesn't know get 0."""
    names = feature_names(rows)
    numeric = [c for c in names if not _is_text(rows, c)]
    # At most RANGES + 1 ranges for each model and feature, in order; the one of missing numbers comes last.
    ranges: dict[object, dict[str, list[tuple[float, float, float]]]] = defaultdict(lambda: defaultdict(list))
    for r in card.where(F.col("feature").isin(numeric)).fillna(0.0, ["points"]).orderBy(F.asc_nulls_last("up_to")).collect():
        ranges[r[MODEL]][r.feature].append((np.nan, np.nan, r.points) if r.above is None else (r.above, r.up_to, r.points))
    known = {}
    for model, features in ranges.items():
        known[model] = {c: np.array(found if np.isnan(found[-1][0]) else [*found, (np.nan, np.nan, 0.0)]).T for c, found in features.items()}

    @F.pandas_udf(", ".join(f"`{c}` double" for c in numeric))
    def looked_up(models: pd.Series, values: pd.DataFrame) -> pd.DataFrame:
        points = np.zeros(values.shape)
        numbers = values.to_numpy(float)
        for model, at in models.groupby(models).indices.items():
            for i, c in enumerate(numeric):
                if c in known.get(model, {}):
                    (above, up_to, worth), v = known[model][c], numbers[at, i]
                    place = np.searchsorted(up_to, v)
                    points[at, i] = np.where(np.isnan(v) | (above[place] < v), worth[place], 0.0)
        return pd.DataFrame(points, columns=numeric)

    found = rows.withColumn("_found", looked_up(F.col(MODEL), F.struct(*[_number(c).alias(c) for c in numeric]))).select(
        *rows.columns, *[F.col("_found")[c].alias(f"{c}_points") for c in numeric]
    )
    for c in names:
        if c not in numeric:
            texts = card.where(F.col("feature") == c).select(F.col(MODEL).alias("_model"), F.col("value").alias("_value"), F.col("points").alias("_points"))
            found = found.join(texts, (F.col(MODEL) == F.col("_model")) & F.col(c).eqNullSafe(F.col("_value")), "left").select(
                *found.columns, F.coalesce("_points", F.lit(0.0)).alias(f"{c}_points")
            )
    return found


def total_points(names: Sequence[str]) -> Column:
    return sum((F.col(f"{c}_points") for c in names), F.lit(0.0))


def learn(training: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Learn a scorecard for each ``model`` of the training rows and save them under ``root``.

    Returns the card (model, feature, value, above, up_to, points) and (model, base).
    A number belongs to the range above ``above`` and up to ``up_to``; missing
    numbers have neither.
    """
    spark = training.sparkSession
    raw_points(value_counts_of(training), training).write.parquet(f"{root}/raw_points")
    raw = spark.read.parquet(f"{root}/raw_points")
    scored = with_points(training, raw).select(MODEL, TARGET, total_points(feature_names(training)).alias("x"))
    good, bad = (F.when(F.col(TARGET) == flag, F.col("x")) for flag in (0, 1))
    middle, gap = (F.avg(good) + F.avg(bad)) / 2, F.avg(bad) - F.avg(good)
    spread = (F.coalesce(F.var_pop(good) * F.count(good), F.lit(0.0)) + F.coalesce(F.var_pop(bad) * F.count(bad), F.lit(0.0))) / F.count("x")
    factor, rate = F.coalesce(F.try_divide(gap, spread), F.lit(1.0)), (F.sum(TARGET) + 0.5) / (F.count("x") + 1)
    scored.groupBy(MODEL).agg(factor.alias("factor"), (_logit(rate) - factor * F.coalesce(middle, F.lit(0.0))).alias("base")).write.parquet(f"{root}/base")
    base = spark.read.parquet(f"{root}/base")
    raw.join(F.broadcast(base), MODEL).select(MODEL, "feature", *VALUE, (F.col("points") * F.col("factor")).alias("points")).write.parquet(f"{root}/scorecard")
    return spark.read.parquet(f"{root}/scorecard"), base.select(MODEL, "base")


def score(rows: DataFrame, card: DataFrame, base: DataFrame) -> DataFrame:
    """``rows`` with ``base``, the points of every feature and ``score``, the probability of default (NULL without a model)."""
    found = with_points(rows, card).join(F.broadcast(base), MODEL, "left")
    return found.withColumn("score", 1 / (1 + F.exp(-(F.col("base") + total_points(feature_names(rows))))))


def main_reasons(names: Sequence[str]) -> list[Column]:
    """``reason_1`` and so on: the features that add most to the risk, ties in column order."""
    ranked = F.array_sort(F.filter(
        F.array(*[F.struct((-F.col(f"{c}_points")).alias("less"), F.lit(i).alias("place"), F.lit(c).alias("name")) for i, c in enumerate(names)]),
        lambda r: r.less < 0,
    ))
    return [F.get(ranked, F.lit(k)).getField("name").alias(f"reason_{k + 1}") for k in range(REASONS)]


def credit_scorecard(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Learn a scorecard from the earlier applications in ``folder`` and explain the scores of the later ones.

    The scorecard is saved as the table ``<out>/scorecard``.
    """
    root = out or tables.run_folder(spark, "scorecard")
    rows = tables.written(training_frame(spark, folder).withColumn(MODEL, F.lit("default")), "scorecard_rows")
    card, base = learn(rows.where(F.col("loan_start_date") < F.lit(SPLIT_DATE)), root)
    names = feature_names(rows)
    return score(rows.where(F.col("loan_start_date") >= F.lit(SPLIT_DATE)), card, base).select(
        *KEYS, F.col(TARGET).cast("int").alias(TARGET), "base", *[f"{c}_points" for c in names], "score", *main_reasons(names)
    )
