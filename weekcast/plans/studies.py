"""Studies of the model inputs and of the test-year error, to choose what to train and plan on."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.stats import msle_terms
from weekcast.ml import encoding, factors
from weekcast.plans.features import FEATURE_COLUMNS
from weekcast.plans.forecast import holdout_predictions, stored_features, train_test

FEATURE_GROUPS = {
    "lags": ["y_lag_pre_year", "y_lag_pre_oneweek", "y_lag_pre_twoweek"],
    "statistics": ["lag_median_pre_weekofyear", "lag_min_pre_weekofyear", "lag_max_pre_weekofyear"],
    "cycle": ["sin_year", "cos_year", "sin_weekofyear", "cos_weekofyear"],
    "trend": ["y_avg_sma"],
    "holidays": ["n_holidays"],
}
# What each level of accuracy_by_level adds up over.
LEVELS = {
    "series": ["product_code", "product_category"],
    "product": ["product_code"],
    "category": ["product_category"],
    "total": [],
}


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation of every two features and of each with demand; null for one that never varies."""
    names = ["order_demand", *FEATURE_COLUMNS]
    factor = factors.factor_of(stored_features(spark, data_dir), names)
    pairs = []
    if len(factor):
        centred = factors.moments(factor).centred
        length = np.sqrt((centred ** 2).sum(axis=0))
        for a, b in combinations(range(len(names)), 2):
            varies = length[a] > 0 and length[b] > 0
            value = float(np.clip(centred[:, a] / length[a] @ (centred[:, b] / length[b]), -1, 1)) if varies else None
            pairs.append((names[a], names[b], value))
    return spark.createDataFrame(pairs, "variable_a string, variable_b string, correlation double")


def feature_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse the test-year error gets without each group of features."""
    split, train, test = train_test(spark, data_dir)
    levels = encoding.category_levels(split)
    inputs = encoding.input_names(levels)
    factor = factors.factor_of(encoding.with_inputs(train, levels), [*inputs, "label"])
    models = {"all": factors.fit(factor)}
    for group, columns in FEATURE_GROUPS.items():
        models[group] = factors.fit(factor, ~np.isin(inputs, columns))
    errors = encoding.with_inputs(test, levels).agg(
        *(F.avg(msle_terms("label", factors.prediction(model, inputs))).alias(name) for name, model in models.items()))
    rows = F.inline(F.array(*(F.struct(F.lit(g).alias("feature_group"), F.col(g).alias("msle_without"), F.col("all").alias("msle_all"))
                              for g in FEATURE_GROUPS)))
    return errors.select(rows).withColumn("effect", F.col("msle_without") - F.col("msle_all"))


def reduced_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of variance and the test-year error with the first 1, 2, ... principal components of the inputs."""
    split, train, test = train_test(spark, data_dir)
    levels = encoding.category_levels(split)
    inputs = encoding.input_names(levels)
    found = factors.moments(factors.factor_of(encoding.with_inputs(train, levels), [*inputs, "label"]))
    scale = np.where(found.deviations > 0, found.deviations, 1)[:-1]
    left, sizes, axes = np.linalg.svd(np.vstack([found.centred[:, :-1] / scale, np.zeros((len(inputs), len(inputs)))]), full_matrices=False)
    shares = sizes ** 2 / (sizes ** 2).sum()
    label = np.append(found.centred[:, -1], np.zeros(len(inputs)))
    effects = np.where(shares >= 1e-9, left.T @ label / np.where(sizes > 0, sizes, 1), 0)
    slopes = np.cumsum(effects[:, None] * axes, axis=0) / scale

    models = F.array(*(F.array(*map(F.lit, row)) for row in slopes.tolist()))
    means = F.array(*map(F.lit, found.means[:-1].tolist()))
    scored = encoding.with_inputs(test, levels).select("label", factors.inputs_array(inputs).alias("inputs")).select(
        "label", F.posexplode(F.transform(models, lambda s: factors.predicted(F.col("inputs"), means, s, F.lit(float(found.means[-1]))))))
    known = F.array(*map(F.lit, np.minimum(np.cumsum(shares), 1).tolist()))
    return scored.groupBy((F.col("pos") + 1).alias("components")).agg(F.avg(msle_terms("label", "col")).alias("msle")).select(
        "components", F.element_at(known, F.col("components")).alias("explained_share"), "msle")


def refit_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the test year, the error of the model fitted once and of one fitted anew before the month."""
    split, levels, _, scored = holdout_predictions(spark, data_dir)
    inputs = encoding.input_names(levels)
    month = F.trunc("week_end", "month")
    rows = encoding.with_inputs(split, levels)
    since = F.when(F.col("split") == "test", month).otherwise(F.lit("0001-01-01").cast("date"))
    models, known = [], np.empty((0, len(inputs) + 2))
    for part in sorted(factors.grouped_factors(rows, [*inputs, "label"], since).collect(), key=lambda r: r["group"]):
        if len(known):
            models.append((part["group"], *factors.fit(known)))
        known = np.vstack([known, factors.as_factor(part["factor"], len(inputs) + 2)])
    refits = spark.createDataFrame(models, f"month date, {factors.MODEL_SCHEMA}")
    fresh = rows.where("split = 'test'").select(month.alias("month"), "label", factors.inputs_array(inputs).alias("inputs")).join(refits, "month", "left")
    kept = scored.groupBy(month.alias("month")).agg(F.count("*").alias("test_rows"), F.avg(msle_terms("y_true", "y_pred")).alias("kept_msle"))
    anew = fresh.groupBy("month").agg(F.avg(msle_terms("label", factors.predicted(F.col("inputs")))).alias("refitted_msle"))
    return kept.join(anew, "month")


def accuracy_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test-year error of demand added up by series, product, category or in total, per week and month."""
    _, _, _, scored = holdout_predictions(spark, data_dir)
    return score_levels(scored)


def score_levels(scored: DataFrame) -> DataFrame:
    """Errors at every level and period from one pass over (series, week_end, y_true, y_pred) rows."""
    rows = scored.withColumn("month", F.trunc("week_end", "month"))
    columns = ["product_code", "product_category", "week_end", "month"]
    sets = {(level, period): [*units, column] for level, units in LEVELS.items() for period, column in (("week", "week_end"), ("month", "month"))}
    sums = rows.groupingSets([[F.col(c) for c in s] for s in sets.values()], *columns).agg(
        F.grouping_id().alias("set"), F.sum("y_true").alias("y"), F.sum("y_pred").alias("p"))
    # A column that is not in a grouping set has its bit set, the first column the highest one.
    number = {sum(1 << i for i, c in enumerate(reversed(columns)) if c not in s): name for name, s in sets.items()}
    names = F.create_map(*(F.lit(x) if isinstance(x, int) else F.array(*map(F.lit, x)) for item in number.items() for x in item))
    difference = F.col("p") - F.col("y")
    return sums.groupBy(F.element_at(names, F.col("set").cast("int")).alias("of")).agg(
        F.count("*").alias("n"), F.avg(msle_terms("y", "p")).alias("msle"), F.sqrt(F.avg(difference * difference)).alias("rmse"),
        F.avg(F.abs(difference)).alias("mae"), F.avg(difference).alias("bias")).select(
        F.col("of")[0].alias("level"), F.col("of")[1].alias("period"), "n", "msle", "rmse", "mae", "bias")
