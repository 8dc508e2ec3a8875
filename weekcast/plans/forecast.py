"""Model and forecast jobs: splits, linear model, scores and the forecast.

Each public function takes ``(spark, data_dir)`` and returns one result
DataFrame. The feature table is written once per job to the shared folder
and read back, so repeated fits read stored files instead of recomputing
the whole feature plan.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.parsing import product_id
from weekcast.ml import encoding, linear, naive_bayes, scoring, search, svr, trees
from weekcast.operators import allocation, features as feat, splits, weeks
from weekcast.plans import jobs, recursive
from weekcast.plans import series as panel
from weekcast.plans.features import build_features
from weekcast.plans.features import future_features_isolated as isolated_features
from weekcast.plans.tables import run_location, store
from weekcast.session import output_path

log = logging.getLogger("weekcast")

KEYS = ["product_code", "product_category", "week_end"]
FITS_AT_ONCE = 4


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, write it, and return it read back."""
    return store(spark, jobs.feature_rows(spark, data_dir), "features")


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.holdout_split(stored_features(spark, data_dir))


def train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    split = _split(spark, data_dir)
    return split, split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def dealt_rows(train: DataFrame, name: str) -> DataFrame:
    """The training rows stored in even parts and a fixed order, so that fits fill the cluster and can be repeated."""
    spark = train.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return store(spark, train.repartition(partitions, "product_code").sortWithinPartitions(*KEYS), name)


# ---- encodings and splits ---------------------------------------------------

def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    features = stored_features(spark, data_dir)
    return encoding.one_hot(features, encoding.category_levels(features))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    features = stored_features(spark, data_dir)
    return encoding.model_inputs(features, encoding.category_levels(features))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select(*KEYS, "split")


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.validation_split(_split(spark, data_dir)).select(*KEYS, "role")


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.union_splits(_split(spark, data_dir)).select(*KEYS, "order_demand", "split")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    split, train, _ = train_test(spark, data_dir)
    return encoding.scaling(train, encoding.category_levels(split))


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, _ = train_test(spark, data_dir)
    return splits.fold_sizes(train)


# ---- scores -------------------------------------------------------------------

def msle(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSLE of the two-week lag as a stand-in prediction over all feature rows."""
    return scoring.msle(stored_features(spark, data_dir), "order_demand", "y_lag_pre_twoweek")


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    result = scoring.naive_baseline(stored_features(spark, data_dir))
    row = result.first()
    log.info("naive baseline: n=%s msle=%s rmsle=%s", row["n"], row["msle"], row["rmsle"])
    return result


def naive_baseline_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.naive_baseline(stored_features(spark, data_dir), by=["product_code"])


# ---- linear model ---------------------------------------------------------------

def _fit_report(scored: DataFrame) -> DataFrame:
    return scored.select(*KEYS, F.col("order_demand").cast("double").alias("label"),
                         F.col("_prediction").alias("y_fit"))


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    split, train, _ = train_test(spark, data_dir)
    levels = encoding.category_levels(split)
    model = linear.fit_linear(train, levels)
    linear.save_model(model, run_location(spark, "linear_holdout"))
    return _fit_report(linear.predict(model, train, levels, floor=False))


def holdout_predictions(spark: SparkSession, data_dir: str):
    return score_test_year(_split(spark, data_dir))


def score_test_year(split: DataFrame):
    """Fit on the train rows and predict the test rows: (split, levels, model, predictions)."""
    train, test = (split.where(F.col("split") == part) for part in ("train", "test"))
    levels = encoding.category_levels(split)
    model = linear.fit_linear(train, levels)
    scored = linear.predict(model, test, levels).select(
        *KEYS, product_id("product_code").alias("product"),
        F.col("order_demand").cast("double").alias("y_true"), "y_pred", "y_lag_pre_oneweek")
    return split, levels, model, scored


def holdout_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-year predictions with the overall MSLE on every row; written as a table."""
    _, _, _, scored = holdout_predictions(spark, data_dir)
    overall = scored.agg(F.avg(scoring.msle_terms("y_true", "y_pred"))).scalar()
    result = scored.select(*KEYS, "product", "y_true", "y_pred", overall.alias("error"))
    return store(spark, result, "holdout")


def holdout_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, scored = holdout_predictions(spark, data_dir)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(scoring.msle_terms("y_true", "y_pred")).alias("linear_msle"),
        F.avg(scoring.msle_terms("y_true", "y_lag_pre_oneweek")).alias("naive_msle"),
    ).withColumn("improvement", F.col("naive_msle") - F.col("linear_msle"))


MODEL_FOLDER = "linear_full"


def refit(spark: SparkSession, features: DataFrame, path: str | None = None,
           levels: list[str] | None = None):
    """Refit on train and test rows together and store the fitted pipeline.

    Without ``path`` the model goes to a folder of its own run.
    """
    levels = levels if levels is not None else encoding.category_levels(features)
    everything = splits.union_splits(splits.holdout_split(features))
    model = linear.fit_linear(everything, levels)
    path = path or run_location(spark, MODEL_FOLDER)
    linear.save_model(model, path)
    return levels, model, path


def refit_full(spark: SparkSession, data_dir: str) -> DataFrame:
    features = stored_features(spark, data_dir)
    levels, model, _ = refit(spark, features)
    return _fit_report(linear.predict(model, features, levels, floor=False))


def _future_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    series = jobs.series_frame(spark, data_dir)
    future = weeks.future_weeks(series)
    return isolated_features(future, series, jobs.page_holidays_per_week(spark, data_dir))


def future_features_isolated(spark: SparkSession, data_dir: str) -> DataFrame:
    return _future_rows(spark, data_dir)


def _features_and_future(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored feature table and the future rows, both from one pass of cleaning."""
    series, stats, _ = panel.prepared_panel(jobs.raw_lines(spark, data_dir))
    series = panel.panel_columns(series)
    holidays = jobs.page_holidays_per_week(spark, data_dir)
    features = store(spark, build_features(series, stats, holidays), "features")
    return features, isolated_features(weeks.future_weeks(series), series, holidays)


def predict_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    features, future = _features_and_future(spark, data_dir)
    levels, model, _ = refit(spark, features)
    scored = linear.predict(model, future, levels)
    return scored.select(*KEYS, "horizon", "y_pred")


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the refitted model, load it in a new session and score the future rows."""
    features, future = _features_and_future(spark, data_dir)
    levels, _, path = refit(spark, features, output_path(spark, "models", MODEL_FOLDER))
    loaded = PipelineModel.read().session(spark.newSession()).load(path)
    return linear.predict(loaded, future, levels).select(*KEYS, "horizon", "y_pred")


# ---- backtests and model choice ----------------------------------------------------

def _backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (model, fold): the linear model and the naive forecast."""
    split, train, _ = train_test(spark, data_dir)
    levels = encoding.category_levels(split)
    rows = []
    for b in splits.fold_bounds(train).collect():
        fit_rows = train.where(F.col("week_end") <= F.lit(b["train_end"]))
        val_rows = train.where(F.col("week_end").between(F.lit(b["val_start"]), F.lit(b["val_end"])))
        started = time.perf_counter()
        model = linear.fit_linear(fit_rows, levels)
        seconds = time.perf_counter() - started
        scored = linear.predict(model, val_rows, levels).agg(
            F.count(F.lit(1)).alias("val_rows"),
            F.avg(scoring.msle_terms("order_demand", "y_pred")).alias("linear"),
            F.avg(scoring.msle_terms("order_demand", "y_lag_pre_oneweek")).alias("naive")).first()
        rows.append((b["fold"], "linear", scored["val_rows"], scored["linear"], seconds))
        rows.append((b["fold"], "naive", scored["val_rows"], scored["naive"], 0.0))
    return spark.createDataFrame(
        rows, "fold int, model string, val_rows bigint, msle double, fit_seconds double")


def backtest_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _backtest_scores(spark, data_dir)
    return scores.where(F.col("model") == "linear").select("fold", "val_rows", "msle")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.best_model(_backtest_scores(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _backtest_scores(spark, data_dir).withColumn("candidate", F.lit(0)).withColumn(
        "params", F.create_map().cast("map<string,string>"))
    return search.validation_report(scores)


# ---- the forecast -------------------------------------------------------------------

class History(NamedTuple):
    """What a forecast starts from: the weekly series with its statistics, and the calendar."""

    series: DataFrame
    stats: DataFrame
    holidays_per_week: DataFrame
    last_week: dt.date
    p_year: int
    p_week: int
    daily_lines: DataFrame


def forecast_history(raw: DataFrame, holidays_per_week: DataFrame, keep_daily: bool = False) -> History:
    """The history of raw order lines; with ``keep_daily`` the caller releases the daily lines."""
    panel_rows, stats, daily_lines = panel.prepared_panel(raw, keep_daily=keep_daily)
    series = panel.panel_columns(panel_rows)
    last = series.agg(F.max("week_end"), F.max(F.year("week_end") % 10), F.max(F.weekofyear("week_end"))).first()
    return History(series, stats, store(raw.sparkSession, holidays_per_week, "holidays_per_week"), *last, daily_lines)


def history_of(spark: SparkSession, data_dir: str, keep_daily: bool = False) -> History:
    return forecast_history(jobs.raw_lines(spark, data_dir), jobs.page_holidays_per_week(spark, data_dir), keep_daily)


def history_features(history: History) -> tuple[DataFrame, list[str]]:
    """The stored feature table of a history and its category levels."""
    table = build_features(history.series, history.stats, history.holidays_per_week)
    features = store(history.series.sparkSession, table, "features")
    return features, encoding.category_levels(features)


def forecast_from(history: History, model: PipelineModel, levels: list[str], origins: list[dt.date] | None = None) -> DataFrame:
    """The four weeks after each origin (by default after the last known week), as known at that time."""
    with_stats = feat.attach_period_stats(history.series, history.stats)
    states = recursive.initial_states(with_stats, origins or [history.last_week]).checkpoint()
    return recursive.recursive_forecast(states, model, levels, history.p_year, history.p_week, history.holidays_per_week)


def _forecast(spark: SparkSession, data_dir: str, write: bool = False, with_daily: bool = False):
    history = history_of(spark, data_dir, with_daily)
    features, levels = history_features(history)
    if write:
        baseline = store(spark, scoring.naive_baseline(features), "naive_baseline").first()
        log.info("naive baseline: n=%s msle=%s rmsle=%s", baseline["n"], baseline["msle"], baseline["rmsle"])
        split = splits.holdout_split(features)
        holdout_model = linear.fit_linear(split.where(F.col("split") == "train"), levels)
        scored = linear.predict(holdout_model, split.where(F.col("split") == "test"), levels).select(
            *KEYS, product_id("product_code").alias("product"),
            F.col("order_demand").cast("double").alias("y_true"), "y_pred")
        overall = scored.agg(F.avg(scoring.msle_terms("y_true", "y_pred"))).scalar()
        store(spark, scored.withColumn("error", overall), "holdout")
    _, model, _ = refit(spark, features, levels=levels)
    result = forecast_from(history, model, levels).select(*KEYS, "horizon", "y_pred")
    if write:
        result = store(spark, result, "forecast")
    if with_daily:
        return result, history.daily_lines
    return result


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast(spark, data_dir)


def run_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: order lines and holiday pages in, four weekly forecasts per series out."""
    return _forecast(spark, data_dir, write=True)


def forecast_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast, daily_lines = _forecast(spark, data_dir, write=True, with_daily=True)
    weights = allocation.warehouse_weights(daily_lines)
    result = store(spark, allocation.disaggregate_forecast(forecast, weights), "forecast_by_warehouse")
    daily_lines.unpersist()
    return result



# ---- alternative models ---------------------------------------------------------------

def _test_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(*KEYS, F.col("y_pred").cast("double").alias("y_pred"))


def gaussian_nb_fit(spark: SparkSession, data_dir: str, var_smoothing: float = 1e-9) -> DataFrame:
    """Most probable demand value of each test row under Gaussian naive Bayes."""
    split, train, test = train_test(spark, data_dir)
    levels = encoding.category_levels(split)
    return naive_bayes.fit_predict(train, test, levels, KEYS, run_location(spark, "naive_bayes_classes"),
                                   var_smoothing)


def svr_fit(spark: SparkSession, data_dir: str, C: float = 1.0, epsilon: float = 0.1,
            kernel: str = "rbf") -> DataFrame:
    """Test-year predictions of the epsilon-insensitive regression."""
    split, train, test = train_test(spark, data_dir)
    levels = encoding.category_levels(split)
    model = svr.fit(train, levels, C=C, epsilon=epsilon, kernel=kernel)
    return _test_predictions(model.transform(test, levels))


def tree_ensemble_fit(spark: SparkSession, data_dir: str, n_estimators: int = 10,
                      max_depth: int = 3) -> DataFrame:
    """Test-year predictions of the randomised tree ensemble."""
    split, train, test = train_test(spark, data_dir)
    levels = encoding.category_levels(split)
    model = trees.fit_tree_ensemble(train, levels, n_estimators, max_depth)
    return _test_predictions(trees.predict(model, test, levels))


def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-year predictions of gradient-boosted regression trees."""
    split, train, test = train_test(spark, data_dir)
    levels = encoding.category_levels(split)
    model = trees.fit_boosted_trees(train, levels)
    return _test_predictions(trees.predict(model, test, levels))


def random_search(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Two sampled candidates per model scored on time-ordered folds.

    Returns the score table (model, candidate, params, fold, msle,
    fit_seconds). The best candidate of each model is refitted on all
    training rows; its test-year predictions are written as a table of their own.
    """
    split, train, test = train_test(spark, data_dir)
    levels = encoding.category_levels(split)
    train = dealt_rows(train, "search_rows")

    def nb(rows, params):
        scale_rows, class_params = naive_bayes.fit(rows, levels, float(params["var_smoothing"]))
        path = naive_bayes.store_params(class_params, run_location(spark, "naive_bayes_classes"))
        return lambda val: val.join(naive_bayes.predict(val, levels, scale_rows, path, KEYS), KEYS)

    def sv(rows, params):
        model = svr.fit(rows, levels, C=float(params["C"]), epsilon=float(params["epsilon"]),
                        kernel=params["kernel"])
        return lambda val: model.transform(val, levels)

    def et(rows, params):
        model = trees.fit_tree_ensemble(rows, levels, params["n_estimators"], params["max_depth"])
        return lambda val: trees.predict(model, val, levels)

    fitters = {"naive_bayes": nb, "svr": sv, "tree_ensemble": et}
    grids = {"naive_bayes": {"var_smoothing": naive_bayes.VAR_SMOOTHING_GRID},
             "svr": svr.SVR_GRID, "tree_ensemble": trees.TREE_GRID}
    scores = search.search(spark, train, fitters, search.sample_candidates(grids, 2, seed), at_once=FITS_AT_ONCE)
    for best in search.validation_report(scores).orderBy("rank").collect():
        scorer = fitters[best["model"]](train, {k: _typed(v) for k, v in best["params"].items()})
        predicted = store(spark, scorer(test).select(*KEYS, "order_demand", "y_pred"), f"search_{best['model']}")
        test_msle = predicted.agg(F.avg(scoring.msle_terms("order_demand", "y_pred"))).first()[0]
        log.info("rank %s: %s %s, test msle %s", best["rank"], best["model"], best["params"], test_msle)
    return scores


def _typed(value: str):
    for cast in (int, float):
        try:
            return cast(value)
        except ValueError:
            pass
    return value
