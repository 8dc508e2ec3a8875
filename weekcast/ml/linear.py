"""One least-squares linear model over all products, as an MLlib pipeline.

The pipeline assembles the inputs, centres and scales them, and fits
ordinary least squares with an intercept and no penalty. The normal-equation
solver needs one distributed pass that sums the inputs' cross products; only
the small matrix of sums reaches the driver. The fitted pipeline, scaling
included, is saved and loaded with MLlib's own writer.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.ml.encoding import input_names, with_inputs


def linear_pipeline(levels: list[str]) -> Pipeline:
    assembler = VectorAssembler(inputCols=input_names(levels), outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True)
    ols = LinearRegression(featuresCol="_scaled", labelCol="label", predictionCol="_prediction",
                           solver="normal", regParam=0.0, elasticNetParam=0.0,
                           fitIntercept=True, standardization=False)
    return Pipeline(stages=[assembler, scaler, ols])


def fit_linear(rows: DataFrame, levels: list[str]) -> PipelineModel:
    """Fit the pipeline on feature rows (``order_demand`` is the label).

    The scaler and the solver each pass over the rows, so the framed rows
    are persisted for the duration of the fit.
    """
    framed = with_inputs(rows, levels).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return linear_pipeline(levels).fit(framed)
    finally:
        framed.unpersist()


def predict(model: PipelineModel, rows: DataFrame, levels: list[str], floor: bool = True,
            name: str = "y_pred") -> DataFrame:
    """Score feature rows; ``floor`` turns negative predictions into 0 (no rounding)."""
    scored = model.transform(with_inputs(rows, levels))
    value = F.col("_prediction")
    if floor:
        value = F.greatest(value, F.lit(0.0))
    return scored.withColumn(name, value)


def save_model(model: PipelineModel, path: str) -> None:
    """Store the fitted pipeline; saving again to ``path`` replaces it."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
