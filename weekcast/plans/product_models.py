"""Models of single products and of groups of alike products, against the shared one.

A product's rows are reduced to one triangular factor. The factor gives the
product's own model; the factors of a group of products add up to that of the
group, so no model reads the rows a second time.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.stats import msle_terms
from weekcast.ml import encoding, factors, linear
from weekcast.plans.forecast import train_test
from weekcast.plans.tables import store

CLUSTERS = 8
SEED = 1


def _factors_and_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Each product's factor over its training rows, the test rows with the shared prediction, and the input names."""
    split, train, test = train_test(spark, data_dir)
    levels = encoding.category_levels(split)
    inputs = encoding.input_names(levels)
    shared = linear.predict(linear.fit_linear(train, levels), test, levels, name="y_shared")
    by_product = factors.grouped_factors(encoding.with_inputs(train, levels), [*inputs, "label"], F.col("product_code"))
    scores = shared.select("product_code", "label", "y_shared", factors.inputs_array(inputs).alias("inputs"))
    return store(spark, by_product, "product_factors"), scores, inputs


def score_own_models(scores: DataFrame, models: DataFrame) -> DataFrame:
    """Errors per product of its own and of the shared model; a product without a model has no error of its own."""
    own = F.when(F.col("rows").isNotNull(), msle_terms("label", factors.predicted(F.col("inputs"))))
    return (scores.join(models.withColumnRenamed("group", "product_code"), "product_code", "left").groupBy("product_code")
            .agg(F.coalesce(F.max("rows"), F.lit(0)).alias("train_rows"), F.count("*").alias("test_rows"),
                 F.avg(own).alias("own_msle"), F.avg(msle_terms("label", "y_shared")).alias("shared_msle")))


def model_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test-year error of each product's own linear model next to that of the shared one."""
    by_product, scores, inputs = _factors_and_scores(spark, data_dir)
    errors = score_own_models(scores, factors.fitted_models(by_product, len(inputs) + 2))
    return errors.withColumn("own_better", F.col("own_msle") < F.col("shared_msle"))


def cluster_products(models: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """(group, cluster): products whose models have similar weights on the scaled inputs.

    Weights are compared on a logarithmic scale, so that a few products with
    a very large demand don't claim all clusters. From three products on there
    are fewer clusters than products.
    """
    count = models.count()
    clusters = min(clusters, count - 1 if count > 2 else count)
    if clusters < 2:
        return models.select("group", F.lit(0).alias("cluster"))
    weights = array_to_vector(F.transform("weights", F.asinh))
    points = models.select("group", weights.alias("features"))
    return KMeans(k=clusters, seed=seed, predictionCol="cluster").fit(points).transform(points).select("group", "cluster")


def cluster_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of products with alike models, and the test-year error of one model per cluster."""
    by_product, scores, inputs = _factors_and_scores(spark, data_dir)
    width = len(inputs) + 2
    models = store(spark, factors.fitted_models(by_product, width), "product_models")
    clusters = store(spark, cluster_products(models), "product_clusters")
    joined = by_product.join(clusters, "group").select(F.col("cluster").alias("group"), "factor")
    by_cluster = factors.fitted_models(factors.combined_factors(joined, width), width).withColumnRenamed("group", "cluster")
    errors = score_own_models(scores, clusters.join(by_cluster, "cluster"))
    return errors.join(clusters.withColumnRenamed("group", "product_code"), "product_code", "left").select(
        "product_code", "cluster", "test_rows", F.col("own_msle").alias("cluster_msle"), "shared_msle")
