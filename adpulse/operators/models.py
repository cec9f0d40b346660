"""Models over accepted events: advertiser segments and click propensity.

Both use Spark ML estimators on DataFrames; training data stays distributed
and only model parameters reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import rules
from adpulse.operators import gold
from adpulse.operators.kpis import INCOME_RATE_COLUMNS

KPI_FEATURES = ["ctr", "conversion_rate"] + INCOME_RATE_COLUMNS


def _squared_distance(a: list[Column], b: list[Column]) -> Column:
    return sum(((x - y) * (x - y) for x, y in zip(a, b)), F.lit(0.0))


def advertiser_kpi_clusters(silver: DataFrame, k: int = 5, seed: int = 7,
                            max_iter: int = 500) -> DataFrame:
    """k-means segments of advertisers by funnel and income rates.

    Features are the gold rates, unscaled; advertisers with a NULL feature
    are left out. Lloyd iterations run with zero tolerance, so the result is
    a fixed point: every centroid is the mean of its members and every
    advertiser sits with its nearest centroid. Cluster ids are renumbered
    densely from 0 over the non-empty clusters.
    """
    snapshot = gold.gold_snapshot(silver, F.current_timestamp())
    points = (snapshot.where(F.col("advertiser").isNotNull())
              .dropna(subset=KPI_FEATURES)
              .select("advertiser", *KPI_FEATURES))
    distinct_points = points.select(*KPI_FEATURES).distinct().count()
    if distinct_points == 0:
        return points.select(
            "advertiser", F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("double").alias("distance")).limit(0)
    features = VectorAssembler(inputCols=KPI_FEATURES, outputCol="features"
                               ).transform(points)
    wanted = min(k, distinct_points)
    # A start can leave a cluster without members (two starting centres on
    # equal points, or one that loses its last member); then the next is tried.
    for attempt in range(20):
        model = KMeans(k=wanted, seed=seed + attempt, maxIter=max_iter,
                       tol=0.0, initMode="random", featuresCol="features",
                       predictionCol="_raw_cluster").fit(features)
        assigned = model.transform(features).drop("features")
        if assigned.select("_raw_cluster").distinct().count() == wanted:
            break
    centroids = assigned.groupBy("_raw_cluster").agg(
        *[F.avg(c).alias(f"_c_{c}") for c in KPI_FEATURES])
    dense = Window.orderBy("_raw_cluster")
    centroids = centroids.withColumn(
        "cluster", (F.dense_rank().over(dense) - 1).cast("int"))
    joined = assigned.join(centroids, "_raw_cluster")
    distance = F.sqrt(_squared_distance(
        [F.col(c) for c in KPI_FEATURES],
        [F.col(f"_c_{c}") for c in KPI_FEATURES]))
    return joined.select("advertiser", "cluster", distance.alias("distance"))


PROPENSITY_FEATURES = ["advertiser", "campaign", "gender", "income",
                       "location"]
# Category labels: every value gets a prefix so that '' stays a valid,
# distinct level name, and NULL becomes a level of its own.
_VALUE_PREFIX = "v:"
_MISSING = "null"


def click_training_rows(silver: DataFrame) -> DataFrame:
    """Impressions and clicks with label 1 for a click, features as text."""
    event = F.col("event_name")
    return (silver.where(event.isin(rules.CLICK, rules.IMPRESSION))
            .select("id",
                    (event == F.lit(rules.CLICK)).cast("int").alias("label"),
                    *[F.coalesce(F.concat(F.lit(_VALUE_PREFIX),
                                          F.col(c).cast("string")),
                                 F.lit(_MISSING)).alias(c)
                      for c in PROPENSITY_FEATURES]))


# L2 strengths tried; the best one on a validation split of the training
# rows is kept (less data needs stronger shrinkage of sparse levels).
REG_PARAMS = [0.001, 0.003, 0.01, 0.03]


def propensity_pipeline(reg_param: float = 0.01) -> Pipeline:
    """One-hot encoded categories into an L2-regularised logistic regression.

    Features are not standardised, so every one-hot level is shrunk alike
    and rare advertisers or locations cannot get extreme weights. Categories
    unseen in training map to an extra level, so scoring new advertisers or
    campaigns never fails.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_idx",
                              handleInvalid="keep")
                for c in PROPENSITY_FEATURES]
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_idx" for c in PROPENSITY_FEATURES],
        outputCols=[f"_{c}_vec" for c in PROPENSITY_FEATURES],
        handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"_{c}_vec" for c in PROPENSITY_FEATURES],
        outputCol="features")
    regression = LogisticRegression(featuresCol="features", labelCol="label",
                                    regParam=reg_param, elasticNetParam=0.0,
                                    standardization=False, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, regression])


def fit_click_propensity(training: DataFrame, model_path: str | None = None,
                         reg_params: list[float] | None = None,
                         seed: int = 11) -> PipelineModel:
    """Fit the pipeline, choosing the L2 strength by held-out log loss on a
    validation split of the training rows; save the best model if asked."""
    pipeline = propensity_pipeline()
    regression = pipeline.getStages()[-1]
    grid = (ParamGridBuilder()
            .addGrid(regression.regParam, reg_params or REG_PARAMS).build())
    search = TrainValidationSplit(
        estimator=pipeline, estimatorParamMaps=grid, trainRatio=0.8,
        seed=seed, parallelism=len(grid),
        evaluator=MulticlassClassificationEvaluator(
            labelCol="label", metricName="logLoss"))
    model = search.fit(training).bestModel
    if model_path:
        model.write().save(model_path)
    return model


def score_clicks(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(
        "id", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("p_click"))


def click_propensity(silver: DataFrame, model_path: str | None = None,
                     test_modulus: int = 5) -> DataFrame:
    """Train on events whose id is not divisible by ``test_modulus`` and
    score the held-out rest; the fitted pipeline is saved when a path is
    given."""
    rows = click_training_rows(silver)
    held_out = (F.col("id") % F.lit(test_modulus)) == 0
    model = fit_click_propensity(rows.where(~held_out), model_path)
    return score_clicks(model, rows.where(held_out))
