"""Call conversion model: the probability that a call becomes an eligible lead.

A call converts when an eligible lead of the same caller and account exists.
Features are the account, the toll dialed, the local hour of day, the
caller's state (each one-hot, unseen values in their own slot) and the log
of the duration with a missing-duration flag. A logistic regression is fitted
on a hash-chosen training share of the calls (the same calls every run,
whatever the partitioning) and scores every call. Fitting and scoring are
distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.temporal import CENTRAL, instant_to_wall_clock
from leadflow.plans.reconcile import flag_matched_calls

CATEGORICAL = ("account", "toll", "hour", "state")
TRAIN_SHARE = 0.8
SEED = 29


def conversion_features(calls: DataFrame, leads: DataFrame, tz: str = CENTRAL) -> DataFrame:
    """Calls with the label ``converted`` and the model's raw features."""
    flagged = flag_matched_calls(calls, leads)
    u = F.pmod(F.xxhash64(F.lit(SEED), "connected", "number_orig", "number_dial"),
               F.lit(1 << 53)).cast("double") / float(1 << 53)
    return flagged.select(
        "number_orig", "number_dial", "connected", "acct_af", "state", "duration_seconds",
        F.col("matched").cast("double").alias("converted"),
        F.coalesce(F.col("acct_af").cast("string"), F.lit("none")).alias("account"),
        F.col("number_dial").cast("string").alias("toll"),
        F.hour(instant_to_wall_clock(F.col("connected"), tz)).cast("string").alias("hour"),
        F.coalesce(F.col("state"), F.lit("none")).alias("state_key"),
        F.log1p(F.coalesce(F.col("duration_seconds"), F.lit(0)).cast("double")).alias("log_duration"),
        F.col("duration_seconds").isNull().cast("double").alias("no_duration"),
        (u < F.lit(TRAIN_SHARE)).alias("in_training"))


def conversion_estimator() -> Pipeline:
    inputs = {"account": "account", "toll": "toll", "hour": "hour", "state": "state_key"}
    indexers = [StringIndexer(inputCol=src, outputCol=f"{name}_ix", handleInvalid="keep")
                for name, src in inputs.items()]
    encoder = OneHotEncoder(inputCols=[f"{n}_ix" for n in inputs],
                            outputCols=[f"{n}_vec" for n in inputs], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{n}_vec" for n in inputs] + ["log_duration", "no_duration"],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="converted", maxIter=50,
                               regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_conversion_model(features: DataFrame) -> PipelineModel:
    return conversion_estimator().fit(features.where(F.col("in_training")))


def score_calls(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every call with its conversion probability."""
    scored = model.transform(features)
    return scored.select(
        "number_orig", "number_dial", "connected", "acct_af", F.col("hour").cast("int").alias("hour"),
        "state", "duration_seconds", F.col("converted").cast("boolean").alias("converted"),
        vector_to_array("probability")[1].alias("probability"), "in_training")


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the calls left out of training."""
    held = scored.where(~F.col("in_training")).select(
        F.col("converted").cast("double").alias("label"), F.col("probability").alias("raw"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label")
    return evaluator.evaluate(held)


def call_conversion_model(calls: DataFrame, leads: DataFrame, tz: str = CENTRAL) -> DataFrame:
    features = conversion_features(calls, leads, tz).persist()
    model = fit_conversion_model(features)
    return score_calls(model, features)
