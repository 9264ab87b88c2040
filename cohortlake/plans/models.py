"""Classifiers trained on the feature tables with Spark ML.

Both models are logistic regressions inside a Spark ML pipeline (categorical
columns indexed and one-hot encoded, numbers assembled into one vector), so
training and scoring run distributed and the fitted pipeline, with its feature
list, is saved next to the scores it produced.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlake.functions.dates import as_date, week_start_sunday
from cohortlake.plans import defaults, features
from cohortlake.session import work_dir
from cohortlake.sources.sinks import overwrite_parquet
from cohortlake.sources.tables import read_table

CONVERSION_NUMERIC = ["install_weekday", "device_age", "active_day", "events_cumsum", "trial_event_cumsum",
                      "hit_paywall_cumsum", "edit_asset_cumsum", "editor_done_taps_cumsum", "share_action_cumsum"]
CONVERSION_CATEGORICAL = ["language", "model"]


def _pipeline(numeric: list[str], categorical: list[str], label: str, weight: str | None) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
           for c in categorical]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in categorical], outputCol="features",
                          handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.01,
                            standardization=True, **({"weightCol": weight} if weight else {}))
    return Pipeline(stages=[*idx, enc, asm, lr])


def _prepare(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    out = df
    for c in numeric:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    for c in categorical:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("unknown")))
    return out


def _conversion_frame(df: DataFrame) -> DataFrame:
    df = df.withColumn("install_weekday", F.dayofweek("installed_date"))
    return _prepare(df, CONVERSION_NUMERIC, CONVERSION_CATEGORICAL)


def save_model(model: PipelineModel, path: str, feature_list: list[str]) -> None:
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(feature_list),)], "features string").coalesce(1) \
        .write.mode("overwrite").text(os.path.join(path, "features"))


def train_conversion_model(sample: DataFrame) -> PipelineModel:
    """Fit the 30-day conversion classifier on sampled training days, weighted by ``sample_weight``."""
    frame = _conversion_frame(sample).withColumn("label", F.col("subscription_start_d30").cast("double"))
    return _pipeline(CONVERSION_NUMERIC, CONVERSION_CATEGORICAL, "label", "sample_weight").fit(frame)


def score(model: PipelineModel, frame: DataFrame, key: list[str], name: str = "score") -> DataFrame:
    """Probability of the positive class per row of ``frame``."""
    return model.transform(frame).select(*key, vector_to_array("probability")[1].alias(name))


def conversion_propensity(events: DataFrame, as_of_train: dt.datetime, as_of_score: dt.datetime,
                          seed: str = "0") -> tuple[PipelineModel, DataFrame]:
    """Train on the sample at ``as_of_train`` and score every inference device at ``as_of_score``."""
    sample = features.conversion_training_sample(features.conversion_training_days(events, as_of_train, seed=seed))
    model = train_conversion_model(sample)
    scored = score(model, _conversion_frame(features.conversion_inference_set(events, as_of_score)),
                   ["device_vendor_id"])
    return model, scored


def holdout_auc(model: PipelineModel, events: DataFrame, as_of_train: dt.datetime, as_of_score: dt.datetime,
                seed: str = "0") -> float:
    """Area under the ROC curve on devices installed too late to be in the training sample."""
    later = features.conversion_training_sample(features.conversion_training_days(events, as_of_score, seed=seed))
    held = later.where(F.col("installed_date") >= F.lit(as_date(as_of_train) - dt.timedelta(days=30)))
    scored = model.transform(_conversion_frame(held)).withColumn("label", F.col("subscription_start_d30").cast("double"))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)


CHURN_CATEGORICAL = ["language", "model"]


def churn_numeric(columns: list[str]) -> list[str]:
    skip = {"subscriber_id", "event_week", "model", "language", "churn_target"}
    return [c for c in columns if c not in skip]


def churn_scoring_rows(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each long-lived subscriber's latest active week with the training features."""
    lags = features.churn_lag_features(features.churn_ratios(*_weeks_and_baseline(events, as_of)))
    subs = features.churn_subscribers(events, as_of)
    latest = Window.partitionBy("subscriber_id")
    rows = lags.withColumn("_last", F.max("event_week").over(latest)).where(F.col("event_week") == F.col("_last")) \
        .drop("_last").join(subs, "subscriber_id")
    tenure = (F.datediff(F.col("event_week"), week_start_sunday(F.col("first_sub_active"))) / 7).cast("bigint")
    return rows.select(*lags.columns, "unq_idfv", "model", "language", "first_sub_active_dow",
                       tenure.alias("active_sub_weeks"))


def _weeks_and_baseline(events: DataFrame, as_of: dt.datetime):
    weeks = features.churn_weeks(events, as_of)
    return weeks, features.churn_baseline(weeks)


def churn_model(events: DataFrame, as_of: dt.datetime = defaults.AS_OF,
                end: dt.date = features.CHURN_END) -> tuple[PipelineModel, DataFrame]:
    """Train the weekly churn classifier and score each subscriber's latest week."""
    weeks, baseline = _weeks_and_baseline(events, as_of)
    lags = features.churn_lag_features(features.churn_ratios(weeks, baseline))
    training = features.churn_training_set(lags, features.churn_subscribers(events, as_of), end=end)
    numeric = churn_numeric(training.columns)
    frame = _prepare(training, numeric, CHURN_CATEGORICAL) \
        .withColumn("label", F.when(F.col("churn_target") == "churn", 1.0).otherwise(0.0))
    model = _pipeline(numeric, CHURN_CATEGORICAL, "label", None).fit(frame)
    latest = _prepare(churn_scoring_rows(events, as_of), numeric, CHURN_CATEGORICAL)
    return model, model.transform(latest).select("subscriber_id", "event_week",
                                                 vector_to_array("probability")[1].alias("churn_score"))


# --- jobs -----------------------------------------------------------------------------------------

CONVERSION_TRAIN_AS_OF = dt.datetime(2025, 3, 1)


def conversion_propensity_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Train, persist the model with its feature list, write and return the scored devices."""
    root = work_dir(spark, "conversion-model")
    model, scored = conversion_propensity(read_table(spark, base, "app_events"), CONVERSION_TRAIN_AS_OF,
                                          defaults.AS_OF)
    save_model(model, os.path.join(root, "model"), CONVERSION_NUMERIC + CONVERSION_CATEGORICAL)
    overwrite_parquet(scored, os.path.join(root, "scores"))
    return spark.read.parquet(os.path.join(root, "scores"))


def churn_model_job(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "churn-model")
    model, scored = churn_model(read_table(spark, base, "app_events"), defaults.AS_OF)
    save_model(model, os.path.join(root, "model"), model.stages[-2].getInputCols())
    overwrite_parquet(scored, os.path.join(root, "scores"))
    return spark.read.parquet(os.path.join(root, "scores"))
