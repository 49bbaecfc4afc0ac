"""Imputes facility types and capacities that are missing from the registry.

Facilities whose id ends in 0 or 5 are held out as the test set. No model trains on their labels,
so the test error estimates the error on values that are actually missing.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.numbers import parse_quantity
from careroll.functions.text import extract_words
from careroll.inputs import read_facilities
from careroll.operators.features import classify, fit_linear_score, token
from careroll.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# L2 penalty as a pseudo-count: a token's weight shrinks as if it had no effect in this many extra rows.
RIDGE_PENALTY = 2

# Cap on log capacity, so that exponentiating it does not overflow a double.
MAX_LOG_CAPACITY = 700.0


@dataclass(frozen=True)
class Predictions:
    """Per-facility predictions and the model's score on the test set, if there is one."""

    rows: DataFrame
    test_score: float | None


def _assign_fold(label: Column) -> Column:
    is_held_out = F.col("facility_id").substr(-1, 1).isin("0", "5")
    fold = (
        F.when(label.isNull(), "unlabeled").when(is_held_out, "test").otherwise("train")
    )
    return fold.alias("fold")


def _evaluate_predictions(
    predictions: DataFrame, metric: Column, metric_name: str
) -> Predictions:
    materialized_df, metrics = materialize_with_metrics(
        predictions, score=F.avg(F.when(F.col("fold") == "test", metric))
    )
    log.info("%s on the test fold: %s", metric_name, metrics["score"])
    return Predictions(materialized_df, metrics["score"])


def predict_types(facilities: DataFrame) -> Predictions:
    """Predict types with Naive Bayes on name tokens and capacity buckets, scored by accuracy."""
    actual = F.upper("facility_type")
    log_capacity = F.log1p(parse_quantity("capacity"))
    capacity_buckets = F.array(
        token("size", F.floor(log_capacity)),
        token("fine_size", F.floor(3 * log_capacity)),
    )
    examples = materialize(
        facilities.select(
            "facility_id",
            _assign_fold(actual),
            actual.alias("actual_type"),
            F.array_union(extract_words("facility_name"), capacity_buckets).alias(
                "tokens"
            ),
        )
    )
    train_df = examples.filter(F.col("fold") == "train").withColumnRenamed(
        "actual_type", "label"
    )
    return _evaluate_predictions(
        classify(train_df, examples).withColumnRenamed("prediction", "predicted_type"),
        (F.col("predicted_type") == F.col("actual_type")).cast("int"),
        "Type accuracy",
    )


def predict_capacities(facilities: DataFrame) -> Predictions:
    """Predict capacities with ridge regression on ``ln(1 + capacity)``, scored by log-scale MAE.

    The name is a strong predictor of capacity when the type is unknown and a weak one when it is
    known, so name tokens get separate weights for the two cases.
    """
    actual = parse_quantity("capacity")
    facility_type = F.upper("facility_type")
    name_prefix = F.when(facility_type.isNull(), "untyped_name=").otherwise("name=")
    tokens = F.array_union(
        F.array(token("type", facility_type), token("county", F.col("county"))),
        F.transform(
            extract_words("facility_name"), lambda word: F.concat(name_prefix, word)
        ),
    )
    label = F.least(F.log1p("actual_capacity"), F.lit(MAX_LOG_CAPACITY))
    is_training = F.col("fold") == "train"
    examples, label_stats = materialize_with_metrics(
        facilities.select(
            "facility_id",
            _assign_fold(actual),
            actual.alias("actual_capacity"),
            tokens.alias("tokens"),
        ),
        low=F.min(F.when(is_training, label)),
        high=F.max(F.when(is_training, label)),
        count=F.count_if(is_training),
    )
    estimate = F.lit(label_stats["low"]).cast("double")
    if label_stats["low"] != label_stats["high"]:
        penalty = RIDGE_PENALTY / label_stats["count"]
        ridge = LinearRegression(
            solver="l-bfgs", regParam=penalty, standardization=False, tol=1e-4
        )
        fitted = fit_linear_score(
            ridge, examples.filter(is_training).withColumn("label", label)
        )
        estimate = F.greatest(estimate, F.least(fitted, F.lit(label_stats["high"])))
    predicted = F.round(F.expm1(estimate), 2).alias("predicted_capacity")
    return _evaluate_predictions(
        examples.select("facility_id", "fold", "actual_capacity", predicted),
        F.abs(F.log1p("predicted_capacity") - F.log1p("actual_capacity")),
        "Mean absolute error of ln(1 + capacity)",
    )


def facility_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's reported type and the type predicted from its name and capacity."""
    return predict_types(read_facilities(spark, data_dir)).rows


def capacity_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's reported capacity and the prediction from type, name and county."""
    return predict_capacities(read_facilities(spark, data_dir)).rows
