"""Predicts which facilities are about to be delisted, based on historical snapshots."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careroll.inputs import read_history
from careroll.operators.features import fit_linear_score, token
from careroll.operators.ranking import add_running_totals
from careroll.operators.timeline import Calendar
from careroll.plans.learning.imputation import Predictions
from careroll.sources.scratch import materialize, materialize_with_metrics
from careroll.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

RISK_SCHEMA = "facility_id string, delisted boolean, risk double"
FEATURE_COLUMNS = ("status", "kind", "is_new", "status_changed")


def _build_labeled_features(listings: DataFrame, calendar: Calendar) -> DataFrame:
    """Build point-in-time features per listing, labeled by absence from the next snapshot."""
    window = Window.partitionBy("facility_id").orderBy("snapshot_date")
    snapshot_date = F.col("snapshot_date")
    status = F.trim("license_status")
    return listings.select(
        "facility_id",
        snapshot_date,
        status.alias("status"),
        F.upper("facility_type").alias("kind"),
        (
            ~F.lag(snapshot_date)
            .over(window)
            .eqNullSafe(calendar.previous(snapshot_date))
        ).alias("is_new"),
        (F.lag(status).over(window) != status).eqNullSafe(True).alias("status_changed"),
        (
            ~F.lead(snapshot_date).over(window).eqNullSafe(calendar.next(snapshot_date))
        ).alias("delisted"),
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute the ROC AUC of ``risk`` against the ``delisted`` label; ties count as half."""
    positives = F.col("gone")
    negatives = F.col("stayed")
    counts = scored.groupBy("risk").agg(
        F.count_if("delisted").cast("double").alias("gone"),
        F.count_if(~F.col("delisted")).cast("double").alias("stayed"),
    )
    ranked = add_running_totals(
        counts, [], F.floor(F.col("risk") * 1000), ["risk"], {"stayed": negatives}
    )
    u_statistic = F.sum(positives * (F.col("stayed_so_far") - negatives / 2))
    return ranked.agg(
        F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives))
    ).first()[0]


def predict_delistings(listings: DataFrame, calendar: Calendar) -> Predictions:
    """Score the second-latest snapshot with a logistic regression trained on earlier snapshots.

    The latest snapshot only provides the labels used to compute ROC AUC.
    Identical examples are pre-aggregated, so training iterates over a small weighted table.
    """
    if len(calendar.dates) < 3:
        return Predictions(
            create_local_dataframe(listings.sparkSession, [], RISK_SCHEMA), None
        )
    snapshot_date = F.col("snapshot_date")
    scoring_date = calendar.dates[-2]
    is_test = F.col("facility_id").isNotNull()
    label = F.col("delisted").cast("double")
    # Keep the id only for test rows, so that identical training rows aggregate into counts.
    examples = materialize(
        _build_labeled_features(listings, calendar)
        .filter(snapshot_date <= scoring_date)
        .withColumn(
            "facility_id", F.when(snapshot_date == scoring_date, F.col("facility_id"))
        )
        .groupBy("facility_id", *FEATURE_COLUMNS, "delisted")
        .count()
    ).withColumn(
        "tokens", F.array(*[token(name, F.col(name)) for name in FEATURE_COLUMNS])
    )
    train_df, label_stats = materialize_with_metrics(
        examples.filter(~is_test).withColumn("label", label).hint("rebalance"),
        low=F.min("label"),
        high=F.max("label"),
    )
    test_df = examples.filter(is_test)
    risk = F.lit(label_stats["low"] or 0.0)
    if label_stats["low"] != label_stats["high"]:
        regression = LogisticRegression(
            weightCol="count", regParam=0.001, maxIter=25, tol=1e-4
        )
        log_odds = fit_linear_score(regression, train_df)
        risk = F.round(1 / (1 + F.exp(-log_odds)), 6)
    scored = test_df.select("facility_id", "delisted", risk.alias("risk"))
    auc = area_under_roc(scored)
    log.info("Area under the ROC curve for %s: %s", scoring_date, auc)
    return Predictions(scored, auc)


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's predicted delisting probability and actual outcome."""
    return predict_delistings(*read_history(spark, data_dir)).rows
