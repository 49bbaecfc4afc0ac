"""Models over categorical evidence, given as an array of distinct ``tokens`` in each row.

No token is left out, however rare: linear models hash them, and naive Bayes keeps its counts in a
table.
"""

from pyspark.ml import Estimator
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.functions.columns import array_literal, let
from careroll.operators.ranking import mode_from_counts
from careroll.operators.skew import (
    MAX_BROADCAST_ROWS,
    HotKeys,
    join_lookup,
    repartition_for_aggregation,
)
from careroll.sources.scratch import materialize_and_count, materialize_with_metrics

HASHED_FEATURES = 2**17


def token(name: str, value: Column) -> Column:
    """A category as ``name=value``. Null is a category too."""
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def fit_linear_score(estimator: Estimator, examples: DataFrame) -> Column:
    """Fit a linear model to the hashed ``tokens``, and return its score as an expression over them.

    The fitted model itself holds on to its session and cannot always be sent to executors.
    """
    # For numbers, though not for text, HashingTF and SQL's hash agree.
    codes = F.transform("tokens", lambda each: F.xxhash64(each))
    hashing = HashingTF(
        numFeatures=HASHED_FEATURES, inputCol="codes", outputCol="features"
    )
    model = estimator.fit(hashing.transform(examples.withColumn("codes", codes)))
    return let(
        array_literal(model.coefficients.toArray().round(9), "double"),
        lambda weights: F.aggregate(
            codes,
            F.lit(round(model.intercept, 9)),
            lambda score, code: score
            + weights[F.pmod(F.hash(code), F.lit(HASHED_FEATURES))],
        ),
    )


def _match_counts(
    rows: DataFrame, vocabulary: DataFrame, label_count: int
) -> DataFrame:
    """Each row with its ``length``, once for each ``label`` and ``count`` of each of its tokens.

    The rows multiply only after they have reached the task that scores them. The counts of the most
    used tokens are broadcast to that task, and those of all others travel as one list per mention.
    """
    kept = rows.drop("tokens").columns
    rows = rows.withColumn("length", F.size("tokens"))
    mentioned = F.explode_outer("tokens").alias("token")
    by_use = vocabulary.orderBy(F.desc("uses"), "token")
    common = by_use.limit(MAX_BROADCAST_ROWS // max(label_count, 1))
    common = F.broadcast(common.select("token", F.col("counts").alias("common_counts")))

    rare = rows.select(*kept, "length", mentioned).dropna(subset="token")
    rare = rare.join(common, "token", "anti")
    fetched = HotKeys.of(rare, ["token"]).join(
        rare, vocabulary, ["token"], strategy="merge"
    )
    together = rows.unionByName(fetched.drop("token", "uses"), allowMissingColumns=True)
    return (
        repartition_for_aggregation(together, kept, at_most=rows.count() * label_count)
        .select(*kept, "length", "counts", mentioned)
        .join(common, "token", "left")
        .select(*kept, "length", F.inline_outer(F.coalesce("counts", "common_counts")))
    )


def classify(training: DataFrame, rows: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Replace the ``tokens`` of distinct rows with the ``prediction`` of multinomial naive Bayes.

    A row is scored for every ``label`` that shares a token with it in ``training``. If there is
    none it gets the commonest, which is null without training rows. Ties go to the smallest label.
    """
    vocabulary, vocabulary_size = materialize_and_count(
        training.select("label", F.explode_outer("tokens").alias("token"))
        .groupBy("label", "token")
        .count()
        .groupBy("token")
        .agg(F.collect_list(F.struct("label", "count")), F.sum("count"))
        .toDF("token", "counts", "uses")
    )
    labels, found = materialize_with_metrics(
        training.groupBy("label").agg(
            F.count("*").alias("examples"), F.sum(F.size("tokens")).alias("mentions")
        ),
        count=F.count("*"),
        usual=mode_from_counts("label", "examples"),
    )

    # All tokens are first taken as new to the label; those that are not then add a gain.
    new_token = F.log(smoothing / (F.col("mentions") + smoothing * vocabulary_size))
    gain = F.sum(F.log1p(F.col("count") / smoothing)).alias("gain")
    score = F.round(F.log("examples") + F.col("length") * new_token + F.col("gain"), 9)
    kept = rows.drop("tokens").columns
    matched = _match_counts(rows, vocabulary, found["count"])
    evidence = matched.groupBy(*kept, "length", "label").agg(gain)
    return (
        join_lookup(evidence, labels, ["label"], found["count"], "left")
        .withColumn("score", score)
        .groupBy(*kept)
        .agg(
            F.coalesce(mode_from_counts("label", "score"), F.lit(found["usual"])).alias(
                "prediction"
            )
        )
    )
