"""Classify URLs by rules, falling back to logistic regression on hashed character n-grams.

Features, gradients and scores are all Spark SQL expressions, so no Python worker runs. Only the
fixed-size gradient is collected. Classification is a single pass over the pages with no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.functions.columns import array_literal, evaluate_once, let
from careroll.sources.scratch import materialize_and_count

NGRAM_LENGTHS = (3, 4, 5)
FEATURE_COUNT = 2**15

L2_PENALTY = 0.1
TOLERANCE = 1e-4
LBFGS_HISTORY_SIZE = 10

URL_PARTS = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1)
    return F.translate(host, UPPER_CASE, LOWER_CASE)


def url_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def url_features(host: Column, path: Column, feature_count: int) -> Column:
    """Return the ``index`` and ``value`` of each n-gram, plus the intercept at the last index.

    The host and path are hashed and normalised separately, so a long path cannot outweigh the host.
    """

    def make_feature(index: Column, value: Column) -> Column:
        return F.struct(index.alias("index"), value.alias("value"))

    def featurize_part(name: str, text: Column) -> Column:
        def hash_ngram(ngram: Column) -> Column:
            return F.pmod(F.hash(F.lit(name), ngram), F.lit(feature_count))

        padded = F.concat(F.lit("^"), text, F.lit("$"))
        patterns = [F.lit(f"(?s)(?=(.{{{length}}}))") for length in NGRAM_LENGTHS]
        return let(
            F.concat(*[F.regexp_extract_all(padded, pattern) for pattern in patterns]),
            lambda ngrams: F.transform(
                ngrams,
                lambda ngram: make_feature(
                    hash_ngram(ngram), 1 / F.sqrt(F.size(ngrams))
                ),
            ),
        )

    intercept = F.array(make_feature(F.lit(feature_count), F.lit(1.0)))
    return F.concat(
        featurize_part("host", host), featurize_part("path", path), intercept
    )


def _margin(features: Column, weights: Sequence[float]) -> Column:
    return let(
        array_literal((f"{weight:.9g}" for weight in weights), "double"),
        lambda weight_array: F.aggregate(
            features,
            F.lit(0.0),
            lambda acc, x: acc + weight_array[x["index"]] * x["value"],
        ),
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per n-gram hash bucket, followed by the intercept."""

    weights: Sequence[float]

    def block_chance(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        return _sigmoid(
            _margin(url_features(host, path, len(self.weights) - 1), self.weights)
        )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int
) -> np.ndarray:
    """Run L-BFGS from zero until a step can no longer lower the objective by ``TOLERANCE``."""
    x, history = np.zeros(size), []
    value, grad = objective(x)
    while True:
        step, alphas = -grad, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        for delta_x, delta_grad in history[-1:]:
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + delta_x * (alpha - delta_grad @ step / (delta_x @ delta_grad))
        while -grad @ step >= TOLERANCE:
            next_value, next_grad = objective(x + step)
            if next_value < value + grad @ step / 100:
                break
            step = step / 2
        else:
            return x
        history = [*history, (step, next_grad - grad)][-LBFGS_HISTORY_SIZE:]
        x, value, grad = x + step, next_value, next_grad


def train_url_model(
    labelled_urls: DataFrame,
    feature_count: int = FEATURE_COUNT,
    penalty: float = L2_PENALTY,
) -> UrlModel:
    """Fit an L2-regularised model on all rows of ``url`` and a boolean or 0/1 ``blocked`` label.

    Unlabelled rows are skipped, duplicate rows each count, and other columns are ignored. Empty
    input gives all-zero weights, which allow every URL at the default threshold.
    """
    url = F.col("url")
    label = F.col("label")
    margin = F.col("margin")
    examples, example_count = materialize_and_count(
        labelled_urls.select(
            F.col("blocked").cast("boolean").cast("double").alias("label"),
            url_features(url_host(url), url_path(url), feature_count).alias("features"),
        ).filter(label.isNotNull())
    )
    loss = (
        F.log1p(F.exp(-F.abs(margin))) + F.greatest(margin, F.lit(0.0)) - label * margin
    )
    error = _sigmoid(margin) - label
    is_intercept = F.col("index") == feature_count

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = (
            examples.withColumn(
                "margin", evaluate_once(_margin(F.col("features"), weights))
            )
            .select(label, margin, F.inline("features"))
            .groupBy("index")
            .agg(F.sum(error * F.col("value")), F.sum(F.when(is_intercept, loss)))
        )
        value = penalty * weights @ weights / 2
        grad = penalty * weights
        for index, feature_grad, total_loss in sums.collect():
            grad[index] += feature_grad
            value += total_loss or 0
        return value / max(example_count, 1), grad / max(example_count, 1)

    return UrlModel(_minimize(objective, feature_count + 1).round(6).tolist())


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching rule, breaking ties by list order, or null if none matches."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be allow or block")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    fields = [
        array_literal([getattr(rule, name) for rule in sorted_rules], "string").alias(
            name
        )
        for name in UrlRule._fields
    ]

    def matches_url(rule: Column) -> Column:
        in_domain = (host == rule["host"]) | host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & path.startswith(rule["path"])

    return F.get(F.filter(F.arrays_zip(*fields), matches_url), 0)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` based on each row's ``url``.

    The longest matching rule sets the verdict, and ``rule`` holds its host and path. If none
    matches, a URL is blocked when its score is strictly above the threshold. A null URL or one
    without ``://`` is scored with an empty host and path. Runtime is linear in the URL length.
    Duplicate rows get the same verdict, other columns pass through, and empty input gives no rows.
    """
    host, path = F.col("host"), F.col("path")
    rule = _longest_matching_rule(host, path, rules)
    model_verdict = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return (
        pages.withColumns(
            {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
        )
        .withColumn("rule", F.concat(rule["host"], rule["path"]))
        .withColumn("score", model.block_chance(host, path))
        .withColumn("verdict", F.coalesce(rule["verdict"], model_verdict))
    )
