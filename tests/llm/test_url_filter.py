"""Tests for the URL filter. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from careroll.llm.url_filter import (
    UrlRule,
    UrlModel,
    classify_urls,
    train_url_model,
    url_features,
    url_host,
    url_path,
)
from careroll.sources.tables import create_local_dataframe
from tests.llm.support import assert_no_python_operators, generate_text
from tests.support import collect_tuples

ZERO_WEIGHT_MODEL = UrlModel([0.0, 0.0])
LABELLED_URL_SCHEMA = "url string, blocked boolean"


def make_urls_df(spark, urls):
    return create_local_dataframe(spark, [(url,) for url in urls], "url string")


def make_labelled_urls(seeds):
    """Yield (url, blocked) pairs, blocking only "casino" in the host or "pills" in the path."""
    for seed in seeds:
        name, page = generate_text(seed, 2).split()
        yield f"https://{name}casino.test/{page}", True
        yield f"https://{name}.test/{page}/cheap-pills", True
        yield f"https://{name}.test/{page}/casino", False
        yield f"https://{name}.test/{page}", False


def test_extracts_host_and_path(spark):
    expected = {
        "HTTP://Www.ÉX.Test:80/A/b?x=/y#z": ("www.Éx.test:80", "/A/b"),
        "a://b://c": ("b:", "//c"),
        "http://host?next=http://other/": ("host", ""),
        "http://host#/x": ("host", ""),
        "x\n://line\nbreak/a\nb": ("line\nbreak", "/a\nb"),
        f"http://long/{'é' * 200_000}": ("long", f"/{'é' * 200_000}"),
        "://": ("", ""),
        "host.test/path": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    results = classify_urls(make_urls_df(spark, expected), ZERO_WEIGHT_MODEL).collect()
    assert {row.url: (row.host, row.path) for row in results} == expected
    assert {(row.rule, row.score, row.verdict) for row in results} == {
        (None, 0.5, "allow")
    }


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        UrlRule("block", "net", "/"),
        UrlRule("allow", "example.net", "/en/"),
        UrlRule("allow", "org"),
    ]
    expected = {
        "http://a.net/": ("net/", "block"),
        "http://example.net/en/1": ("example.net/en/", "allow"),
        "http://M.Example.NET/en/": ("example.net/en/", "allow"),
        "http://badexample.net/en/": ("net/", "block"),
        "http://example.net/EN/": ("net/", "block"),
        "http://a.org": ("org", "allow"),
        "http://a.net": (None, "block"),
        "http://internet/": (None, "block"),
    }
    classified_df = classify_urls(
        make_urls_df(spark, expected), UrlModel([0.0, 3.0]), rules
    )
    assert_no_python_operators(classified_df)
    assert {
        row.url: (row.rule, row.verdict) for row in classified_df.collect()
    } == expected


def test_accuracy_on_held_out_urls(spark):
    rows_with_nulls = [(None, False), ("http://unlabelled/", None)]
    model = train_url_model(
        create_local_dataframe(
            spark,
            [*make_labelled_urls(range(60)), *rows_with_nulls],
            LABELLED_URL_SCHEMA,
        )
    )
    results = classify_urls(
        create_local_dataframe(
            spark, make_labelled_urls(range(100, 150)), LABELLED_URL_SCHEMA
        ),
        model,
    ).collect()
    assert np.mean([row.blocked == (row.verdict == "block") for row in results]) >= 0.97


def test_training_converges_to_newtons_method_optimum(spark):
    train_df = create_local_dataframe(
        spark, make_labelled_urls(range(10)), LABELLED_URL_SCHEMA
    )
    num_features = 32
    l2_penalty = 0.5
    features = url_features(
        url_host(F.col("url")), url_path(F.col("url")), num_features
    )
    rows = train_df.select(features["index"], features["value"], "blocked").collect()
    matrix = np.array(
        [np.bincount(indexes, values, num_features + 1) for indexes, values, _ in rows]
    )
    labels = np.array([row.blocked for row in rows])
    weights = np.zeros(num_features + 1)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-matrix @ weights))
        hessian = matrix.T * (probs * (1 - probs)) @ matrix + l2_penalty * np.eye(
            num_features + 1
        )
        weights -= np.linalg.solve(
            hessian, matrix.T @ (probs - labels) + l2_penalty * weights
        )
    results = classify_urls(
        train_df, train_url_model(train_df, num_features, l2_penalty)
    ).collect()
    assert [row.score for row in results] == pytest.approx(probs, abs=0.03)


def test_preserves_duplicate_rows_and_extra_columns(spark):
    df = make_urls_df(spark, ["http://a/b"] * 2)
    df = df.selectExpr("*", "1 AS host", "2 AS features", "3 AS `a.b`")
    expected = ("http://a/b", "a", 2, 3, "/b", None, 0.5, "allow")
    assert collect_tuples(classify_urls(df, ZERO_WEIGHT_MODEL)) == [expected] * 2


def test_handles_empty_input(spark):
    model = train_url_model(create_local_dataframe(spark, [], LABELLED_URL_SCHEMA))
    assert (
        classify_urls(make_urls_df(spark, ["http://a/"]), model).first().verdict
        == "allow"
    )
    assert classify_urls(make_urls_df(spark, []), model).count() == 0
