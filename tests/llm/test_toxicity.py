import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careroll.llm.queries import toxicity_scores
from careroll.llm.toxicity import (
    Words,
    drop_toxic,
    non_negative_risk,
    score_toxicity,
    stem_features,
    train_from_labels,
    train_toxicity,
)
from careroll.sources.tables import read_table, create_local_dataframe
from tests.llm.support import documents, insulting, make_edge_case_rows, generate_text
from tests.support import assert_rows, save_tables, collect_tuples


@pytest.fixture(scope="module")
def corpus():
    return [
        (n, insulting(n) if n % 8 == 0 else generate_text(n, 120)) for n in range(800)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    positives_df = documents(spark, corpus[:320:8])
    return train_toxicity(
        positives_df, documents(spark, corpus), prior=1 / 8, bag_documents=300
    )


def test_detects_toxicity_in_unlabelled_and_unseen_documents(spark, corpus, model):
    unseen_rows = [
        (1000, insulting(1000).upper()),
        (1001, generate_text(1001, 50)),
        (1008, "(zorxling)!"),
    ]
    scored_rows = score_toxicity(
        documents(spark, corpus + unseen_rows), model
    ).collect()
    assert all(row.predicted == (row.doc_id % 8 == 0) for row in scored_rows)


def test_detects_short_toxic_passage_at_end_of_long_document(spark, model):
    text = f"{generate_text(1, 100_000)} {insulting(2, 300)}"
    assert score_toxicity(documents(spark, [(1, text)]), model).first().predicted == 1


def test_detects_toxic_terms_regardless_of_word_separator(spark, model):
    separators = [*map(chr, (0xA0, 0x3000, 0x2028, 0x200B)), "，", "。", "—", ""]
    texts = [
        generate_text(1, 120),
        f"{generate_text(2, 20)} {insulting(3, 40)} zorxa zorxe zorxi zorxo zorxu",
    ]
    rows = [
        (n, text.replace(" ", separator))
        for n, text in enumerate(texts)
        for separator in separators
    ]
    scored_rows = score_toxicity(documents(spark, rows), model).collect()
    assert all(row.predicted == row.doc_id for row in scored_rows)


def test_learns_short_toxic_term_at_any_position_in_unsegmented_text(spark):
    # Random Han characters; the two-character insult is made up for this test.
    def generate_han_text(seed):
        rng = random.Random(seed)
        characters = [chr(0x4E00 + rng.randrange(500)) for _ in range(150)]
        for index in rng.sample(range(20, 150), 3 * (seed % 8 == 0)):
            characters[index] = "鑫淼"
        return "".join(characters)

    rows = [(n, generate_han_text(n)) for n in range(900)]
    trained_model = train_toxicity(
        documents(spark, rows[:320:8]), documents(spark, rows[:800]), 1 / 8
    )
    scored_rows = score_toxicity(documents(spark, rows[800:]), trained_model).collect()
    assert all(row.predicted == (row.doc_id % 8 == 0) for row in scored_rows)


def test_tokenization_preserves_word_order_and_document_index():
    words = Words.of(pa.array(["Né\xa0«oui» a😀b", "。", "", "हिंदी 日本語、end né"]))
    expected = [
        "né",
        "oui",
        "a",
        "😀",
        "b",
        "हिंदी",
        "日本語",
        "本語",
        "語",
        "end",
        "né",
    ]
    assert words.vocabulary.take(words.numbers).to_pylist() == expected
    assert words.owners.tolist() == [0] * 5 + [3] * 6


def test_edge_case_rows_are_non_toxic_and_preserve_columns(spark, model):
    df = documents(spark, [*make_edge_case_rows(), (8, insulting(8))], clashing=True)
    df = df.withColumn("score", F.lit("own"))
    assert_rows(drop_toxic(df, model), collect_tuples(df.filter("NOT doc_id <=> 8")))
    scores = {row.text: row.score for row in score_toxicity(df, model).collect()}
    assert 0 < scores[None] == scores[""] == min(scores.values())
    assert drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(7, 0), (None, 1), (4, None)], [(1, 1), (1, 1), (99, 1)]]
)
def test_drops_no_rows_without_usable_positive_examples(spark, labels):
    df = documents(spark, make_edge_case_rows())
    trained_model = train_from_labels(
        df, create_local_dataframe(spark, labels, "doc_id long, toxic int")
    )
    assert drop_toxic(df, trained_model).count() == len(make_edge_case_rows())


@pytest.mark.parametrize(("toxic", "clean", "copies"), [(14, 6, 0), (30, 300, 200)])
def test_learns_toxic_term_from_mostly_toxic_or_heavily_duplicated_corpus(
    spark, toxic, clean, copies
):
    positive_texts = [
        *map(insulting, range(toxic)),
        *[generate_text(999, 120)] * copies,
    ]
    labels = [
        (n, int(n < len(positive_texts))) for n in range(len(positive_texts) + clean)
    ]
    df = documents(
        spark,
        enumerate(positive_texts + [generate_text(100 + n, 120) for n in range(clean)]),
    )
    trained_model = train_from_labels(
        df, create_local_dataframe(spark, labels, "doc_id long, toxic int")
    )
    unseen_rows = [
        (n, insulting(n) if n % 2 else generate_text(n, 120)) for n in range(2000, 2020)
    ]
    scored_rows = score_toxicity(documents(spark, unseen_rows), trained_model).collect()
    assert all(row.predicted == row.doc_id % 2 for row in scored_rows)


def test_duplicates_with_one_noisy_label_do_not_change_model(spark, corpus):
    def fit_stem_weights(rows, labels):
        labels_df = create_local_dataframe(spark, labels, "doc_id long, toxic int")
        trained_model = train_from_labels(documents(spark, rows), labels_df)
        return dict(zip(trained_model.stems, trained_model.weights))

    labels = [(n, int(n % 8 == 0)) for n in range(320)]
    original_ids = [0] * 2 + [1] * 40 + [8] * 150
    duplicate_rows = [
        (n, corpus[original_id][1]) for n, original_id in enumerate(original_ids, 1000)
    ]
    extra_labels = [(1000, 1), (1010, 1), (1011, 0)]
    assert (
        fit_stem_weights(corpus + duplicate_rows, labels + extra_labels)
        == fit_stem_weights(corpus, labels)
        != {}
    )


def test_stem_counts_are_normalized_by_document_length():
    features = stem_features(Words.of(pa.array(["Zorxa, zorxb", "", "zorx"])))
    assert features.count == 3 and set(features.rows) == {0, 2}
    assert max(features.values[features.rows == 0]) == pytest.approx(
        2 / (2 + 1 + 2 / 200)
    )


def test_negative_class_risk_is_clamped_at_zero():
    is_positive = np.array([True, False, False])
    overfit_margins = np.array([9.0, -9.0, -9.0])
    risk, gradient = non_negative_risk(overfit_margins, is_positive, prior=0.5)
    assert risk == pytest.approx(0.5 * np.log1p(np.exp(-9))) and not gradient[1:].any()


def test_risk_gradient_matches_finite_differences():
    margins = np.array([0.3, -1.0, 2.0, 0.5])
    is_positive = np.array([True, True, False, False])
    risk, gradient = non_negative_risk(margins, is_positive, 0.2)
    perturbed_risks = [
        non_negative_risk(margins + 1e-6 * unit, is_positive, 0.2)[0]
        for unit in np.eye(4)
    ]
    assert (np.array(perturbed_risks) - risk) / 1e-6 == pytest.approx(
        gradient, abs=1e-5
    )


def test_precision_and_recall_on_held_out_labels(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    held_out_rows = (
        toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out_rows)


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    scores_df = toxicity_scores(spark, sample_dir)
    flipped_label = F.when(F.col("held_out"), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = read_table(spark, sample_dir, "labels").join(scores_df, "doc_id")
    tables = {
        "documents": read_table(spark, sample_dir, "documents").drop("lang", "source"),
        "labels": labels_df.select("doc_id", flipped_label.alias("toxic")),
    }
    assert_rows(
        toxicity_scores(spark, save_tables(tmp_path, tables)), collect_tuples(scores_df)
    )
