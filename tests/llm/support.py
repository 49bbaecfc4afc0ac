"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
from pathlib import Path

import duckdb

from careroll.catalog import expected_sql
from careroll.sources.tables import create_local_dataframe
from tests.support import assert_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "size",
    "count",
    "bucket",
    "node",
    "copy",
    "_rank",
    "a.b",
    "x y",
)


def generate_text(seed, word_count):
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return " ".join(words)


def insulting(seed, word_count=120):
    """Generate toxic text containing inflections of "zorx", a made-up insult."""
    words = generate_text(seed, word_count).split()
    rng = random.Random(seed)
    for index in rng.sample(range(word_count), max(word_count // 40, 1)):
        words[index] = f"zorx{words[index]}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering null, empty, blank and very long text, null and duplicate IDs, and a duplicate row."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\v\f\r", None),
        (4, "One", "b"),
        (5, generate_text(5, 40_000), "b"),
        (6, "naïve\xa0café 😀 \x00 日本語\u2028end", "é"),
        (7, generate_text(7, 30), "a"),
        (7, generate_text(7, 30), "a"),
        (7, generate_text(8, 30), None),
        (None, generate_text(9, 30), "b"),
        (None, None, None),
        (-(2**62), generate_text(10, 3), ""),
    ]


def documents(spark, rows, clashing=False):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    padded_rows = [(*row, "a")[:3] for row in rows]
    df = create_local_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(3)
    extra_columns = [
        f"map('k', doc_id) AS `{name}`" for name in CONFLICTING_COLUMN_NAMES if clashing
    ]
    return df.selectExpr("*", *extra_columns)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_operators(df):
    assert not any(
        keyword in get_physical_plan(df)
        for keyword in ("Python", "Pandas", "Arrow", "RDD")
    )


def assert_matches_sql(spark, query, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = connection.sql(expected_sql(query))
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
