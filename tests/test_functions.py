"""Tests for column expressions. All contact details and malformed strings are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from careroll.functions import contacts, csv_fields, geometry, numbers, text
from careroll.functions.columns import (
    array_literal,
    format_iso_timestamp,
    utc_timestamp,
)
from careroll.sources.tables import create_local_dataframe
from tests.support import square, collect_tuples


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_local_dataframe(
        spark, [[value] for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            contacts.zip5,
            {"1234": "01234", " 01234-5678 ": "01234", "00000": None, "123": None},
        ),
        (
            contacts.phone10,
            {"+1 (555) 010-0001 X12": "5550100001", "25550100001": None},
        ),
        (
            contacts.npi10,
            {" 1000000001.0": "1000000001", "1000000001.5": None, "0" * 10: None},
        ),
        (
            contacts.postal_area,
            {" 0123 -4": "0123", "000": "000", "1a": None, "-1": None},
        ),
        (text.name_key, {"\xa0ÉDEN\t": "éden", " ": "", "a\u200b": "a\u200b"}),
        (text.plain_words, {" St. Mary's, #2 ": "ST MARY S 2", "--": ""}),
    ],
)
def test_normalization_is_correct_and_idempotent(spark, function, expected):
    normalized = [*expected.values(), None]
    assert (
        evaluate_column_function(spark, function, [*expected, None, *normalized])
        == normalized * 2
    )


def test_numeric_parsers_return_null_for_invalid_input(spark):
    texts = ["\t+1.5e1 ", "-Infinity", " 7 ", "12d", "0x10", "1,200", "", None]
    assert evaluate_column_function(spark, numbers.parse_number, texts) == [
        15,
        float("-inf"),
        7,
        *[None] * 5,
    ]
    assert evaluate_column_function(spark, numbers.parse_quantity, texts) == [
        None,
        None,
        7,
        *[None] * 5,
    ]


@pytest.mark.parametrize("places", [1, 2])
def test_percent_rounds_half_up(spark, places):
    total, scale = 20_000, 10**places
    rates_df = spark.range(total + 1).select(
        numbers.percent("id", F.lit(total), places)
    )
    exact_rates = (Fraction(100 * scale * count, total) for count in range(total + 1))
    assert collect_tuples(rates_df) == [
        (int(rate + Fraction(1, 2)) / scale,) for rate in exact_rates
    ]


def test_split_record_round_trips_csv_writer_output(spark):
    rng = random.Random(0)

    def serialize_record(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def make_random_field():
        return "".join(rng.choices('aaaé ,"\\\r\n', k=rng.randrange(4)))

    expected = [
        [make_random_field() for _ in range(rng.randint(1, 5))] for _ in range(3000)
    ]
    expected.append(['",' * 100_000, "end"])
    records = [serialize_record(fields) for fields in expected]
    assert evaluate_column_function(spark, csv_fields.split_record, records) == expected
    assert evaluate_column_function(spark, csv_fields.field_count, records) == list(
        map(len, expected)
    )
    assert all(evaluate_column_function(spark, csv_fields.is_well_formed, records))


def test_detects_malformed_quoting(spark):
    assert not any(
        evaluate_column_function(
            spark, csv_fields.is_well_formed, ['a"b', '"a', '"a"b', ' "a"', '"""']
        )
    )


def test_centroid_handles_holes_multipolygons_and_large_offsets(spark):
    valid_shapes = [
        [square(0, 0, 4), square(1, 1, 1, clockwise=False)],
        [square(0, 0, 2)[:-1], square(5, 0, 1)],
        [square(-150, 30, 2e-5)],
    ]
    invalid_shapes = [
        None,
        [],
        [[]],
        [None],
        [[(0.0, 0.0), (1.0, 1.0)]],
        [[*square(0, 0, 1), None]],
    ]
    centroids = evaluate_column_function(
        spark,
        lambda rings: geometry.centroid(geometry.shape_moments(rings)),
        valid_shapes + invalid_shapes,
        geometry.RINGS_TYPE,
    )
    expected = [(61 / 30, 61 / 30), (1.9, 0.9), (-149.99999, 30.00001)]
    assert list(map(tuple, centroids[:3])) == [
        pytest.approx(point, abs=1e-12) for point in expected
    ]
    assert centroids[3:] == [None] * len(invalid_shapes)


@pytest.mark.parametrize("values", [[], [""], ["", "a'\\", ""], ["two\nlines", "${x}"]])
def test_array_literal_preserves_arbitrary_strings(spark, values):
    assert spark.range(1).select(array_literal(values, "string")).first()[0] == values


def test_timestamps_are_utc_regardless_of_session_timezone(spark):
    timestamp = datetime(2023, 9, 24, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    assert format_iso_timestamp(timestamp) == "2023-09-24T02:30:00.000000"
    assert collect_tuples(spark.range(1).select(utc_timestamp(timestamp))) == [
        (datetime(2023, 9, 24, 2, 30),)
    ]
