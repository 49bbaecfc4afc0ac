"""Detects sites registered under two ids, which deduplication by id misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.text import plain_words
from careroll.inputs import read_facilities
from careroll.operators.similarity import PAIRING_LANE_ROWS, find_similar_texts
from careroll.operators.skew import HotKeys
from careroll.sources.scratch import materialize_and_count


def find_near_duplicates(facilities: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find pairs of facilities with the same ZIP code and a similar name and address.

    The similarity search runs on distinct texts. Only matching pairs are joined back to their
    ids, and the join is salted to spread frequent texts across tasks.
    """
    text = plain_words(F.concat("facility_name", F.lit(" "), "address"))
    records, record_count = materialize_and_count(
        facilities.select("facility_id", "zip_code", text).toDF(
            "label", "block", "text"
        )
    )
    hot_keys = HotKeys.of(
        records, ["block", "text"], PAIRING_LANE_ROWS, at_most=record_count
    )
    pairs = find_similar_texts(records, threshold)
    for side in ("a", "b"):
        join_keys = ["block", f"text_{side}"]
        pairs = hot_keys.join(records.toDF(side, *join_keys), pairs, join_keys)
    return pairs.filter(
        (F.col("text_a") != F.col("text_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("id_a"),
        F.greatest("a", "b").alias("id_b"),
        "similarity",
    )


def near_duplicate_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate registrations in the latest snapshot."""
    return find_near_duplicates(read_facilities(spark, data_dir))
