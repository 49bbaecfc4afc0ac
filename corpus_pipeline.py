"""Preprocess raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last preserve the columns of ``documents``, regardless of their names. Every stage returns an empty
result for empty input, and texts are never truncated.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from careroll.llm.mixing import mix_sources
from careroll.llm.near_duplicates import drop_near_duplicates
from careroll.llm.packing import pack_documents
from careroll.llm.queries import rotating_weights
from careroll.llm.toxicity import drop_toxic, train_from_labels
from careroll.sources.scratch import materialize
from careroll.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``. Keep null and empty texts."""
    return drop_toxic(
        docs, train_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity, keeping each cluster's lowest ID and texts without words."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, treating null as a source.

    A document that contains words appears at most three times.
    """
    return mix_sources(docs, rotating_weights(docs)).documents


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Null text yields only the EOS token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, last_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline with the ``spark-submit`` configuration or local defaults."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
