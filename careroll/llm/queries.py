"""Built-in queries, each applying one operator to a full table in a data directory."""

from datetime import datetime
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.llm.mixing import MAX_SOURCES, mix_sources, word_count
from careroll.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from careroll.llm.packing import pack_documents
from careroll.llm.sharding import write_shards
from careroll.llm.topk import quantize, top_k_search
from careroll.llm.toxicity import score_toxicity, train_from_labels
from careroll.llm.warc import read_archives, resolve_revisits, write_archives
from careroll.sources.scratch import materialize, temporary_path
from careroll.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
CRAWL_TIME = datetime(2024, 1, 1)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write 40 shuffled shards and return each document's location, size and checksum."""
    documents = read_table(spark, data_dir, "documents")
    sharded = write_shards(
        documents, folder or temporary_path(spark, "shards"), shard_count=40
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out labels for a third of the ids for evaluation."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    model = train_from_labels(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 over five-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(0.85)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each page's record metadata."""
    folder = folder or temporary_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder, CRAWL_TIME)
    records = materialize(
        read_archives(spark, folder).drop("headers", "payload", "url")
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return resolve_revisits(records, ["page_id", *payload_cols]).select(
        "page_id",
        *[F.coalesce(name, f"original.{name}").alias(name) for name in payload_cols],
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "segments",
        "status",
    )


def rotating_weights(documents: DataFrame) -> dict[str | None, int]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with null last."""
    sources = documents.select(F.col("source").cast("string")).distinct()
    # Collecting one source over the limit is enough for mix_sources to reject the input.
    sorted_sources = sources.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    return {
        row.source: weight for row, weight in zip(sorted_sources, cycle(SOURCE_WEIGHTS))
    }


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized mix, including repeats."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    mix = mix_sources(documents, rotating_weights(documents), max_repeats=3)
    word_total = F.sum(word_count(F.col("row.text"))).alias("taken")
    sampled_words = mix.draws.groupBy("key").agg(word_total)
    return mix.ledger.join(sampled_words, "key", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 1,024 tokens and return each piece's position."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )
