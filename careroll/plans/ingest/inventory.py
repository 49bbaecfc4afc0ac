"""Reports on downloaded files: latest snapshots, sizes, malformed records and schema drift."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careroll.functions.columns import evaluate_once
from careroll.functions.csv_fields import EMPTY_TOKENS, field_count, is_well_formed
from careroll.operators.headers import normalize_header_column
from careroll.operators.inference import explode_fields
from careroll.operators.skew import broadcast_if_small
from careroll.settings import DATASETS
from careroll.sources.downloads import Downloads, parse_header
from careroll.sources.snapshots import SnapshotStore
from careroll.sources.tables import create_local_dataframe
from careroll.sources.workspace import Workspace

# Datasets covered by the inventory. No facility_owners file has been delivered yet.
REQUESTED_DATASETS = (*DATASETS, "facility_owners")


def find_latest_files(downloads: Downloads) -> DataFrame:
    """Return each dataset's latest usable file and non-empty record count, or nulls if absent."""
    rows, file_ids = [], []
    for dataset in downloads.datasets:
        if latest := downloads.newest(dataset):
            rows.append(
                (dataset, latest.file_id, latest.file_name, latest.snapshot_date)
            )
            file_ids.append(latest.file_id)
        else:
            rows.append((dataset, None, None, None))
    files = create_local_dataframe(
        downloads.spark,
        rows,
        "dataset string, file_id long, file_name string, snapshot_date date",
    )
    record_filter = F.col("file_id").isin(file_ids) & (F.col("record_text") != "")
    counts = downloads.record_texts.filter(record_filter).groupBy("file_id").count()
    record_count = F.when(F.col("file_id").isNotNull(), F.zeroifnull("count"))
    return files.join(counts, "file_id", "left").select(
        *files.columns, record_count.alias("record_count")
    )


def build_manifest(downloads: Downloads) -> DataFrame:
    """Return the landing status and file size for each snapshot date and expected dataset."""
    record_bytes = downloads.record_texts.groupBy("file_id").agg(
        F.sum(F.octet_length("record_text") + 1).alias("record_bytes")
    )
    file_bytes = F.octet_length("header_line") + 1 + F.zeroifnull("record_bytes")
    sizes_by_date = (
        downloads.usable_files()
        .join(record_bytes, "file_id", "left")
        .groupBy("snapshot_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("dataset", file_bytes))).alias(
                "sizes"
            )
        )
    )
    size = F.try_element_at("sizes", F.col("dataset"))
    return sizes_by_date.withColumn(
        "dataset", F.explode(F.lit(list(downloads.datasets)))
    ).select(
        "snapshot_date",
        "dataset",
        size.isNotNull().alias("landed"),
        size.alias("size_bytes"),
        F.round(size / 1024, 1).alias("size_kib"),
        F.size("sizes").alias("datasets_landed"),
    )


def list_column_names(files: DataFrame) -> DataFrame:
    """List each header field with its normalized name, flagging collisions within a file."""
    raw_name = F.col("col")
    fields = files.select(
        "file_id", F.posexplode(parse_header(F.col("header_line")))
    ).select(
        "file_id",
        (F.col("pos") + 1).alias("column_position"),
        raw_name.alias("raw_name"),
        normalize_header_column(raw_name).alias("clean_name"),
    )
    name_count = F.count("*").over(Window.partitionBy("file_id", "clean_name"))
    return fields.withColumn("clashes", name_count > 1)


def find_malformed_records(downloads: Downloads) -> DataFrame:
    """Return malformed records from all files, with their rejection reason and raw text."""

    def count_fields_or_null(text: Column) -> Column:
        return F.when((text != "") & is_well_formed(text), field_count(text))

    text = F.col("record_text")
    actual = F.col("found_fields")
    expected = F.col("expected_fields")
    headers = downloads.files.select(
        "file_id", count_fields_or_null(F.col("header_line")).alias("expected_fields")
    )
    reason = (
        F.when(expected.isNull(), "no_header")
        .when(actual.isNull(), "bad_quoting")
        .when(actual < expected, "too_few")
        .when(actual > expected, "too_many")
    )
    return (
        downloads.record_texts.filter(text != "")
        .withColumn("found_fields", evaluate_once(count_fields_or_null(text)))
        .join(broadcast_if_small(headers), "file_id", "left")
        .select("record_id", "file_id", reason.alias("reason"), actual, expected, text)
        .filter(F.col("reason").isNotNull())
    )


def compare_headers(store: SnapshotStore) -> DataFrame:
    """Find columns added, removed or moved since a dataset's prior file, with non-null counts."""
    snapshots = store.snapshots()
    # Each file appears in up to two comparisons, each keyed by its later snapshot date.
    comparison_rows = []
    for file_no, (older, newer) in enumerate(pairwise(snapshots)):
        if older.dataset == newer.dataset:
            compared_on = newer.snapshot_date
            comparison_rows += [
                (file_no, compared_on, False),
                (file_no + 1, compared_on, True),
            ]
    comparisons = create_local_dataframe(
        store.spark, comparison_rows, "file_no int, compared_on date, is_later boolean"
    )
    non_null_counts = (
        explode_fields(store.records(snapshots), EMPTY_TOKENS)
        .groupBy("file_no", "column_position")
        .agg(F.count("value").alias("filled"))
    )
    stats = F.struct(
        F.col("column_position").alias("at"), F.zeroifnull("filled").alias("filled")
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("moved")
    )
    return (
        store.header_fields(snapshots)
        .join(non_null_counts, ["file_no", "column_position"], "left")
        .join(comparisons, "file_no")
        .groupBy(
            "dataset",
            F.col("compared_on").alias("snapshot_date"),
            F.lower(F.trim("column_name")).alias("column_name"),
        )
        .agg(
            F.min(F.when(~F.col("is_later"), stats)).alias("old"),
            F.min(F.when(F.col("is_later"), stats)).alias("new"),
        )
        .filter(~old["at"].eqNullSafe(new["at"]))
        .select(
            "dataset",
            "snapshot_date",
            "column_name",
            change_type.alias("change_type"),
            old["at"].alias("old_position"),
            new["at"].alias("new_position"),
            F.coalesce(new["filled"], old["filled"]).alias("filled_values"),
        )
    )


def latest_snapshot(
    spark: SparkSession, data_dir: str, datasets: Sequence[str] = REQUESTED_DATASETS
) -> DataFrame:
    """Find each dataset's latest usable snapshot, handling undated, duplicate and corrupt files."""
    return find_latest_files(Downloads.from_tables(spark, data_dir, datasets))


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which datasets landed on each date, with their file sizes."""
    return build_manifest(Downloads.from_tables(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the normalized name of every downloaded header field, flagging collisions."""
    return list_column_names(Downloads.from_tables(spark, data_dir).files)


def csv_reject_records(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write malformed records to a quarantine table and list them with their rejection reasons."""
    workspace = workspace or Workspace.scratch(spark)
    warehouse = workspace.warehouse
    warehouse.replace_table(
        "quarantine", find_malformed_records(Downloads.from_tables(spark, data_dir))
    )
    return warehouse.read("quarantine").drop("record_text")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns added, removed or moved between a dataset's consecutive files."""
    return compare_headers(Downloads.from_tables(spark, data_dir))
