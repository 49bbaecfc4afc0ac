"""Read downloaded CSV files of any size from a drop folder.

Spark reads a multiline CSV file in a single task. This module instead reads the input splits as
text lines in parallel, then assigns each line to its record.

A line starts either inside or outside a quoted field, and its text determines the ending quote
state for both cases. If the two agree, the line resets the state; otherwise it preserves or
toggles it. The state at any line is therefore that of the last reset, inverted once per toggling
line since. This is computed within each split, then across a file's splits using one summary row
per split.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from careroll.functions.csv_fields import QUOTED_TEXT
from careroll.functions.positions import row_index_in_partition
from careroll.functions.text import matches_fully
from careroll.settings import DATASETS
from careroll.sources import filesystem
from careroll.sources.downloads import FILES_TABLE, RECORDS_TABLE, Downloads
from careroll.sources.scratch import materialize
from careroll.sources.snapshots import file_name_pattern
from careroll.sources.tables import create_local_dataframe, table_path


def open_downloads(
    spark: SparkSession,
    location: str,
    datasets: Sequence[str] = DATASETS,
    known_files: Collection[str] = (),
) -> Downloads:
    """Load downloads from a folder containing either the two download tables or CSV files."""
    if filesystem.exists(spark, table_path(location, FILES_TABLE)):
        return Downloads.from_tables(spark, location, datasets)
    return read_drop_folder(spark, location, datasets, known_files)


def fingerprint_downloads(spark: SparkSession, location: str) -> list[str]:
    """Fingerprint the files ``open_downloads`` would read, for change detection."""
    table_paths = [table_path(location, name) for name in (FILES_TABLE, RECORDS_TABLE)]
    paths = [f"{location}/{name}" for name in filesystem.list_names(spark, location)]
    input_paths = [
        path for path in paths if path in table_paths or path.endswith(".csv")
    ]
    return [
        entry
        for path in input_paths
        for entry in filesystem.fingerprint_files(spark, path)
    ]


def read_drop_folder(
    spark: SparkSession,
    folder: str,
    datasets: Sequence[str] = DATASETS,
    known_files: Collection[str] = (),
) -> Downloads:
    """Load each ``*.csv`` file in a folder as a download, assigning IDs in file name order.

    Producers should give a file its final name only once it is fully written: truncation is
    detected only if the file ends inside a quoted field. LF and CRLF line endings and a leading
    byte order mark are supported. ``known_files`` and files that do not match the snapshot naming
    pattern are listed but not read.
    """
    names = [
        name for name in filesystem.list_names(spark, folder) if name.endswith(".csv")
    ]
    listing = create_local_dataframe(
        spark, enumerate(names, start=1), "file_id long, file_name string"
    )
    pattern = re.compile(file_name_pattern(datasets))
    new_names = [
        name for name in names if pattern.fullmatch(name) and name not in known_files
    ]
    if new_names:
        lines = spark.read.text(
            [f"{folder}/{name}" for name in new_names], lineSep="\n"
        )
        line_states = materialize(
            _add_quote_states(lines).join(listing, "file_name").drop("file_name")
        )
        records = _assemble_records(materialize(_assign_record_ids(line_states)))
    else:
        records = create_local_dataframe(
            spark, [], "file_id long, record_id long, record_text string"
        )
    is_header = F.col("record_id") == 0
    files = listing.join(records.filter(is_header), "file_id", "left").select(
        "file_id",
        "file_name",
        (F.col("record_id").isNull() | F.col("record_text").isNotNull()).alias(
            "is_complete"
        ),
        F.coalesce("record_text", F.lit("")).alias("header_line"),
    )
    return Downloads(files, records.filter(~is_header), datasets)


def _ends_inside_quotes(line: Column) -> Column:
    """Check whether a line that starts a record ends inside a quoted field.

    A quote opens a quoted field only if it is the field's first character.
    """
    complete_field = f'(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,'
    return matches_fully(line, f'(?:{complete_field})*+"{QUOTED_TEXT}')


def _add_quote_states(lines: DataFrame) -> DataFrame:
    """Add line IDs and the ending quote state per start state (``if_outside``, ``if_inside``)."""
    line = F.col("value")
    split_offset = F.col("_metadata.file_block_start")
    has_quotes = line.contains('"')
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        split_offset.alias("split"),
        # A split of n bytes has at most n + 1 lines, so these IDs preserve file order.
        (split_offset * 2 + row_index_in_partition()).alias("line_id"),
        line.alias("line"),
        (has_quotes & _ends_inside_quotes(line)).alias("if_outside"),
        (~has_quotes | _ends_inside_quotes(F.concat(F.lit('"'), line))).alias(
            "if_inside"
        ),
    )


def _compose_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``if_outside`` and ``if_inside`` cumulative from the window's first row."""
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if_outside = F.col("if_outside")
    if_inside = F.col("if_inside")
    flipped = F.col("flipped")
    base_state = F.last(
        F.when(if_outside == if_inside, if_outside != flipped), True
    ).over(running)
    return (
        transitions.withColumn(
            "flipped", F.count_if(if_outside & ~if_inside).over(running) % 2 == 1
        )
        .withColumn("settled", base_state)
        .withColumns(
            {
                "if_outside": F.coalesce("settled", F.lit(False)) != flipped,
                "if_inside": F.coalesce("settled", F.lit(True)) != flipped,
            }
        )
    )


def _select_by_start_state(prefix: str = "") -> Column:
    """Select the prefixed ``if_inside`` or ``if_outside`` column by the split's start state."""
    if_inside = F.col(f"{prefix}if_inside")
    if_outside = F.col(f"{prefix}if_outside")
    return F.when(F.col("starts_inside"), if_inside).otherwise(if_outside)


def _propagate_split_states(line_states: DataFrame) -> DataFrame:
    """Return each split's initial quote state (``starts_inside``), the last record started before
    it (``open``), and whether its file is truncated inside quotes (``is_cut``)."""
    file_window = Window.partitionBy("file_id").orderBy("split")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    all_splits = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state_columns = ("if_outside", "if_inside")
    splits = line_states.groupBy("file_id", "split").agg(
        *[F.max_by(name, "line_id").alias(name) for name in state_columns],
        *[F.max(f"start_{name}").alias(f"start_{name}") for name in state_columns],
    )
    return (
        _compose_quote_states(splits, file_window)
        .withColumn("starts_inside", F.lag("if_outside", 1, False).over(file_window))
        .withColumn(
            "open", F.max(_select_by_start_state("start_")).over(preceding_splits)
        )
        .withColumn("is_cut", F.last("if_outside").over(all_splits))
        .select("file_id", "split", "starts_inside", "open", "is_cut")
    )


def _assign_record_ids(lines: DataFrame) -> DataFrame:
    """Assign each line a ``record_id``, which is the ID of its record's first line.

    ``is_whole`` flags single-line records. A truncated file is reduced to one null line.
    """
    split_window = Window.partitionBy("file_id", "split").orderBy("line_id")
    line_id = F.col("line_id")
    is_truncated = F.col("is_cut")
    line_states = _compose_quote_states(lines, split_window).withColumns(
        {
            "start_if_outside": F.when(
                ~F.lag("if_outside", 1, False).over(split_window), line_id
            ),
            "start_if_inside": F.when(
                ~F.lag("if_inside", 1, True).over(split_window), line_id
            ),
        }
    )
    record_start = _select_by_start_state("start_")
    ends_inside = _select_by_start_state()
    return (
        line_states.join(_propagate_split_states(line_states), ["file_id", "split"])
        .filter(~is_truncated | (line_id == 0))
        .select(
            "file_id",
            F.coalesce(F.max(record_start).over(split_window), "open").alias(
                "record_id"
            ),
            line_id,
            F.when(~is_truncated, F.col("line")).alias("line"),
            (is_truncated | (record_start.isNotNull() & ~ends_inside)).alias(
                "is_whole"
            ),
        )
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records with ``file_id``, ``record_id`` and ``record_text``.

    Only multiline records are shuffled.
    """
    keys = ["file_id", "record_id"]
    is_whole = F.col("is_whole")
    lines = F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"]
    merged = (
        lines_df.filter(~is_whole)
        .groupBy(*keys)
        .agg(F.array_join(lines, "\n").alias("line"))
    )
    records = (
        lines_df.filter(is_whole).select(*keys, "line").unionByName(materialize(merged))
    )
    return records.select(
        *keys, F.regexp_replace("line", r"\r\z", "").alias("record_text")
    )
