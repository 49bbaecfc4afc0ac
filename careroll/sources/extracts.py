"""Read and write CSV extracts that round-trip losslessly.

Extracts are UTF-8 with a header and RFC 4180 quoting. Null is written as an empty field and the
empty string as ``""``. An extract is a folder of part files; sorting them by name gives row order.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careroll.errors import MissingInputError
from careroll.sources import filesystem
from careroll.sources.tables import create_overwrite_writer

# An explicit line separator makes Spark preserve carriage returns inside quoted fields.
RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task per file), so keep them small.
MAX_ROWS_PER_FILE = 1_000_000

SUCCESS_MARKER = "_SUCCESS"


def write_extract(rows: DataFrame, folder: str, divide_by: Sequence[str] = ()) -> int:
    """Write an extract, overwriting any existing one, and return its row count."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("row_count"))
    (
        create_overwrite_writer(observed_df, folder, divide_by)
        .options(**RFC_4180_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .csv(folder)
    )
    return observation.get["row_count"]


def read_extract(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a committed extract. Its header must match ``schema``."""
    if not filesystem.exists(spark, f"{folder}/{SUCCESS_MARKER}"):
        raise MissingInputError(f"There is no finished extract in {folder}")
    # Spark also reads "" as null unless nullValue is set to another string.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(**RFC_4180_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.csv(folder, schema=schema, nullValue=null_sentinel)
