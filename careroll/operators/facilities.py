"""Deduplicate and standardize raw registry rows into facilities, the input to most reports.

A facility is the first row in file order for each id within a snapshot. Ids are matched exactly.
Each snapshot supersedes the previous one, so rows from different dates are never counted together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.operators.ranking import deduplicate_by_key
from careroll.operators.skew import HotKeys
from careroll.operators.timeline import get_latest_snapshot
from careroll.settings import LICENSED

# Maps raw registry column names to their published names.
STANDARD_NAMES = {
    "facid": "facility_id",
    "facname": "facility_name",
    "fac_type_code": "facility_type",
    "zip": "zip_code",
    "contact_phone_number": "phone",
}

# Maps each derived column to its raw source column and SQL expression.
DERIVED_COLUMNS = {
    "county": ("county_name", "lower(trim(county_name))"),
    "license_status": ("licensed_certified", "upper(licensed_certified)"),
}


def is_licensed() -> Column:
    """Return the default licensing predicate: the status is exactly ``LICENSED``. Never null."""
    return F.col("license_status").eqNullSafe(LICENSED)


def service_name() -> Column:
    """Normalize ``type_of_service`` by trimming and uppercasing it."""
    return F.upper(F.trim("type_of_service"))


def filter_with_id(raw: DataFrame) -> DataFrame:
    """Keep raw rows with a non-null facility id."""
    return raw.filter(F.col("facid").isNotNull())


def filter_with_county(facilities: DataFrame) -> DataFrame:
    """Keep facilities with a non-null county, including blank values."""
    return facilities.filter(F.col("county").isNotNull())


def standardize(raw: DataFrame) -> DataFrame:
    """Rename raw columns and add derived columns, skipping any whose source is not in ``raw``."""
    raw_columns = {name.lower() for name in raw.columns}
    derived = {
        name: F.expr(expression)
        for name, (source, expression) in DERIVED_COLUMNS.items()
        if source in raw_columns
    }
    return raw.withColumnsRenamed(STANDARD_NAMES).withColumns(derived)


def get_snapshot_facilities(snapshot: DataFrame) -> DataFrame:
    """Return the deduplicated, standardized facilities of a single raw snapshot."""
    return standardize(
        deduplicate_by_key(filter_with_id(snapshot), ["facid"], "src_row")
    )


def get_current_facilities(registry: DataFrame) -> DataFrame:
    """Return the facilities in the registry's latest snapshot."""
    return get_snapshot_facilities(get_latest_snapshot(registry))


def first_rows(registry: DataFrame) -> DataFrame:
    """Deduplicate raw rows by facility id and snapshot date, keeping the first in file order."""
    return deduplicate_by_key(
        filter_with_id(registry), ["facid", "snapshot_date"], "src_row"
    )


def get_listings(registry: DataFrame) -> DataFrame:
    """Return facilities from all snapshots, one row per ``facility_id`` and ``snapshot_date``."""
    return standardize(first_rows(registry))


def partition_listings_by_facility(registry: DataFrame) -> DataFrame:
    """Return ``get_listings`` partitioned by id, for reports that track facilities over time.

    Rows are shuffled by id and sorted by date once, and downstream window functions reuse that
    work. Only hot keys, such as a placeholder id, are deduplicated before the shuffle.
    """
    df = filter_with_id(registry)
    reduced = HotKeys.of(df, ["facid"]).reduce_first(df, ["facid"], first_rows)
    return get_listings(reduced.repartition("facid"))
