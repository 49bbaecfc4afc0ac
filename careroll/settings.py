"""Names and default settings for the facility registry. Jobs accept each as a parameter."""

from datetime import datetime

REGISTRY = "facility_locations"
SERVICES = "facility_services"
CROSSWALK = "across_time"
DATASETS = (REGISTRY, SERVICES, CROSSWALK)

COUNTY_BOUNDARIES = "county_boundaries"
PLACE_FEATURES = "place_features"

# Raw table name for each dataset loaded into the warehouse.
RAW_TABLES = {REGISTRY: "raw_facility_locations", CROSSWALK: "raw_across_time_summary"}

# Raw table columns exposed as numeric measures, with their target types.
MEASURES = {
    RAW_TABLES[REGISTRY]: {
        "capacity": "double",
        "latitude": "double",
        "longitude": "double",
    },
    RAW_TABLES[CROSSWALK]: {"bed_count_total": "bigint", "occupancy.rate": "double"},
}

# The registry's string columns, in source file order.
REGISTRY_COLUMNS = (
    "facid",
    "facname",
    "fac_type_code",
    "county_name",
    "zip",
    "city",
    "address",
    "licensed_certified",
    "capacity",
    "contact_phone_number",
    "county_code",
    "district_name",
    "npi",
)

# Schemas of the parsed tables that reports read. src_row is a row's position within its snapshot.
TABLE_SCHEMAS = {
    REGISTRY: (
        "src_row long, snapshot_date date, received_at timestamp_ntz, "
        + "".join(f"{name} string, " for name in REGISTRY_COLUMNS)
        + "latitude double, longitude double"
    ),
    SERVICES: (
        "facid string, factype string, county string, type_of_service string, "
        "license_status string, service_beds string, snapshot_date date, received_at timestamp_ntz"
    ),
    CROSSWALK: (
        "facid string, successor_facid string, effective_date date, change_reason string, "
        "fac_type string, county string, licensestate string, bed_count_total string"
    ),
}

# Categorical columns whose most frequent values are profiled in any dataset that contains them.
KEY_COLUMNS = (
    "factype",
    "fac_type",
    "county",
    "license_status",
    "licensestate",
    "type_of_service",
    "fac_type_code",
    "county_name",
    "licensed_certified",
)

LICENSED = "LICENSED"
STATE_CODE = "06"

# UTC timestamp used when no run time is given. Fixed so that query results are reproducible.
DEFAULT_RUN_TIME = datetime(2024, 2, 1, 0, 0, 0, 123456)
