"""Unique key columns for each query's result."""

KEYS = {
    "access_gaps": "county facility_type",
    "access_mart": "county facility_type",
    "area_centroids": "line_id",
    "area_map_layer": "boundary_id",
    "boundary_scan": "line_id",
    "capacity_summary": "county facility_type",
    "check_not_null": "src_row column_name",
    "check_relationships": "snapshot_date facility_id",
    "check_suite": "model_name column_name check_name",
    "check_unique": "snapshot_date facility_id",
    "city_map_layer": "line_id",
    "clean_registry": "facility_id",
    "cohort_retention": "cohort_date facility_type snapshot_date",
    "compliance_rollup": "grain county facility_type",
    "compliance_summary": "county facility_type",
    "contact_standardize": "facility_id",
    "county_churn": "snapshot_date county",
    "county_hops_to_care": "boundary_id facility_type",
    "county_repair": "facility_id",
    "county_scorecard": "county",
    "csv_export": "src_row",
    "csv_reject_records": "record_id",
    "csv_scan_inferred": "file_id column_position",
    "duplicate_conflicts": "facility_id",
    "facility_point_in_area": "facility_id",
    "id_lineage": "facility_id",
    "incremental_snapshots": "snapshot_date",
    "ingest_run": "dataset",
    "late_arrivals": "table_name snapshot_date",
    "latest_snapshot": "dataset",
    "map_tile_pyramid": "zoom tile_x tile_y",
    "model_build": "model_name",
    "model_declarations": "model_name column_name",
    "monthly_refresh": "task_no",
    "monthly_refresh_resume": "county facility_type",
    "near_duplicate_facilities": "id_a id_b",
    "normalize_headers": "file_id column_position",
    "null_profile": "table_name column_name",
    "operator_networks": "facility_id",
    "path_reconciliation": "county facility_type",
    "profile_datasets": "dataset column_position",
    "profile_drift": "snapshot_date column_name",
    "raw_load": "dataset",
    "registry_as_of": "facility_id effective_date",
    "registry_upsert": "facility_id",
    "registry_versions": "facility_id version_no",
    "row_accounting": "snapshot_date",
    "schema_drift": "dataset snapshot_date column_name",
    "service_availability": "county service",
    "snapshot_diff": "snapshot_date facility_id",
    "snapshot_land": "file_id",
    "snapshot_manifest": "snapshot_date dataset",
    "status_rule_comparison": "snapshot_date county",
    "status_transitions": "from_status to_status delisted",
    "stream_current_summary": "county facility_type",
    "stream_license_alerts": "facility_id snapshot_date",
    "stream_quality_monitor": "arrival_day snapshot_date",
    "stream_service_join": "snapshot_date service",
    "summary_backfill": "snapshot_date county facility_type",
    "top_areas": "county",
    "top_values": "table_name column_name value_rank",
    "transform_run": "county facility_type",
    "typed_measures": "table_name column_name",
}
