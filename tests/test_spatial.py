"""Check nearest-neighbour search, polygon simplification and dissolve against brute force."""

import json
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from careroll.inputs import read_counties
from careroll.operators import containment, nearest
from careroll.operators.areas import get_state_areas
from careroll.operators.nearest import find_nearest_by_kind
from careroll.operators.skew import join_lookup
from careroll.plans.access.gaps import nearest_licensed_facility
from careroll.plans.maps import locations
from careroll.plans.maps.boundaries import boundary_simplify
from careroll.plans.maps.layers import (
    build_district_layer,
    district_outlines,
    export_layer,
)
from careroll.sources.geojson import parse_features, read_boundaries, to_boundaries
from careroll.sources.tables import create_local_dataframe
from tests.support import (
    assert_rows,
    boundaries,
    facilities,
    fetch_sql_rows,
    square,
    table,
    collect_tuples,
)


def great_circle_km(origin, targets):
    (latitude, longitude), (latitudes, longitudes) = (
        np.radians(origin),
        np.radians(targets).T,
    )
    lon_term = (
        np.cos(latitude) * np.cos(latitudes) * np.sin((longitudes - longitude) / 2) ** 2
    )
    haversine = np.sin((latitudes - latitude) / 2) ** 2 + lon_term
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def assert_nearest(actual, origins, targets):
    """Assert that each origin is matched to the nearest target of the same kind, if any.

    ``actual`` maps an origin ID to (nearest ID, distance). Origins and targets are
    (id, kind, lat, lon) tuples.
    """
    for origin_id, kind, *position in origins:
        candidates = {
            target_id: coords
            for target_id, target_kind, *coords in targets
            if target_kind == kind
        }
        nearest_id, distance = actual[origin_id]
        if candidates:
            distances = dict(
                zip(candidates, great_circle_km(position, list(candidates.values())))
            )
            assert distance == pytest.approx(min(distances.values()), abs=1e-6)
            assert distance == pytest.approx(distances[nearest_id], abs=1e-6)
        else:
            assert (nearest_id, distance) == (None, None)


def test_nearest_licensed_facility(spark, data_dir):
    base_query = (
        "SELECT facility_id, facility_type, latitude, longitude FROM facilities "
        "WHERE facility_type IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    origins = fetch_sql_rows(data_dir, f"{base_query} AND NOT licensed")
    rows = nearest_licensed_facility(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(origin[:2] for origin in origins)
    actual = {row.facility_id: row[2:] for row in rows}
    assert_nearest(
        actual, origins, fetch_sql_rows(data_dir, f"{base_query} AND licensed")
    )


def test_nearest_handles_poles_antimeridian_and_dense_cluster(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)

    def generate_points(count, kinds):
        for index in range(count):
            uniform = (rng.uniform(-90, 90), rng.uniform(-180, 180))
            clustered = (rng.gauss(34, 1e-4), rng.gauss(-118, 1e-4))
            edge_case = rng.choice([(90, 0), (0, 180), (0, -179.999), (0, 0)])
            yield str(index), rng.choice(kinds), *rng.choice(
                [uniform, clustered, edge_case]
            )

    origins = list(generate_points(400, "abcd"))
    targets = [*generate_points(3000, "aaab"), ("lone", "c", -40, 70)]
    schema = "id string, kind string, latitude double, longitude double"
    nearest_df = find_nearest_by_kind(
        create_local_dataframe(spark, origins, schema),
        create_local_dataframe(spark, targets, schema),
    )
    assert_nearest({row.id: row[-2:] for row in nearest_df.collect()}, origins, targets)


@pytest.fixture
def task_shares(no_broadcasts, monkeypatch, set_conf):
    """Record the fraction of output rows in the largest partition of each spatial join."""
    set_conf("spark.sql.adaptive.enabled", "false")
    shares = []

    def join_and_record_skew(*args):
        joined_df = join_lookup(*args)
        counts = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        shares.append(max(counts) / sum(counts))
        return joined_df

    for module in (containment, nearest, locations):
        monkeypatch.setattr(module, "join_lookup", join_and_record_skew)
    return shares


def test_null_outside_and_clustered_points_do_not_skew_shuffle_joins(
    spark, task_shares
):
    cases = [
        (None, "no_point"),
        (0.0, "outside"),
        (3.5, "match"),
        (float("nan"), "no_point"),
    ]
    records = [
        {"facid": str(n), "county_name": "North", "latitude": coord, "longitude": coord}
        for n, (coord, _) in enumerate(cases * 1500)
    ]
    areas_df = boundaries(
        spark, ("06", "North", [square(3, 3, 1)]), ("06", "Far", [square(9, 9, 1)])
    )
    verdicts_df = locations.verify_counties(facilities(spark, *records), areas_df)
    expected = [(str(n), verdict) for n, (_, verdict) in enumerate(cases * 1500)]
    assert_rows(verdicts_df.select("facility_id", "verdict"), expected)
    assert len(task_shares) == 3 and max(task_shares) < 1 / 3


def test_many_origins_near_few_targets_do_not_skew_shuffle_joins(spark, task_shares):
    rng = random.Random(0)
    schema = "id string, kind string, latitude double, longitude double"
    origins = [
        (str(n), "a", rng.gauss(34, 0.01), rng.gauss(-118, 0.01)) for n in range(2000)
    ]
    targets = [
        (str(n), "a", rng.uniform(-60, 60), rng.uniform(-180, 180)) for n in range(200)
    ]
    nearest_df = find_nearest_by_kind(
        create_local_dataframe(spark, origins, schema),
        create_local_dataframe(spark, targets, schema),
    )
    assert_nearest({row.id: row[-2:] for row in nearest_df.collect()}, origins, targets)
    assert max(task_shares) < 1 / 3


def distance_to_segment(point, start, end):
    length_sq = abs(end - start) ** 2
    projection = (
        ((point - start) * (end - start).conjugate()).real / length_sq
        if length_sq
        else 0
    )
    return abs(point - start - min(max(projection, 0), 1) * (end - start))


def douglas_peucker_size(ring, tolerance):
    distances = [distance_to_segment(point, ring[0], ring[-1]) for point in ring]
    split_index = int(np.argmax(distances))
    if distances[split_index] <= tolerance:
        return 2
    halves = (ring[: split_index + 1], ring[split_index:])
    return sum(douglas_peucker_size(half, tolerance) for half in halves) - 1


@pytest.mark.parametrize("tolerance", [0.001, 50.0])
def test_simplified_rings_stay_within_tolerance(spark, data_dir, tolerance):
    simplified = defaultdict(dict)
    for *ring_key, vertex_no, x, y in boundary_simplify(
        spark, data_dir, tolerance
    ).collect():
        simplified[tuple(ring_key)][vertex_no - 1] = complex(x, y)
    rings = {
        tuple(ring_key): [complex(*position[:2]) for position in ring]
        for *ring_key, ring in fetch_sql_rows(data_dir, "FROM place_rings")
    }
    assert simplified.keys() == rings.keys()
    for key, ring in rings.items():
        assert simplified[key].items() <= dict(enumerate(ring)).items()
        assert {0, len(ring) - 1} <= simplified[key].keys() and len(
            simplified[key]
        ) >= min(4, len(ring))
        for start, end in pairwise(sorted(simplified[key])):
            for point in ring[start:end]:
                assert distance_to_segment(point, ring[start], ring[end]) <= tolerance
    reference_size = sum(
        max(4, douglas_peucker_size(ring, tolerance)) for ring in rings.values()
    )
    assert sum(map(len, simplified.values())) <= 1.01 * reference_size


def clockwise_area(ring):
    return sum((b["x"] - a["x"]) * (b["y"] + a["y"]) for a, b in pairwise(ring)) / 2


def test_rings_are_closed_and_holes_have_opposite_winding_order(spark):
    geometry = {
        "type": "Polygon",
        "coordinates": [square(0, 0, 4)[:0:-1], square(1, 1, 1)],
    }
    line = {"line_id": 1, "feature_json": json.dumps({"geometry": geometry})}
    rings = (
        to_boundaries(parse_features(table(spark, "place_features", [line])))
        .first()
        .rings
    )
    assert [(len(ring), clockwise_area(ring)) for ring in rings] == [(5, 16), (5, -1)]


def test_export_assigns_each_hole_to_its_enclosing_shell(spark, workspace):
    mainland = square(0, 0, 9)
    island = square(2, 2, 4)
    exclave = square(20, 0, 1)
    lake = square(1, 1, 7, clockwise=False)
    pond = square(3, 3, 1, clockwise=False)
    areas_df = boundaries(
        spark,
        ("06", "Lakes", [pond, exclave, mainland, island, lake]),
        ("06", None, [None]),
    )
    export_dir = export_layer(
        areas_df.withColumn("shade", 1 / F.col("boundary_id")), workspace, "lakes"
    )
    lakes_feature, invalid_feature = (
        json.loads(line) for (line,) in sorted(spark.read.text(export_dir).collect())
    )
    assert lakes_feature["geometry"]["coordinates"] == [
        [list(map(list, reversed(ring))) for ring in polygon]
        for polygon in ([exclave], [mainland, lake], [island, pond])
    ]
    assert (
        lakes_feature["properties"]["fill"],
        invalid_feature["properties"]["fill"],
    ) == ("#800026", "#fd8d3c")
    assert invalid_feature["geometry"] is None


def test_exported_boundaries_round_trip(spark, workspace, sample_dir):
    counties_df = read_counties(spark, sample_dir).filter("size(rings) > 0")
    export_dir = export_layer(
        counties_df.withColumn("shade", F.lit(0.0)), workspace, "counties"
    )
    expected_df, actual_df = (
        df.select("area_name", F.sort_array("rings"))
        for df in (counties_df, read_boundaries(spark, export_dir))
    )
    assert_rows(actual_df, collect_tuples(expected_df))


def test_district_enclosing_another_has_hole(spark):
    grid = [("06", f"{x}{y}", [square(x, y, 1)]) for x in range(3) for y in range(3)]
    counties_df = boundaries(spark, *grid, grid[0], ("06", "vacant", [square(9, 9, 2)]))
    county_districts = [
        (name, "INNER" if name == "11" else "OUTER") for _, name, _ in grid
    ]
    county_districts += [
        ("00", "OUTER"),
        ("00", "CENTRAL OFFICE"),
        ("unmapped", "OUTER"),
    ]
    records = [
        {"facid": str(index), "county_name": county, "district_name": district}
        for index, (county, district) in enumerate(county_districts)
    ]
    layer_df = build_district_layer(
        facilities(spark, *records), get_state_areas(counties_df)
    )
    assert_rows(
        layer_df.selectExpr(
            "district_name", "county_count", "total_facilities", "size(rings)"
        ),
        [("INNER", 1, 1, 1), ("OUTER", 8, 10, 2), (None, 1, 0, 1)],
    )
    outer_district = layer_df.filter("district_name = 'OUTER'").first()
    assert sorted(map(clockwise_area, outer_district.rings)) == [-1, 9]


def test_districts_preserve_county_area_and_facility_totals(spark, data_dir):
    districts = district_outlines(spark, data_dir).collect()
    rings = [
        ring
        for district in districts
        for ring in json.loads(district.rings_json or "[]")
    ]
    [(area, edge_count, facility_count)] = fetch_sql_rows(
        data_dir,
        "SELECT sum((b.x - a.x) * (b.y + a.y)) / 2, count(*) FILTER (a <> b), "
        "(SELECT count(*) FROM facilities SEMI JOIN counties USING (area_key)) "
        "FROM (SELECT DISTINCT area_key, a, b FROM boundary_edges NATURAL JOIN counties)",
    )
    assert all(ring[0] == ring[-1] for ring in rings)
    assert sum(len(ring) - 1 for ring in rings) <= edge_count
    assert sum(map(clockwise_area, rings)) == pytest.approx(area)
    assert sum(district.planar_area for district in districts) == pytest.approx(area)
    assert sum(district.total_facilities for district in districts) == facility_count
