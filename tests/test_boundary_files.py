"""Tests for loading boundaries from GeoJSON files. The malformed inputs are synthetic."""

import json
import logging

import pytest

from careroll.errors import MalformedFileError, MissingInputError
from careroll.plans.maps.boundaries import load_boundary_files
from careroll.sources.geojson import parse_features, read_boundaries
from tests.support import assert_rows, square, table, collect_tuples


def make_feature(name, geometry_type, coordinates):
    geometry = {"coordinates": coordinates, "type": geometry_type}
    return {
        "type": "Feature",
        "geometry": geometry,
        "properties": {"STATEFP": "06", "NAME": name},
    }


POLYGON_FEATURE = make_feature(
    ' É "]}', "Polygon", [square(0.1, 0, 4)[:-1], square(1, 1, 1)]
)
POINT_FEATURE = make_feature("FeatureCollection", "Point", [1, 2])
EXPECTED_POLYGON_ROW = ("06", ' É "]}', True, 1, 1, 10, 0.1, 0.0, 4.1, 4.0)
EXPECTED_POINT_ROW = ("06", "FeatureCollection", False, *[None] * 7)
FEATURE_COLLECTION_JSON = json.dumps(
    {"type": "FeatureCollection", "features": [POLYGON_FEATURE]}
)


@pytest.mark.parametrize("tail", [",{}]", ',{"end":"guess"}]', ",{}", "]", " x"])
def test_flags_trailing_content_as_bad_json(spark, tail):
    line = {"line_id": 1, "feature_json": json.dumps(POLYGON_FEATURE) + tail}
    assert (
        parse_features(table(spark, "place_features", [line])).first().status
        == "bad_json"
    )


def test_loads_feature_collections_regardless_of_formatting(
    workspace, tmp_path, caplog
):
    collection = {
        "crs": {"features": 1},
        "features": [POLYGON_FEATURE, POINT_FEATURE],
        "type": "FeatureCollection",
    }
    (tmp_path / "a b.geojson").write_text(json.dumps(collection, indent=2), "utf-8-sig")
    (tmp_path / "b.json").write_text(FEATURE_COLLECTION_JSON)
    (tmp_path / "c.json").write_text('{"features": [], "bbox": [0, 0, 1, 1]}')
    with caplog.at_level(logging.INFO, "careroll"):
        assert_rows(
            load_boundary_files(workspace, str(tmp_path)),
            [EXPECTED_POLYGON_ROW, EXPECTED_POLYGON_ROW, EXPECTED_POINT_ROW],
        )
    assert "Loaded 2 boundary features and set 1 aside" in caplog.text
    boundaries_df = workspace.warehouse.read("boundaries")
    assert collect_tuples(
        boundaries_df.selectExpr("count(DISTINCT boundary_id)", "sum(size(rings))")
    ) == [(2, 4)]


def test_json_lines_are_not_parsed_as_feature_collection(workspace, tmp_path):
    (tmp_path / "a.json").write_text(
        f"{json.dumps(POLYGON_FEATURE)}\n{json.dumps(POINT_FEATURE)}\n"
    )
    assert_rows(
        load_boundary_files(workspace, str(tmp_path)),
        [EXPECTED_POLYGON_ROW, EXPECTED_POINT_ROW],
    )


@pytest.mark.parametrize(
    "text",
    [
        FEATURE_COLLECTION_JSON[:-1],
        FEATURE_COLLECTION_JSON + "}",
        '{"features": 7}',
        "no",
        "",
    ],
)
def test_rejects_malformed_file_among_feature_collections(spark, tmp_path, text):
    (tmp_path / "good.json").write_text(FEATURE_COLLECTION_JSON)
    (tmp_path / "broken.json").write_text(text)
    with pytest.raises(MalformedFileError, match="broken.json|empty file"):
        read_boundaries(spark, str(tmp_path))


def test_rejects_input_without_valid_boundaries(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps({"features": [POINT_FEATURE, None]}))
    with pytest.raises(MissingInputError, match="None of the 2"):
        read_boundaries(spark, str(tmp_path))
