"""Small synthetic test tables containing edge cases and deliberately malformed values."""

import json
import math
import random
from datetime import date, datetime, time, timedelta

from tests.support import (
    REGISTRY_HEADER,
    boundaries,
    make_csv_file,
    make_download_tables,
    make_registry_record,
    square,
    table,
)

# The third date has a daylight saving time gap in the tests' time zone.
DATES = [
    date(2023, 5, 1),
    date(2023, 7, 3),
    date(2023, 9, 24),
    date(2023, 11, 1),
    date(2024, 1, 1),
]
ARRIVAL_DELAYS = [timedelta(days=days) for days in (0, 0, 0, -2, 7, 14, 150)] + [
    timedelta(7, 0, 1)
]
HOT_ID = "000000000"
EDGE_CASE_IDS = [None, "", " ", "5", " 5", "T5", "t5", "é", "\U0001f3e5", "\uff15"]
EDGE_CASE_IDS += [f"{number:09d}" for number in range(1, 50)]
LONG = "Very Long Name " * 400
BLANKS = [None, "", " "]

VALUES_BY_COLUMN = {
    "facname": [
        *BLANKS,
        "Oak Care",
        "OAK CARE, INC.",
        'The "Elms"',
        "C:\\",
        "NULL",
        LONG,
    ],
    "fac_type_code": [None, "", "SNF", "SNF", "snf", "HHA", "HHA", "ICF/DD", "Ñ"],
    "county_name": [
        *BLANKS,
        "North",
        " NORTH ",
        "north\t",
        "\xa0Éden",
        "ÉDEN",
        "South",
        "Far",
    ],
    "zip": [
        None,
        "01000",
        "01000",
        "1000",
        " 01000-1234 ",
        "00000",
        "N/A",
        "-",
        "٠١٢٣",
        "1000\n",
    ],
    "city": [None, "", "Ash", " ash\u2003", "BIRCH"],
    "address": [
        None,
        "",
        "1 Main St",
        "1 MAIN ST.",
        "1 Main St,\nUnit 2",
        "a\r\nb\r",
        '"',
        " # ",
    ],
    "licensed_certified": [
        None,
        "",
        "LICENSED",
        "LICENSED",
        "Licensed",
        "LICENSED ",
        "UNLICENSED",
    ],
    "capacity": [
        None,
        "",
        "0",
        " 12 ",
        "20.5",
        "007",
        "-1",
        "1,200",
        "1e2",
        ".5",
        "NaN",
        "12d",
    ],
    "contact_phone_number": [
        None,
        "(555) 010-0001",
        "+1 555 010 0001 x7",
        "5550100002",
        "0" * 10,
    ],
    "county_code": [None, "01", "1"],
    "district_name": [None, "UPPER", "LOWER"],
    "npi": [
        None,
        None,
        None,
        "5550100001",
        "1000000001",
        "1000000001.0",
        "0" * 10,
        "PENDING",
    ],
}
EDGE_CASE_POINTS = [
    (None, 1.5),
    (math.nan, 1.5),
    (0, 0),
    (95, 1.5),
    (1.5, math.inf),
    (-90, 180),
]


def _random_arrival_time(rng, snapshot_date):
    return datetime.combine(snapshot_date, time(2, 30)) + rng.choice(ARRIVAL_DELAYS)


def _make_registry_rows(rng):
    def generate_values():
        point = (rng.uniform(0.5, 5.5), rng.uniform(0.5, 14))
        latitude, longitude = (
            rng.choice(EDGE_CASE_POINTS) if rng.random() < 0.2 else point
        )
        values = {
            name: rng.choice(choices) for name, choices in VALUES_BY_COLUMN.items()
        }
        return {**values, "latitude": latitude, "longitude": longitude}

    baseline_by_id = {facid: generate_values() for facid in EDGE_CASE_IDS}
    rows = []
    for snapshot_date in DATES:
        sampled_ids = rng.sample(EDGE_CASE_IDS, 50)
        for facid in sampled_ids + rng.choices(sampled_ids, k=12) + [HOT_ID] * 31:
            values = (
                baseline_by_id[facid]
                if facid != HOT_ID and rng.random() < 0.7
                else generate_values()
            )
            row = {
                "snapshot_date": snapshot_date,
                "received_at": _random_arrival_time(rng, snapshot_date),
                "facid": facid,
            }
            rows.append({**row, **values})
    row_numbers = rng.sample(range(-1000, 10**12), len(rows))
    return [
        {**row, "src_row": row_number} for row, row_number in zip(rows, row_numbers)
    ]


def _make_service_rows(rng):
    snapshot_dates = rng.choices([date(2023, 4, 1), *DATES[1:4]], k=200)
    rows = [
        {
            "facid": rng.choice(EDGE_CASE_IDS + [HOT_ID] * 30 + ["unlisted"]),
            "factype": rng.choice(VALUES_BY_COLUMN["fac_type_code"]),
            "county": rng.choice(VALUES_BY_COLUMN["county_name"]),
            "type_of_service": rng.choice([*BLANKS, "X-Ray", "X-RAY ", "Rehab"]),
            "snapshot_date": snapshot_date,
            "received_at": _random_arrival_time(rng, snapshot_date),
        }
        for snapshot_date in snapshot_dates
    ]
    return rows + rows[:10]


def _make_crosswalk_rows(rng):
    chain = [f"old{number:02d}" for number in range(40)] + [EDGE_CASE_IDS[-1]]
    links = [
        *zip(chain, chain[1:]),
        ("l1", "l2"),
        ("l2", "l3"),
        ("l3", "l1"),
        ("tail", "l1"),
    ]
    links += [("self", "self"), (None, "x"), ("plain", None)]
    links += [
        (rng.choice(EDGE_CASE_IDS[:-1]), rng.choice(EDGE_CASE_IDS + [HOT_ID] * 20))
        for _ in range(60)
    ]
    effective_dates = [
        None,
        date(2008, 1, 1),
        date(2023, 8, 15),
        date(2030, 1, 1),
        *DATES,
    ]
    rows = [
        {
            "facid": facid,
            "successor_facid": successor_facid,
            "effective_date": rng.choice(effective_dates),
            "county": "NA",
        }
        for facid, successor_facid in links
    ]
    return rows + rows[:5]


def _make_boundaries(spark):
    return boundaries(
        spark,
        ("06", "North", [square(1, 1, 4), square(2, 2, 1, clockwise=False)]),
        ("06", " South\t", [square(5, 1, 4), square(20, 20, 1)]),
        ("06", "Éden", [square(9, 1, 4)[:-1]]),
        ("06", "Enclave", [square(2, 2, 1)]),
        ("06", "Corner", [square(13, 5, 1)]),
        ("06", "NORTH", [square(30, 30, 2)]),
        ("06", None, [square(13, 1, 4)]),
        ("06", "No Rings", None),
        ("06", "Empty", []),
        ("06", "", [[]]),
        ("06", "Null Vertex", [[(1.0, 1.0), None, (1.0, 5.0), (None, 2.0)]]),
        ("06", "Null Ring", [None, square(1, 5, 4)]),
        ("06", "Flat", [[(40.0, 40.0), (41.0, 41.0), (40.0, 40.0)]]),
        ("41", "North", [square(0.25, 0.25, 3)]),
        ("6", "Far", [square(50, 50, 1)]),
        (None, "Far", [square(60, 60, 1)]),
    )


def _make_feature_lines():
    def feature(name, geometry_type, coordinates, state="06"):
        geometry = {"coordinates": coordinates, "type": geometry_type}
        return json.dumps(
            {"geometry": geometry, "properties": {"NAME": name, "STATEFP": state}}
        )

    shell, hole = square(0, 0, 4), square(1, 1, 1)
    circle = [(math.cos(step / 50), math.sin(step / 50)) for step in range(314)]
    valid_json = feature("Ash", "Polygon", [shell])
    return [
        valid_json,
        valid_json,
        feature(" Birch ", "Polygon", [shell[::-1], hole[::-1]]),
        feature('É "\\', "MultiPolygon", [[shell, hole], [square(9, 9, 2)[::-1]]]),
        feature(None, "Polygon", [[(0, 0, 7), (0, 3, 8), (3, 0, 9), (0, 0, 1)]]),
        feature("Round", "Polygon", [circle]),
        feature("Flat", "Polygon", [[(0, 0), (1, 1), (2, 2), (3, 3), (0, 0)]]),
        feature("Dot", "Polygon", [[(5, 5)]]),
        feature("Inside Out", "Polygon", [hole, shell]),
        feature("Ash", "Polygon", [shell], state="41"),
        feature("Point", "Point", [1, 2]),
        feature("Lower", "polygon", [shell]),
        feature("Too Deep", "Polygon", [[shell]]),
        feature("Too Flat", "MultiPolygon", [shell]),
        feature("No Rings", "Polygon", []),
        feature("Empty Ring", "Polygon", [shell, []]),
        feature("Short", "Polygon", [[(0, 0), (1,), (1, 1)]]),
        feature("Text", "Polygon", [[(0, 0), ("1", "0"), (1, 1)]]),
        feature("Null", "Polygon", [[(0, 0), (None, 0), (1, 1)]]),
        '{"properties": {"NAME": "None"}, "geometry": null}',
        '{"properties": 7, "geometry": "none"}',
        valid_json.replace('{"NAME": "Ash", "STATEFP": "06"}', "null"),
        valid_json[:60],
        valid_json + " and more",
        valid_json.replace('"', "'"),
        f"[{valid_json}]",
        "{}",
        "null",
        "",
    ]


def _make_download_files(rng):
    def format_csv_field(value):
        skip_quoting = value is None or (
            not set(value) & set('",\r\n') and rng.random() < 0.8
        )
        return value or "" if skip_quoting else '"' + value.replace('"', '""') + '"'

    def generate_records(count):
        choices = {**VALUES_BY_COLUMN, "facid": [*EDGE_CASE_IDS, "NA", *[HOT_ID] * 20]}
        sampled_rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        complete_records = [
            make_registry_record(**{k: format_csv_field(v) for k, v in row.items()})
            for row in sampled_rows
        ]
        return [
            *complete_records,
            "",
            " ",
            '""',
            ",",
            "#7,Short",
            REGISTRY_HEADER,
            complete_records[0],
        ]

    wide_header = f'"Note (A, B)",{REGISTRY_HEADER.title()},x.y,LATITUDE'
    wide_records = [
        f'"a,\n""b""",{record},N/A, 1.5e1 ' for record in generate_records(60)[:60]
    ]
    typed_records = [
        f"1,{2**31 - 1},2024-02-29,1,,{2**63 - 1}",
        f" +2 ,{-(2**31)},2023-01-01,.5,NA,1",
    ]
    return [
        make_csv_file(
            "facility_locations_20230801.csv",
            REGISTRY_HEADER,
            *generate_records(30),
            "," * 40,
        ),
        make_csv_file(
            "facility_locations_20240101.csv", wide_header, '1,"cut', complete=False
        ),
        make_csv_file(
            "facility_locations_20240101.csv",
            wide_header,
            *wide_records,
            "",
            " ",
            '""',
            "#,7",
        ),
        make_csv_file(
            "facility_locations_20240101.csv", REGISTRY_HEADER, *generate_records(3)
        ),
        make_csv_file(
            "facility_locations_20240101.csv", REGISTRY_HEADER, complete=False
        ),
        make_csv_file(
            "facility_locations_20230901.csv",
            "ZIP,FACID, Facid ,,Fax-Number",
            "1,2,3,4,5",
        ),
        make_csv_file(
            "facility_locations_20240230.csv", REGISTRY_HEADER, 'a"b', '"a"b', '"a""'
        ),
        make_csv_file("facility_locations_20250101.csv\n", REGISTRY_HEADER),
        make_csv_file("Facility_Locations_20250101.csv", 'A,"B', "1,2"),
        make_csv_file("facility_locations_backup.csv", "", "1,2"),
        make_csv_file("facility_services_20230801.csv", "A,B,C,D,E,F", *typed_records),
        make_csv_file(
            "facility_services_20230901.csv",
            "A,B,C,D,E,F",
            *typed_records,
            "2024-01-01,2147483648",
        ),
        make_csv_file(
            "facility_services_20231001.csv", "F,B,C", f"{2**63},{'0' * 50}1,2023-02-29"
        ),
        make_csv_file("facility_services_20240101.csv", "FACID,FACTYPE"),
        make_csv_file("across_time_20230801.csv", "A B,A-B", "1,2"),
        make_csv_file("across_time_20230901.csv", "", "orphan"),
        make_csv_file(
            "across_time_20231201.csv", "FACID, Bed Count (Total) ,x.y", "007,NA,1", "8"
        ),
    ]


def make_edge_case_tables(spark, seed=0):
    """Return all input tables keyed by name. One hot key accounts for about a third of each dataset's rows."""
    rng = random.Random(seed)
    feature_rows = [
        {"line_id": 3 * i, "feature_json": line}
        for i, line in enumerate(_make_feature_lines())
    ]
    return {
        "facility_locations": table(
            spark, "facility_locations", _make_registry_rows(rng)
        ),
        "facility_services": table(spark, "facility_services", _make_service_rows(rng)),
        "across_time": table(spark, "across_time", _make_crosswalk_rows(rng)),
        "county_boundaries": _make_boundaries(spark),
        "place_features": table(spark, "place_features", feature_rows),
        **make_download_tables(spark, *_make_download_files(rng)),
    }
