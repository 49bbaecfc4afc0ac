"""Exact nearest-neighbour search on a sphere, with no radius limit, using only equi-joins.

Targets are sorted along a Z-order curve and packed into a hierarchy of bounding boxes, as in a
packed R-tree. Each origin traverses the tree with one join per level, pruning boxes that are farther
away than the nearest target found so far. Boxes hold equal numbers of targets, so spatial skew
affects neither the tree depth nor the size of any group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careroll.functions.positions import row_index_in_partition
from careroll.operators.skew import HotKeys, join_lookup
from careroll.sources.scratch import materialize_with_metrics

EARTH_RADIUS_KM = 6371.0

# Each index node has a fan-out of 2 ** LEVEL_BITS.
LEVEL_BITS = 4

AXES = ("x", "y", "z")
LOCATION_COLUMNS = ["kind", "latitude", "longitude"]

# Shifts and masks that spread the low 32 bits of an integer over the even bit positions.
BIT_INTERLEAVE_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def _unit_vector() -> list[Column]:
    """Convert latitude and longitude to a 3D unit vector.

    Chord distance gives the same ordering as great-circle distance, with no discontinuity at the
    antimeridian or the poles.
    """
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return [
        (F.cos(latitude) * F.cos(longitude)).alias("x"),
        (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"),
    ]


def _deduplicate_locations(points: DataFrame) -> DataFrame:
    return points.groupBy(*LOCATION_COLUMNS).agg(F.min("id").alias("id"))


def _sort_by_z_order(places: DataFrame) -> DataFrame:
    coords = {"row": F.col("latitude") + 90, "column": F.col("longitude") + 180}
    places = places.withColumns(
        {name: F.floor(coord * 2**22) for name, coord in coords.items()}
    )
    for shift, mask in BIT_INTERLEAVE_STEPS:
        spread = {
            name: F.shiftleft(name, shift).bitwiseOR(F.col(name)) for name in coords
        }
        places = places.withColumns(
            {name: bits.bitwiseAND(mask) for name, bits in spread.items()}
        )
    z_order = F.shiftleft("row", 1).bitwiseOR(F.col("column"))
    return places.withColumn("z_order", z_order).orderBy("kind", "z_order", "id")


def _build_spatial_index(targets: DataFrame) -> tuple[DataFrame, int, int]:
    """Deduplicate the targets and assign each a ``slot`` index in Z-order.

    Return the indexed points, the bit width of ``slot`` and the point count.
    """
    indexed = _sort_by_z_order(_deduplicate_locations(targets)).select(
        "kind",
        "id",
        *_unit_vector(),
        F.spark_partition_id().cast("long").alias("part"),
        row_index_in_partition().alias("row"),
    )
    points, metrics = materialize_with_metrics(
        indexed, part=F.max("part"), row=F.max("row"), count=F.count("*")
    )
    row_bits, partition_bits = (
        (metrics[name] or 0).bit_length() for name in ("row", "part")
    )
    slot = F.shiftleft("part", row_bits) + F.col("row")
    return points.withColumn("slot", slot), row_bits + partition_bits, metrics["count"]


def _build_index_level(points: DataFrame, shift: int) -> DataFrame:
    """Build bounding boxes of ``2 ** shift`` slots, each with a ``sample`` target near its middle slot."""
    node = F.shiftright("slot", shift).alias("node")
    if shift == 0:
        prefixes = ("low", "high", "sample")
        box_columns = [
            F.col(axis).alias(f"{prefix}_{axis}")
            for axis in AXES
            for prefix in prefixes
        ]
        boxes = points.select(
            "kind", node, *box_columns, F.col("id").alias("nearest_id")
        )
    else:
        midpoint_offset = F.abs(F.col("slot") % 2**shift - 2 ** (shift - 1))
        boxes = points.groupBy("kind", node).agg(
            *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
            *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
            *[F.min_by(axis, midpoint_offset).alias(f"sample_{axis}") for axis in AXES],
        )
    return boxes.withColumn("parent", F.shiftright("node", LEVEL_BITS))


def _squared_length(offsets: list[Column]) -> Column:
    x, y, z = offsets
    return x * x + y * y + z * z


def find_nearest_by_kind(origins: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``nearest_id`` and ``distance_km`` for each origin's nearest target of the same kind.

    Both inputs have ``id``, ``kind``, ``latitude`` and ``longitude``; origin ids must be unique.
    The added columns are null if there is no target of that kind. Origins are deduplicated by kind
    and location for the search.
    """
    points, slot_bits, point_count = _build_spatial_index(targets)
    # A level has one box per slot range, plus one for each change of kind within a range.
    kind_count = points.select("kind").distinct().count()

    def join_index_level(frontier: DataFrame, shift: int) -> DataFrame:
        max_boxes = min(2 ** (slot_bits - shift) + kind_count, point_count)
        return join_lookup(
            frontier, _build_index_level(points, shift), ["kind", "parent"], max_boxes
        )

    bound = F.col("bound")
    sample_dist_sq = _squared_length(
        [F.col(axis) - F.col(f"sample_{axis}") for axis in AXES]
    )
    box_dist_sq = _squared_length(
        [
            F.col(axis) - F.greatest(f"low_{axis}", F.least(axis, f"high_{axis}"))
            for axis in AXES
        ]
    )

    # "bound" is the squared chord distance to the nearest target found so far.
    frontier = _deduplicate_locations(origins).select(
        "id",
        *LOCATION_COLUMNS,
        *_unit_vector(),
        F.lit(0).cast("long").alias("parent"),
        F.lit(float("inf")).alias("bound"),
    )
    updated_bound = F.least(bound, F.min("to_sample").over(Window.partitionBy("id")))
    for shift in reversed(range(LEVEL_BITS, slot_bits, LEVEL_BITS)):
        frontier = (
            join_index_level(frontier, shift)
            .withColumns({"to_box": box_dist_sq, "to_sample": sample_dist_sq})
            .filter(F.col("to_box") <= bound)
            .withColumn("bound", updated_bound)
            .filter(F.col("to_box") <= bound)
            .select(
                "id", *LOCATION_COLUMNS, *AXES, F.col("node").alias("parent"), bound
            )
        )

    angle = 2 * F.asin(F.least(F.sqrt("best.chord") / 2, F.lit(1.0)))
    nearest = (
        join_index_level(frontier, 0)
        .filter(sample_dist_sq <= bound)
        .groupBy("id", *LOCATION_COLUMNS)
        .agg(F.min(F.struct(sample_dist_sq.alias("chord"), "nearest_id")).alias("best"))
        .select(
            *LOCATION_COLUMNS,
            "best.nearest_id",
            (angle * EARTH_RADIUS_KM).alias("distance_km"),
        )
    )
    return HotKeys.of(origins, LOCATION_COLUMNS).join(
        origins, nearest, LOCATION_COLUMNS, "left"
    )
