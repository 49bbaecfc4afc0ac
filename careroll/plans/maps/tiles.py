"""Build the Web Mercator tile pyramid for a zoomable facility map."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.inputs import read_facilities
from careroll.operators.facilities import is_licensed
from careroll.sources.scratch import materialize_with_metrics
from careroll.sources.tables import create_overwrite_writer
from careroll.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Just inside the Web Mercator latitude limit, at which the projected map is square.
MAX_LATITUDE = 85.05
MAX_ZOOM = 14


def build_tile_pyramid(facilities: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Return facility counts and mean coordinates per non-empty tile, from zoom 0 to ``max_zoom``.

    Facilities are aggregated once at the maximum zoom, then rolled up to the lower zoom levels.
    Logs the number of facilities without valid coordinates.
    """
    if not 0 <= max_zoom <= 30:
        raise ValueError(f"The zoom must be from 0 to 30, not {max_zoom}")
    lon = F.col("longitude")
    lat = F.col("latitude")
    grid_size = 2**max_zoom
    tile_x = F.least(F.floor(grid_size * (lon + 180) / 360), F.lit(grid_size - 1))
    tile_y = F.floor(
        grid_size * (1 - F.asinh(F.tan(lat * math.pi / 180)) / math.pi) / 2
    )
    in_bounds = lon.between(-180, 180) & lat.between(-MAX_LATITUDE, MAX_LATITUDE)
    tile = F.when(in_bounds, F.struct(tile_x.alias("x"), tile_y.alias("y"))).alias(
        "tile"
    )
    max_zoom_tiles, metrics = materialize_with_metrics(
        facilities.groupBy(tile).agg(
            F.count("*").alias("total"),
            F.count_if(is_licensed()).alias("licensed"),
            F.sum(lon).alias("sum_x"),
            F.sum(lat).alias("sum_y"),
        ),
        unplaced=F.zeroifnull(F.sum(F.when(F.isnull("tile"), F.col("total")))),
    )
    log.info("%d facilities have no usable point", metrics["unplaced"])
    return (
        max_zoom_tiles.filter("tile IS NOT NULL")
        .withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
        .groupBy(
            "zoom",
            *[
                F.expr(f"int(tile.{axis} >> ({max_zoom} - zoom)) AS tile_{axis}")
                for axis in "xy"
            ],
        )
        .agg(
            F.sum("total").alias("total_facilities"),
            F.sum("licensed").alias("licensed_count"),
            *[
                (F.sum(f"sum_{axis}") / F.sum("total")).alias(f"marker_{axis}")
                for axis in "xy"
            ],
        )
    )


def map_tile_pyramid(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    max_zoom: int = MAX_ZOOM,
) -> DataFrame:
    """Write the latest snapshot's map tiles, partitioned by zoom level, and return them."""
    output_dir = (workspace or Workspace.scratch(spark)).path("maps", "tiles")
    tiles = build_tile_pyramid(read_facilities(spark, data_dir), max_zoom)
    sorted_tiles = tiles.hint("rebalance", "zoom").sortWithinPartitions(
        "zoom", "tile_x", "tile_y"
    )
    create_overwrite_writer(sorted_tiles, output_dir, ["zoom"]).parquet(output_dir)
    return spark.read.schema(tiles.schema).parquet(output_dir).select(tiles.columns)
