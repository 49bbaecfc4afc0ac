"""Colour scales for choropleth maps."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from careroll.functions.columns import array_literal

# Evenly spaced RGB colour stops, from pale yellow through orange to dark red.
YELLOW_TO_RED = (
    (255, 255, 204),
    (254, 217, 118),
    (253, 141, 60),
    (227, 26, 28),
    (128, 0, 38),
)


def fill_colour(
    intensity: Column, stops: Sequence[tuple[int, int, int]] = YELLOW_TO_RED
) -> Column:
    """Map an intensity in [0, 1] to ``#rrggbb`` by interpolating between the two nearest stops."""
    position = intensity * (len(stops) - 1)
    stop_index = F.least(F.floor(position), F.lit(len(stops) - 2)).cast("int")

    def interpolate(channel: Sequence[int]) -> Column:
        low, high = (
            F.get(array_literal(channel, "int"), i)
            for i in (stop_index, stop_index + 1)
        )
        return F.round(low + (high - low) * (position - stop_index)).cast("int")

    return F.format_string("#%02x%02x%02x", *map(interpolate, zip(*stops)))
