"""Grid-based spatial indexing that turns spatial joins into equi-joins.

A tile is identified by `tile_x` and `tile_y`. Joins use the packed key `tile`, which Spark sorts and hashes much faster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.planar import bounding_box
from cityshade.functions.segments import squared_box_distance

TILE_COLUMN = "tile"
NEIGHBOUR_TILE_M = 256.0

# An outline that would span more tiles than this along an axis uses tiles 4, 16, 64, ... times as large.
MAX_TILES_PER_AXIS = 128
SCALE_STEP = 4


def tile_scale(extent: Column, tile_size: float) -> Column:
    """Return the `tile_size` multiplier for a geometry of the given `extent`. It is 1 except for very large ones."""
    exponent = F.ceil(
        F.log(float(SCALE_STEP), extent / (tile_size * MAX_TILES_PER_AXIS))
    )
    return F.pow(SCALE_STEP, F.greatest(exponent, F.lit(0)))


def with_scale(outlines: DataFrame, tile_size: float) -> DataFrame:
    """Add each outline's bounding `box` and tile `scale`."""
    extent = F.expr("greatest(box.east - box.west, box.north - box.south)")
    return outlines.withColumn("box", bounding_box(F.col("outline"))).withColumn(
        "scale", tile_scale(extent, tile_size)
    )


def collect_distinct_scales(df: DataFrame) -> list[float]:
    """Collect the distinct scales in ascending order. The size of the projection's region limits them to a few."""
    return df.agg(F.sort_array(F.collect_set("scale"))).first()[0] or [1.0]


def collect_scales_as_literal(df: DataFrame) -> Column:
    """Collect the distinct scales into an array literal."""
    return F.lit(collect_distinct_scales(df))


def explode_tile_range(low: Column, high: Column, tile_size: Column | float) -> Column:
    """Emit one row per tile index along an axis, covering the coordinates from `low` to `high`."""
    return F.explode(F.sequence(F.floor(low / tile_size), F.floor(high / tile_size)))


def tile_id(tile_x: Column, tile_y: Column) -> Column:
    """Pack tile coordinates into a single integer ID."""
    return F.shiftleft(tile_x, 32) + tile_y


def with_tile_id(df: DataFrame) -> DataFrame:
    """Add the tile ID computed from `tile_x` and `tile_y`."""
    return df.withColumn(TILE_COLUMN, tile_id(F.col("tile_x"), F.col("tile_y")))


def with_point_tile(points: DataFrame, tile_size: Column | float) -> DataFrame:
    """Add the coordinates and ID of the square tile containing each point (`x`, `y`)."""
    return with_tile_id(
        points.withColumns(
            {f"tile_{axis}": F.floor(F.col(axis) / tile_size) for axis in "xy"}
        )
    )


def explode_bbox_to_tiles(
    df: DataFrame, bbox: Column, tile_size: Column | float
) -> DataFrame:
    """Replicate each row for every square `tile` that intersects `bbox`, a `struct<west, south, east, north>`."""
    x_tiled_df = df.withColumn(
        "tile_x", explode_tile_range(bbox["west"], bbox["east"], tile_size)
    )
    tiled_df = x_tiled_df.withColumn(
        "tile_y", explode_tile_range(bbox["south"], bbox["north"], tile_size)
    )
    return with_tile_id(tiled_df).drop("tile_x", "tile_y")


def bbox_around_point(x_buffer: str | float, y_buffer: str | float) -> Column:
    """Build a bounding box by buffering the point (`x`, `y`) along each axis by a number or SQL expression."""
    return F.expr(
        f"struct(x - ({x_buffer}) AS west, y - ({y_buffer}) AS south, x + ({x_buffer}) AS east, y + ({y_buffer}) AS north)"
    )


def with_neighbour_flag(shapes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add `has_neighbour` to each distinct `shape`: whether its `outline`'s bounding box intersects another shape's.

    Only shapes with equal `within` columns are compared. The semi-join stops at the first match without building pairs.
    """
    bbox = bounding_box(F.col("outline"))
    tiled_boxes = explode_bbox_to_tiles(
        shapes.select(*within, "shape", bbox.alias("box")),
        F.col("box"),
        NEIGHBOUR_TILE_M,
    )
    key_conditions = [
        F.expr(f"one.{name} = other.{name}") for name in (TILE_COLUMN, *within)
    ]
    is_neighbour = F.expr("one.shape != other.shape") & (
        squared_box_distance("one.box", "other.box") == 0
    )
    matched_df = tiled_boxes.alias("one").join(
        tiled_boxes.alias("other").hint("merge"),
        [*key_conditions, is_neighbour],
        "left_semi",
    )
    flags = matched_df.select(
        *within, "shape", F.lit(True).alias("has_neighbour")
    ).distinct()
    return shapes.join(flags, [*within, "shape"], "left").fillna(
        {"has_neighbour": False}
    )
