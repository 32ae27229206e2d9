"""Trapezoidal decomposition of outlines, so that areas can be computed in closed form.

Horizontal cuts at every vertex and edge intersection produce slabs in which no edges cross. The even-odd rule then
determines which intervals between edges are covered. The trapezoids of one outline never overlap, even if it has
holes, overlapping parts or self-intersections, and coincident edges need no special handling.

A trapezoid is stored in the `piece` column as a `struct<y0, y1, left0, left1, right0, right1>`: its bottom and top y
coordinates, and the x coordinates of its left and right sides at each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cityshade.operators.sweep import PIECE_FIELDS, cut_outlines, merge_pieces
from cityshade.operators.tiles import explode_tile_range, with_tile_id

_PIECE_FIELD = StructField(
    "piece", StructType([StructField(name, DoubleType()) for name in PIECE_FIELDS])
)
_RANK_FIELD = StructField("rank", IntegerType())


def decompose_into_trapezoids(outlines: DataFrame) -> DataFrame:
    """Decompose each `outline` into one row per trapezoid (`piece`), without a shuffle."""
    return outlines.mapInArrow(
        cut_outlines, StructType([*outlines.drop("outline").schema, _PIECE_FIELD])
    )


def merge_trapezoids(pieces: DataFrame) -> DataFrame:
    """Merge overlapping pieces into disjoint ones, grouping by all columns except `rank` and `piece`.

    Overlaps are assigned to the lowest rank. Ranks start at 0. Each group runs in a single task, so keep groups small.
    """
    key_schema = pieces.drop("rank", "piece").schema
    partitioned = pieces.repartition(*key_schema.names).sortWithinPartitions(
        F.xxhash64(*key_schema.names), *key_schema.names
    )
    return partitioned.mapInArrow(
        merge_pieces, StructType([*key_schema, _RANK_FIELD, _PIECE_FIELD])
    )


def split_by_tile_row(
    pieces: DataFrame,
    height: Column | float,
    row_column: str,
    target_row: Column | None = None,
) -> DataFrame:
    """Split each piece at multiples of `height` and store the tile row index in `row_column`.

    If `target_row` is given, keep only the part in that tile row.
    """
    y_min = F.col("piece.y0")
    y_max = F.col("piece.y1")
    rows = pieces.withColumn(
        row_column,
        explode_tile_range(y_min, y_max, height) if target_row is None else target_row,
    ).withColumns(
        {
            "low": F.greatest(y_min, F.col(row_column) * height),
            "high": F.least(y_max, (F.col(row_column) + 1) * height),
        }
    )
    return (
        rows.where("low < high")
        .withColumn("piece", F.expr(_clip_piece_sql("piece", "low", "high")))
        .drop("low", "high")
    )


def explode_to_tiles(
    pieces: DataFrame, width: Column | float, height: Column | float
) -> DataFrame:
    """Split each piece by tile row, then emit one row for each tile that it spans.

    `is_first_tile` flags the westernmost copy. When two pieces share several tiles, exactly one of those tiles has
    either piece flagged, so a join on tiles can count each pair once.
    """
    row_pieces = split_by_tile_row(pieces, height, "tile_y")
    x_min = F.expr("least(piece.left0, piece.left1, piece.right0, piece.right1)")
    x_max = F.expr("greatest(piece.left0, piece.left1, piece.right0, piece.right1)")
    tiled = with_tile_id(
        row_pieces.withColumn("tile_x", explode_tile_range(x_min, x_max, width))
    )
    return tiled.withColumn("is_first_tile", F.col("tile_x") == F.floor(x_min / width))


def may_overlap(first_column: str, second_column: str) -> Column:
    """Return whether the bounding boxes of the pieces in two columns overlap."""
    return F.expr(
        " AND ".join(
            f"{a}.y0 < {b}.y1 AND least({a}.left0, {a}.left1) < greatest({b}.right0, {b}.right1)"
            for a, b in ((first_column, second_column), (second_column, first_column))
        )
    )


def with_intersection_area(
    pairs: DataFrame, first_column: str, second_column: str
) -> DataFrame:
    """Add `shared_m2`, the intersection area of the pieces in two columns. Their y ranges must overlap.

    Intervals [a, b] and [c, d] overlap by (|b - c| + |d - a| - |a - c| - |b - d|) / 2. Each of the four differences
    is linear in y, so its mean absolute value has a closed form.
    """

    def mean_distance_sql(side_a: str, side_b: str) -> str:
        start = f"({side_a}0 - {side_b}0)"
        end = f"({side_a}1 - {side_b}1)"
        span = f"(abs({start}) + abs({end}))"
        return f"if({start} * {end} >= 0, {span}, ({start} * {start} + {end} * {end}) / {span}) / 2"

    width = (
        f"({mean_distance_sql('_a.right', '_b.left')} + {mean_distance_sql('_b.right', '_a.left')}"
        f" - {mean_distance_sql('_a.left', '_b.left')} - {mean_distance_sql('_a.right', '_b.right')}) / 2"
    )
    return (
        pairs.selectExpr(
            "*",
            f"greatest({first_column}.y0, {second_column}.y0) AS low",
            f"least({first_column}.y1, {second_column}.y1) AS high",
        )
        .selectExpr(
            "*",
            f"{_clip_piece_sql(first_column, 'low', 'high')} AS _a",
            f"{_clip_piece_sql(second_column, 'low', 'high')} AS _b",
        )
        .selectExpr(*pairs.columns, f"(high - low) * {width} AS shared_m2")
    )


def with_area_in_tile(pieces: DataFrame, width: Column | float) -> DataFrame:
    """Add `shared_m2`, the intersection area of each piece and its assigned tile."""
    x_min, x_max = (
        ((F.col("tile_x") + offset) * width).cast("double") for offset in (0, 1)
    )
    sides = {"left0": x_min, "left1": x_min, "right0": x_max, "right1": x_max}
    strip = F.struct(
        "piece.y0", "piece.y1", *(side.alias(name) for name, side in sides.items())
    )
    return with_intersection_area(
        pieces.withColumn("strip", strip), "piece", "strip"
    ).drop("strip")


def piece_area() -> Column:
    """Return the area of the trapezoid in `piece`."""
    return F.expr(
        "(piece.right0 - piece.left0 + (piece.right1 - piece.left1)) * (piece.y1 - piece.y0) / 2"
    )


def side_x_sql(piece: str, side: str, y: str) -> str:
    """Return SQL that interpolates a side's x at `y`, where `piece` holds `<side>0` at `y0` and `<side>1` at `y1`."""
    fraction = f"(({y} - {piece}.y0) / ({piece}.y1 - {piece}.y0))"
    return f"({piece}.{side}0 + ({piece}.{side}1 - {piece}.{side}0) * {fraction})"


def _clip_piece_sql(piece: str, y_min: str, y_max: str) -> str:
    y_bounds = {0: y_min, 1: y_max}
    sides = (
        f"{side_x_sql(piece, side, y)} AS {side}{end}"
        for side in ("left", "right")
        for end, y in y_bounds.items()
    )
    return f"struct({y_min} AS y0, {y_max} AS y1, {', '.join(sides)})"
