"""Exact area of a union of outlines, computed per tile without building the full union geometry.

The shapes in each tile are merged in small batches, as a tree reduction, until one layer remains. As the layers grow
more complex they are split into thinner bands, which keeps every merge small no matter how many shapes overlap.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.planar import is_plain, net_area
from cityshade.operators.lookup import LookupTable
from cityshade.operators.relational import union_batches
from cityshade.operators.tiles import (
    collect_distinct_scales,
    with_neighbour_flag,
    with_scale,
)
from cityshade.operators.trapezoids import (
    split_by_tile_row,
    explode_to_tiles,
    merge_trapezoids,
    decompose_into_trapezoids,
    with_area_in_tile,
)
from cityshade.workspace import materialize, stage

TILE_WIDTH_M = 64.0
TILE_HEIGHT_M = 16.0

# Upper bound on the average number of layers per merge. Merge time is cubic in the number of layers.
LAYERS_PER_MERGE = 8

# Tiles with at most this many layers are merged in a single pass, which is cheaper than materializing between rounds.
SHALLOW_TILE_MAX_LAYERS = 24

_TILE_COLUMNS = ("tile_x", "tile_y")


def compute_covered_areas(outlines: DataFrame, group_column: str) -> DataFrame:
    """Return rows of `group_column` and `covered_m2` that sum to the area of the union of each group's outlines.

    `shape` identifies an outline within its group, and the input is read twice. An isolated plain outline contributes
    its area directly. Very large outlines are merged on larger tiles, and smaller ones add only the area outside them.
    """
    outline = F.col("outline")
    is_isolated = ~F.col("has_neighbour") & is_plain(outline)
    with_area = materialize(
        with_scale(
            with_neighbour_flag(outlines, within=[group_column]), TILE_WIDTH_M
        ).select(
            group_column,
            "shape",
            "scale",
            net_area(outline).alias("covered_m2"),
            F.when(~is_isolated, outline).alias("outline"),
        )
    )
    isolated = with_area.where(outline.isNull())
    to_merge = with_area.where(outline.isNotNull()).drop("covered_m2")
    width = F.col("scale") * TILE_WIDTH_M
    height = F.col("scale") * TILE_HEIGHT_M
    tiled = explode_to_tiles(decompose_into_trapezoids(to_merge), width, height).select(
        group_column, "scale", *_TILE_COLUMNS, "shape", "piece"
    )
    trapezoids = tiled.withColumn("sign", F.lit(1))
    scales = collect_distinct_scales(to_merge)
    if len(scales) > 1:
        coarser_trapezoids = _clip_coarser_pieces(
            tiled, group_column, scales
        ).withColumn("sign", F.explode(F.lit([1, -1])))
        trapezoids = trapezoids.unionByName(coarser_trapezoids)
    areas = compute_tile_areas(
        trapezoids.withColumn("rank", F.lit(0)),
        [group_column, "scale", "sign"],
        width,
        height,
    )
    return isolated.select(group_column, "covered_m2").union(
        areas.select(group_column, F.col("sign") * F.col("covered_m2"))
    )


def compute_tile_areas(
    trapezoids: DataFrame,
    group_columns: Sequence[str],
    width: Column | float,
    height: Column | float,
) -> DataFrame:
    """Return rows whose `covered_m2` sum to the covered area per tile and `rank`, given `explode_to_tiles` output.

    Overlapping area is assigned to the lowest rank. Trapezoids of the same `shape` must not overlap. Areas are
    computed separately for each combination of `group_columns`.
    """
    tile_key = [*group_columns, *_TILE_COLUMNS]
    layered = trapezoids.select(
        *tile_key,
        F.xxhash64("shape").alias("layer"),
        "rank",
        _clamp_sides_to_tile(width).alias("piece"),
    )
    disjoint = union_batches(
        batch.select(*tile_key, "rank", "piece")
        for batch in _merge_layers(layered, tile_key, height)
    )
    return with_area_in_tile(disjoint, width).select(
        *tile_key, "rank", F.col("shared_m2").alias("covered_m2")
    )


def _merge_layers(
    trapezoids: DataFrame, tile_key: Sequence[str], height: Column | float
) -> Iterator[DataFrame]:
    """After each merge round, yield the disjoint trapezoids of the tiles that have been reduced to one layer."""
    trapezoids = stage(trapezoids).withColumn("band", F.lit(0))
    deep_tile_counts = (
        trapezoids.groupBy(*tile_key)
        .agg(F.count_distinct("layer").alias("layers"))
        .where(f"layers > {SHALLOW_TILE_MAX_LAYERS}")
    )
    deep_tiles = LookupTable(
        deep_tile_counts.select(
            *tile_key, F.ceil(F.col("layers") / LAYERS_PER_MERGE).alias("batches")
        ),
        *tile_key,
    )
    shallow_trapezoids = (
        trapezoids
        if deep_tiles.is_empty
        else deep_tiles.attach(trapezoids, ["layer"], "left_anti")
    )
    yield _merge_layers_once(
        shallow_trapezoids.withColumn("batches", F.lit(1)), tile_key
    )
    if deep_tiles.is_empty:
        return

    trapezoids = deep_tiles.attach(trapezoids, ["layer"])
    max_batches = deep_tiles.table.agg(F.max("batches")).first()[0]
    while max_batches > 1:
        merged = materialize(_merge_layers_once(trapezoids, tile_key))
        yield merged.where("batches = 1")
        height = height / LAYERS_PER_MERGE
        max_batches = -(-max_batches // LAYERS_PER_MERGE)
        trapezoids = split_by_tile_row(merged.where("batches > 1"), height, "band")
        trapezoids = trapezoids.withColumn(
            "batches", F.ceil(F.col("batches") / LAYERS_PER_MERGE)
        )
    yield _merge_layers_once(trapezoids, tile_key)


def _merge_layers_once(trapezoids: DataFrame, tile_key: Sequence[str]) -> DataFrame:
    batch_key = [
        *tile_key,
        "batches",
        "band",
        F.pmod("layer", "batches").alias("layer"),
    ]
    return merge_trapezoids(trapezoids.select(*batch_key, "rank", "piece"))


def _clamp_sides_to_tile(width: Column | float) -> Column:
    """Clamp a side that lies entirely outside its tile to the tile boundary, where it crosses no other side."""
    trapezoid = F.col("piece")
    west = F.col("tile_x") * width
    east = (F.col("tile_x") + 1) * width
    is_west = F.greatest("piece.left0", "piece.left1") < west
    is_east = F.least("piece.right0", "piece.right1") > east
    left_coords = (
        F.when(is_west, west).otherwise(trapezoid[name]).alias(name)
        for name in ("left0", "left1")
    )
    right_coords = (
        F.when(is_east, east).otherwise(trapezoid[name]).alias(name)
        for name in ("right0", "right1")
    )
    return F.struct("piece.y0", "piece.y1", *left_coords, *right_coords)


def _clip_coarser_pieces(
    trapezoids: DataFrame, group_column: str, scales: list[float]
) -> DataFrame:
    """Return the coarser-scale trapezoids that overlap each occupied tile, clipped to the tile's y range."""
    tiles = (
        trapezoids.select(group_column, "scale", *_TILE_COLUMNS)
        .distinct()
        .withColumn("larger", F.explode(F.lit(scales)))
    )
    parent_coords = {
        f"larger_{axis}": F.floor(F.col(axis) * F.col("scale") / F.col("larger"))
        for axis in _TILE_COLUMNS
    }
    coarser = trapezoids.where(F.col("scale") > scales[0]).toDF(
        group_column, "larger", *parent_coords, "shape", "piece"
    )
    joined = LookupTable(coarser, group_column, "larger", *parent_coords).attach(
        tiles.where("larger > scale").withColumns(parent_coords), _TILE_COLUMNS
    )
    clipped = split_by_tile_row(
        joined, F.col("scale") * TILE_HEIGHT_M, "tile_y", F.col("tile_y")
    )
    west = f"tile_x * scale * {TILE_WIDTH_M}D"
    east = f"(tile_x + 1) * scale * {TILE_WIDTH_M}D"
    overlaps_tile = f"least(piece.left0, piece.left1) < {east} AND greatest(piece.right0, piece.right1) > {west}"
    return clipped.where(overlaps_tile).select(*trapezoids.columns)
