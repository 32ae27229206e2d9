"""Compute exact intersection areas between outlines by joining their trapezoids on tiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.operators.lookup import LookupTable
from cityshade.operators.tiles import TILE_COLUMN, collect_scales_as_literal, with_scale
from cityshade.operators.trapezoids import (
    explode_to_tiles,
    may_overlap,
    piece_area,
    decompose_into_trapezoids,
    with_intersection_area,
)
from cityshade.workspace import materialize

# Tile sizes as (width, height) in metres. Tiles are wide and short to match the trapezoids they index.
SHAPE_TILE_M = (64.0, 16.0)
ZONE_TILE_M = (32768.0, 512.0)

# Pieces in a dense tile are hashed into blocks of about this size to distribute the pairing across tasks.
PIECES_PER_BLOCK = 500


def shared_areas(shapes: DataFrame) -> DataFrame:
    """Compute the `overlap_m2` of each `shape` with itself and with each candidate `other_shape` with a higher ID."""
    width, height = SHAPE_TILE_M
    scale = F.col("scale")
    pieces = materialize(
        decompose_into_trapezoids(with_scale(shapes, width).drop("box"))
    )

    def assign_tiles(df: DataFrame) -> DataFrame:
        return explode_to_tiles(df, scale * width, scale * height).drop(
            "tile_x", "tile_y"
        )

    tiled_pieces = materialize(assign_tiles(pieces))
    scales = collect_scales_as_literal(pieces)
    block_counts = tiled_pieces.groupBy(TILE_COLUMN, "scale").agg(
        F.ceil(F.count("*") / PIECES_PER_BLOCK).alias("blocks")
    )
    dense_tiles = LookupTable(block_counts.where("blocks > 1"), TILE_COLUMN, "scale")
    num_blocks = F.coalesce("blocks", F.lit(1))
    own_block = F.pmod(F.xxhash64("shape", "piece"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))

    def assign_blocks(df: DataFrame, **block_cols: Column) -> DataFrame:
        return (
            dense_tiles.attach(df, ["shape"], "left")
            .withColumns(block_cols)
            .drop("blocks")
        )

    same_scale_pairs = _self_join_in_blocks(
        assign_blocks(tiled_pieces, own_block=own_block, block=all_blocks)
    )

    # Join shapes of different scales by indexing the smaller shape on the larger shape's tile grid.
    rescaled_pieces = pieces.withColumnRenamed("scale", "own_scale").withColumn(
        "scale", F.explode(scales)
    )
    replicated_df = assign_blocks(
        assign_tiles(rescaled_pieces.where("own_scale < scale")), block=all_blocks
    )
    salted_df = assign_blocks(
        tiled_pieces.where(scale > F.array_min(scales)), block=own_block
    ).hint("merge")
    cross_scale_pairs = (
        _rename_as_other(replicated_df)
        .withColumnRenamed("shape", "other_shape")
        .join(salted_df, [TILE_COLUMN, "scale", "block"])
    )
    candidate_pairs = same_scale_pairs.union(
        cross_scale_pairs.select(*same_scale_pairs.columns)
    ).where(_is_candidate_pair())
    return (
        with_intersection_area(candidate_pairs, "piece", "other_piece")
        .selectExpr(
            "least(shape, other_shape) AS shape",
            "greatest(shape, other_shape) AS other_shape",
            "shared_m2",
        )
        .union(pieces.select("shape", "shape", piece_area()))
        .groupBy("shape", "other_shape")
        .agg(F.sum("shared_m2").alias("overlap_m2"))
    )


def compute_zone_intersection_areas(
    outlines: DataFrame, outline_id_col: str, zones: DataFrame, zone_id_col: str
) -> DataFrame:
    """Compute each outline's intersection area, `share_m2`, with each candidate zone. Assumes much larger zones."""
    zone_pieces = explode_to_tiles(decompose_into_trapezoids(zones), *ZONE_TILE_M).drop(
        "tile_x", "tile_y"
    )
    pieces = explode_to_tiles(decompose_into_trapezoids(outlines), *ZONE_TILE_M)
    pairs = LookupTable(_rename_as_other(zone_pieces), TILE_COLUMN).attach(
        pieces, [outline_id_col], where=_is_candidate_pair()
    )
    intersections = with_intersection_area(pairs, "piece", "other_piece")
    return intersections.groupBy(outline_id_col, zone_id_col).agg(
        F.sum("shared_m2").alias("share_m2")
    )


def _self_join_in_blocks(pieces: DataFrame) -> DataFrame:
    """Pair each piece with those of higher-ID shapes in its tile. Each needs an `own_block` and one row per `block`.

    Each pair of blocks is collected into one array. Most tiles have a single block, so their pieces are shuffled once,
    whereas a regular self-join would shuffle them for both sides.
    """
    block_pair = F.least("own_block", "block").alias("low"), F.greatest(
        "own_block", "block"
    ).alias("high")
    members = F.collect_list(
        F.struct("shape", "own_block", "is_first_tile", "piece")
    ).alias("members")
    groups = pieces.groupBy(TILE_COLUMN, "scale", *block_pair).agg(members)
    multi_shape_groups = groups.where(
        "array_min(members.shape) < array_max(members.shape)"
    ).select("*", F.inline("members"))
    return (
        _rename_as_other(multi_shape_groups)
        .withColumnsRenamed({"shape": "other_shape", "own_block": "other_block"})
        .select("*", F.inline("members"))
        .where("(low = high OR own_block != other_block) AND shape < other_shape")
        .select(
            "shape",
            "piece",
            "is_first_tile",
            "other_shape",
            "other_piece",
            "other_is_first_tile",
        )
    )


def _rename_as_other(pieces: DataFrame) -> DataFrame:
    return pieces.withColumnsRenamed(
        {"piece": "other_piece", "is_first_tile": "other_is_first_tile"}
    )


def _is_candidate_pair() -> Column:
    return F.expr("is_first_tile OR other_is_first_tile") & may_overlap(
        "piece", "other_piece"
    )
