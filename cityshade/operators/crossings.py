"""Grid-based search for a geometry's potentially intersecting edges, avoiding an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityshade.functions.planar import perimeter
from cityshade.operators.outlines import split_edges, explode_edges, explode_rings
from cityshade.operators.tiles import (
    TILE_COLUMN,
    bbox_around_point,
    explode_bbox_to_tiles,
)
from cityshade.workspace import materialize

# Each outline gets its own grid, whose tile size is this multiple of the outline's mean edge length.
EDGES_PER_TILE_SIDE = 3

# Pad segment bounding boxes by this fraction of a tile, so rounding cannot hide an intersection on a tile boundary.
_TOLERANCE = 1e-6


def find_candidate_edge_pairs(outlines: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return pairs of edges (`first`, `second`) that share a tile and match on the `within` columns.

    Each edge has its endpoints, `part_no`, `ring_no`, `edge_no` and its ring's `edge_count`; `first` sorts before
    `second`. Every intersecting pair is included, but the result may contain duplicates.
    """
    mean_edge_length = perimeter(F.col("outline")) / F.expr(
        "array_size(flatten(flatten(outline)))"
    )
    tile_size = F.col("tile_size")
    rings = explode_rings(
        outlines.withColumn(
            "tile_size",
            F.greatest(mean_edge_length * EDGES_PER_TILE_SIDE, F.lit(0.001)),
        )
    )
    segments = split_edges(
        explode_edges(rings.withColumn("edge_count", F.array_size("ring") - 1)),
        tile_size,
    )
    bbox = bbox_around_point(
        f"abs(dx) + tile_size * {_TOLERANCE}", f"abs(dy) + tile_size * {_TOLERANCE}"
    )
    edge = F.struct("part_no", "ring_no", "edge_no", "edge_count", "edge.*")
    tiled = materialize(
        explode_bbox_to_tiles(segments, bbox, tile_size).select(
            TILE_COLUMN, *within, edge.alias("first")
        )
    )
    pairs = tiled.join(
        tiled.withColumnRenamed("first", "second").hint("merge"), [TILE_COLUMN, *within]
    )
    return pairs.where(F.col("first") < F.col("second")).drop(TILE_COLUMN)
