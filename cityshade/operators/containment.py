"""Point-in-polygon and distance joins between points and outlines, implemented as equi-joins on square tiles.

Each outline is indexed by the tiles that it overlaps. If its boundary may cross a tile, the index entry stores the few
edges in that tile's y range, which are the only ones a horizontal ray cast from a point in it can intersect. Interior
tiles store no edges and need no test, so the cost per point is nearly independent of the outline's size.
Very large outlines are indexed on larger tiles, and points are looked up once for each tile size in use.
"""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityshade.functions.planar import ring_edges
from cityshade.functions.rings import map_rings
from cityshade.operators.lookup import LookupTable
from cityshade.operators.relational import union_batches, with_column_evaluated_once
from cityshade.operators.tiles import (
    TILE_COLUMN,
    with_point_tile,
    collect_scales_as_literal,
    tile_id,
    explode_tile_range,
    with_scale,
    with_tile_id,
)
from cityshade.workspace import materialize

# A point this close to an edge counts as on it. Projected coordinates have a rounding error of a few nanometres.
EDGE_TOLERANCE_M = 1e-8

# `find_points_near_outlines` subdivides tiles with more points than this 4 by 4, until they reach the minimum size.
CROWDED_TILE_POINTS = 128
SUBTILES = 4
MIN_TILE_SIZE_M = 0.01

# Points in sparse tiles are grouped into buckets, in which each point has one bit of a 64-bit mask.
BITS_PER_BUCKET = 64

# The two axes and the two diagonals.
_AXES = ("x", "y", "rising", "falling")
_BOUNDS = ("min", "max")


class ProximityMatches(NamedTuple):
    """Matches between outlines and points. A `spot` identifies a bucket: a few nearby points or a whole dense tile."""

    # Outline attributes, a `spot`, the mask of matched points (`bits`) and their `amount`. No match is duplicated.
    links: DataFrame
    # The `x`, `y` and `bit` of the points in each `spot`. All points of a dense tile have bit 0.
    members: DataFrame
    # Outline attributes and `amount`s with the same totals as `links`, without the shuffle that assigns point bits.
    amounts: DataFrame


def join_points_to_outlines(
    points: DataFrame,
    outlines: DataFrame,
    tile_size_m: float,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join each point (`x`, `y`) to the attributes of its candidate outlines and add an `is_covered` flag.

    With `how="left"`, a point also gets a row with a null `is_covered` for each scale at which it has no candidate.
    """
    in_bbox = F.expr(
        "x >= box.west AND x <= box.east AND y >= box.south AND y <= box.north"
    )
    index = LookupTable(_build_tile_index(outlines, tile_size_m), TILE_COLUMN, "scale")
    tiled = with_point_tile(
        points.withColumn("scale", F.explode(collect_scales_as_literal(index.table))),
        F.col("scale") * tile_size_m,
    )
    pairs = index.attach(tiled, spread_by, how, in_bbox)
    flagged = pairs.withColumn(
        "is_covered", F.col("is_inside") | _covers_point("x", "y")
    )
    return flagged.drop(
        TILE_COLUMN, "tile_x", "tile_y", "scale", "box", "is_inside", "rings"
    )


def find_points_near_outlines(
    outlines: DataFrame,
    points: DataFrame,
    tile_size_m: float,
    distance: float = 0.0,
    may_repeat: bool = False,
) -> ProximityMatches:
    """Find the distinct points (`x`, `y`, `amount`) that lie inside or within `distance` of each outline.

    Only points in sparse tiles are tested individually. A dense tile is tested as a whole, and subdivided for outlines
    that may match only part of it, so the work in dense areas scales with the outlines' boundaries.
    An outline is far larger than a point, so it is indexed only by the blocks of tiles that its bounding box touches,
    and points are replicated to the blocks within `distance`. Blocks are wide because tiles in a row share edges.
    The outlines' attribute columns must form a unique key. Callers that do not need `members` can set `may_repeat`
    to allow duplicate points, which are then aggregated only in dense tiles.
    """
    outline_key = outlines.drop("outline").columns
    tile_key = [TILE_COLUMN, "scale"]
    block_key = ["block", "scale"]
    outlines = _with_extremes(outlines) if distance else outlines
    block_width = SUBTILES
    block_height = SUBTILES if distance > tile_size_m else 1
    search_radius_m = distance
    index_df = _build_tile_index(
        outlines, tile_size_m * block_height, distance, block_width // block_height
    )
    index = LookupTable(index_df.withColumnRenamed(TILE_COLUMN, "block"), *block_key)
    links, members, amounts = [], [], []
    bitmask = F.expr("bit_or(shiftleft(1L, bit)) AS bits")
    total_amount = F.sum("amount").alias("amount")
    points = materialize(
        points.select(
            "x",
            "y",
            "amount",
            F.explode(collect_scales_as_literal(index.table)).alias("scale"),
        )
    )
    centre = "(min(x) + max(x)) / 2 AS x", "(min(y) + max(y)) / 2 AS y"
    radius = f"hypot(max(x) - min(x), max(y) - min(y)) / 2 + 100 * {EDGE_TOLERANCE_M} AS radius"
    while True:
        size = F.col("scale") * tile_size_m
        tiled = with_point_tile(points, size)
        block_size_m = {"x": size * block_width, "y": size * block_height}
        is_dense = (F.col("count") > CROWDED_TILE_POINTS) & (
            tile_size_m > MIN_TILE_SIZE_M
        )
        dense_tiles = LookupTable(
            tiled.groupBy(*tile_key).count().where(is_dense), *tile_key
        )
        sparse_points = (
            tiled
            if dense_tiles.is_empty
            else dense_tiles.attach(tiled, ["x", "y"], "left_anti")
        )
        sparse_points = _assign_point_bits(
            _with_block(sparse_points, block_width, block_height)
        ).withColumn("home", F.col("block"))
        pairs = _join_within_distance(
            index,
            *_explode_to_blocks(sparse_points, block_size_m, search_radius_m),
            distance,
        )
        buckets = pairs.groupBy(*outline_key, "home", "scale", "pack")
        bucket_key = _bucket_key(tile_size_m, "home", F.col("pack"))
        links.append(
            buckets.agg(bitmask, total_amount).select(
                *outline_key, bucket_key, "bits", "amount"
            )
        )
        members.append(sparse_points.select(bucket_key, "bit", "x", "y"))
        amounts.append(pairs.select(*outline_key, "amount"))
        if dense_tiles.is_empty:
            return ProximityMatches(
                union_batches(links), union_batches(members), union_batches(amounts)
            )

        dense_points = dense_tiles.attach(tiled, ["x", "y"], "left_semi").select(
            *points.columns
        )
        points = materialize(
            dense_points.groupBy("x", "y", "scale").agg(total_amount)
            if may_repeat
            else dense_points
        )
        tiled = with_point_tile(points, size)
        bucket_key = _bucket_key(tile_size_m, TILE_COLUMN, F.lit(-1))
        tiles = tiled.groupBy(*tile_key, "tile_x", "tile_y").agg(
            total_amount, *map(F.expr, (*centre, radius))
        )
        replicated, dedup_condition = _explode_to_blocks(
            _with_block(tiles, block_width, block_height),
            block_size_m,
            search_radius_m,
            F.col("radius"),
        )
        is_near = (_distance_to_bbox() <= distance + F.col("radius")) & dedup_condition
        candidates = LookupTable(replicated, *block_key).attach(
            index.table, outline_key, where=is_near
        )
        classified = with_column_evaluated_once(
            candidates, "is_whole", _classify_tile_coverage(distance)
        )
        links.append(
            classified.where("is_whole").select(
                *outline_key, bucket_key, F.expr("1L AS bits"), "amount"
            )
        )
        members.append(tiled.select(bucket_key, F.expr("0 AS bit"), "x", "y"))
        amounts.append(classified.where("is_whole").select(*outline_key, "amount"))
        # From here on an outline is indexed by every tile that it may partly match, so points need no replication.
        tile_size_m = tile_size_m / SUBTILES
        block_width = 1
        block_height = 1
        search_radius_m = 0.0
        may_repeat = False
        subtiles = _explode_to_subtiles(
            classified.where("is_whole IS NULL"), tile_size_m, distance
        )
        index = LookupTable(
            _with_block(subtiles, block_width, block_height).select(
                *index.table.columns
            ),
            *block_key,
        )


def sum_by_point(matches: ProximityMatches, *measures: str) -> DataFrame:
    """Sum the `measures` columns of `matches.links` for each matched point (`x`, `y`)."""
    sums = [F.sum(name).alias(name) for name in measures]
    # Partition by bucket before exploding the bitmasks, to avoid shuffling one row per outline and point.
    # Unlike a plain repartition, rebalancing lets adaptive query execution split skewed buckets.
    rebalanced = matches.links.hint("rebalance", "spot")
    exploded = rebalanced.withColumn(
        "bit", F.explode(F.lit(list(range(BITS_PER_BUCKET))))
    ).where("getbit(bits, bit) = 1")
    sums_by_bit = LookupTable(exploded.groupBy("spot", "bit").agg(*sums), "spot", "bit")
    return sums_by_bit.attach(matches.members, ["x", "y"]).groupBy("x", "y").agg(*sums)


def _assign_point_bits(points: DataFrame) -> DataFrame:
    """Assign each point in a block, in tile order, a bucket number (`pack`) and a unique `bit` within that bucket."""
    row_index = (
        F.row_number().over(
            Window.partitionBy("block", "scale").orderBy(TILE_COLUMN, "x", "y")
        )
        - 1
    )
    numbered = points.withColumn("bit", row_index)
    bit = F.col("bit")
    return numbered.withColumns(
        {"pack": (bit / BITS_PER_BUCKET).cast("int"), "bit": bit % BITS_PER_BUCKET}
    )


def _bucket_key(tile_size_m: float, location_column: str, pack: Column) -> Column:
    size = F.lit(float(tile_size_m)).alias("size")
    return F.struct(
        "scale", size, F.col(location_column).alias("place"), pack.alias("pack")
    ).alias("spot")


def _with_block(tiles: DataFrame, block_width: int, block_height: int) -> DataFrame:
    """Add the ID of the `block` that contains each tile. A block is `block_width` by `block_height` tiles."""
    return tiles.withColumn(
        "block",
        tile_id(
            F.floor(F.col("tile_x") / block_width),
            F.floor(F.col("tile_y") / block_height),
        ),
    )


def _with_extremes(outlines: DataFrame) -> DataFrame:
    """Add an `extremes` struct with each outline's `min_` and `max_` vertex along each of the `_AXES`."""
    projections = F.expr(
        """
        struct(corners.x AS x, corners.y AS y,
            transform(corners, p -> p.x + p.y) AS rising, transform(corners, p -> p.x - p.y) AS falling)"""
    )
    extremes = (
        F.expr(
            f"element_at(corners, int(array_position(along.{axis}, array_{bound}(along.{axis})))) AS {bound}_{axis}"
        )
        for axis, bound in product(_AXES, _BOUNDS)
    )
    projected = outlines.withColumn(
        "corners", F.flatten(F.flatten("outline"))
    ).withColumn("along", projections)
    return projected.withColumn("extremes", F.struct(*extremes)).drop(
        "corners", "along"
    )


def _explode_to_blocks(
    df: DataFrame,
    block_size_m: Mapping[str, Column],
    distance: float,
    radius: Column | int = 0,
) -> tuple[DataFrame, Column]:
    """Replicate each circle around (`x`, `y`) to every `block` within `distance`, and also return a join condition.

    The condition prevents duplicates by matching an outline only in the block with its bounding box's nearest point.
    """
    if not distance:
        return df, F.lit(True)
    search_radius = radius + distance
    for axis, size in block_size_m.items():
        df = df.withColumn(
            f"block_{axis}",
            explode_tile_range(
                F.col(axis) - search_radius, F.col(axis) + search_radius, size
            ),
        )
    replicated = df.withColumn(
        "block", tile_id(F.col("block_x"), F.col("block_y"))
    ).drop("block_x", "block_y")
    x = F.expr("least(greatest(x, box.west), box.east)")
    y = F.expr("least(greatest(y, box.south), box.north)")
    return replicated, F.col("block") == tile_id(
        F.floor(x / block_size_m["x"]), F.floor(y / block_size_m["y"])
    )


def _join_within_distance(
    index: LookupTable, points: DataFrame, dedup_condition: Column, distance: float
) -> DataFrame:
    """Join points to the indexed outlines within `distance`, returning each pair once."""
    is_near = (_distance_to_bbox() <= distance) & dedup_condition
    if not distance:
        return index.attach(
            points,
            ["x", "y"],
            where=is_near & (F.col("is_inside") | _covers_point("x", "y")),
        )

    # The `extremes` resolve nearly all pairs. Only the rest keep their edges, for a test that has no codegen support.
    # The join condition must also stay short, or its generated code exceeds the JVM's JIT compilation limit.
    is_definite_match = F.col("is_inside")
    for axis, bound in product(_AXES, _BOUNDS):
        is_definite_match |= (
            _vector_length(
                f"x - extremes.{bound}_{axis}.x", f"y - extremes.{bound}_{axis}.y"
            )
            <= distance
        )
    pairs = with_column_evaluated_once(
        index.attach(points, ["x", "y"], where=is_near),
        "rings",
        F.when(~is_definite_match, F.col("rings")),
    )
    return pairs.where(
        F.isnull("rings")
        | _has_edge_within(f"{distance}D")
        | ((_distance_to_bbox() == 0) & _covers_point("x", "y"))
    )


def _distance_to_bbox() -> Column:
    return _vector_length(
        "greatest(box.west - x, x - box.east, 0)",
        "greatest(box.south - y, y - box.north, 0)",
    )


def _vector_length(dx: str, dy: str) -> Column:
    return F.expr(f"sqrt(pow({dx}, 2) + pow({dy}, 2))")


def _classify_tile_coverage(distance: float) -> Column:
    """Return true if an outline matches all of its tile within `radius` of (`x`, `y`), false if none, null if unknown."""
    return (
        F.when(F.col("is_inside"), True)
        .when(
            F.expr(f"radius <= {distance}D")
            & (_has_edge_within(f"{distance}D - radius") | _covers_point("x", "y")),
            True,
        )
        .when(~_has_edge_within(f"{distance}D + radius"), _covers_point("x", "y"))
    )


def _explode_to_subtiles(
    index_df: DataFrame, tile_size_m: float, distance: float
) -> DataFrame:
    def explode_axis(axis: str) -> Column:
        return F.expr(
            f"explode(sequence({axis} * {SUBTILES}, ({axis} + 1) * {SUBTILES} - 1))"
        )

    subtile_rows = index_df.withColumn("size", F.col("scale") * tile_size_m).withColumn(
        "tile_y", explode_axis("tile_y")
    )
    return with_tile_id(
        subtile_rows.withColumn("rings", _filter_edges_by_y_range(distance)).withColumn(
            "tile_x", explode_axis("tile_x")
        )
    )


def _build_tile_index(
    outlines: DataFrame,
    tile_size_m: float,
    distance: float = 0.0,
    aspect_ratio: int = 1,
) -> DataFrame:
    """Index each outline by tiles that are `tile_size_m` high and `aspect_ratio` times as wide."""
    attribute_columns = [name for name in outlines.columns if name != "outline"]
    edges = "flatten(flatten(rings))"
    size = F.col("size")
    width = F.col("width")
    x_coords = F.expr(f"concat({edges}.x1, {edges}.x2)")
    tiles = (
        with_scale(outlines, tile_size_m)
        .withColumns(
            {
                "size": F.col("scale") * tile_size_m,
                "rings": map_rings(F.col("outline"), ring_edges),
            }
        )
        .withColumn(
            "tile_y", explode_tile_range(F.col("box.south"), F.col("box.north"), size)
        )
        .withColumns(
            {"width": size * aspect_ratio, "rings": _filter_edges_by_y_range(distance)}
        )
        .withColumn(
            "tile_x",
            explode_tile_range(
                F.array_min(x_coords) - distance,
                F.array_max(x_coords) + distance,
                width,
            ),
        )
        .where("tile_x BETWEEN floor(box.west / width) AND floor(box.east / width)")
    )
    return (
        with_column_evaluated_once(
            with_tile_id(tiles),
            "has_border",
            F.expr(f"exists({edges}, edge -> {_edge_near_tile_sql('x', distance)})"),
        )
        .where(
            F.col("has_border")
            | _covers_point("((tile_x + 0.5D) * width)", "((tile_y + 0.5D) * size)")
        )
        .selectExpr(
            *attribute_columns,
            TILE_COLUMN,
            "scale",
            "box",
            "NOT has_border is_inside",
            "if(has_border, rings, NULL) rings",
        )
    )


def _filter_edges_by_y_range(distance: float) -> Column:
    return F.expr(
        f"transform(rings, part -> transform(part, ring -> filter(ring, edge -> {_edge_near_tile_sql('y', distance)})))"
    )


def _edge_near_tile_sql(axis: str, distance: float) -> str:
    """Return a SQL predicate that checks whether an `edge` is within `distance` of the tile along one axis."""
    endpoints = f"edge.{axis}1, edge.{axis}2"
    tile_column = f"tile_{axis}"
    size_column = "width" if axis == "x" else "size"
    low = f"least({endpoints}) - {distance}D"
    high = f"greatest({endpoints}) + {distance}D"
    return f"floor(({low}) / {size_column}) <= {tile_column} AND floor(({high}) / {size_column}) >= {tile_column}"


def _has_edge_within(distance: str) -> Column:
    """Check whether any edge in the `rings` column is within `distance` of (`x`, `y`)."""
    return F.expr(f"""
        exists(rings, part -> exists(part, ring -> exists(ring, e -> pow({distance}, 2) >= CASE
            WHEN (x - e.x1) * (e.x2 - e.x1) + (y - e.y1) * (e.y2 - e.y1) <= 0 THEN pow(x - e.x1, 2) + pow(y - e.y1, 2)
            WHEN (x - e.x2) * (e.x2 - e.x1) + (y - e.y2) * (e.y2 - e.y1) >= 0 THEN pow(x - e.x2, 2) + pow(y - e.y2, 2)
            ELSE pow((e.x2 - e.x1) * (y - e.y1) - (e.y2 - e.y1) * (x - e.x1), 2)
                / (pow(e.x2 - e.x1, 2) + pow(e.y2 - e.y1, 2))
        END)))""")


def _covers_point(x: str, y: str) -> Column:
    """Test a point against `rings` with the even-odd rule. A ring gives 1 outside, -1 inside and 0 on its boundary."""
    cross_product = f"(e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)"
    crossing_factor = f"""
        CASE
            WHEN {y} < least(e.y1, e.y2) OR {y} > greatest(e.y1, e.y2) OR {x} > greatest(e.x1, e.x2) THEN 1
            WHEN {x} >= least(e.x1, e.x2) AND abs({cross_product}) <= {EDGE_TOLERANCE_M} * hypot(e.x2 - e.x1, e.y2 - e.y1) THEN 0
            WHEN (e.y1 > {y}) != (e.y2 > {y}) AND ({cross_product} > 0) = (e.y2 > e.y1) THEN -1
            ELSE 1
        END"""
    return F.expr(f"""
        exists(
            transform(rings, part -> transform(part, ring -> aggregate(ring, 1, (side, e) -> side * {crossing_factor}))),
            sides -> array_contains(sides, 0) OR (sides[0] = -1 AND array_size(array_remove(sides, 1)) = 1)
        )""")
