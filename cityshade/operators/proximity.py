"""Distance joins between points (`x`, `y`) and sites (`site_x`, `site_y`), implemented as equi-joins on tiles."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityshade.functions.segments import squared_box_distance, squared_length
from cityshade.operators.lookup import LookupTable
from cityshade.operators.relational import union_batches
from cityshade.operators.tiles import (
    TILE_COLUMN,
    bbox_around_point,
    with_point_tile,
    explode_bbox_to_tiles,
    with_tile_id,
)
from cityshade.workspace import materialize

# Base depth of the tile pyramid for the nearest-site search. Each level is 2**3 times finer than its parent.
# The coarsest tiles are 131 km wide, so fewer than 200 of them cover the projection's whole region.
LEVELS = 4
LEVEL_BITS = 3
FINEST_TILE_M = 256.0

# Finer levels are added while any tile has more sites than this, down to a tile size of under a centimetre.
DENSE_TILE_SITE_THRESHOLD = 100
MAX_EXTRA_LEVELS = 5

# When summing within a radius, tiles with more points than this are subdivided 4 x 4, unless below the minimum size.
CROWDED_TILE_POINTS = 1000
SUBTILES = 4
MIN_TILE_SIZE_M = 0.2

_SITE_COLUMN_RENAMES = {"x": "site_x", "y": "site_y"}


def anti_join_within_radius(
    points: DataFrame, sites: DataFrame, radius: float, spread_by: Sequence[str]
) -> DataFrame:
    """Return the points with no site within `radius`. The join short-circuits on each point's first match."""
    tiled_points = with_point_tile(points, radius).select(*points.columns, TILE_COLUMN)
    in_radius = _squared_distance() <= radius**2
    return (
        LookupTable(_index_sites_by_tile(sites, radius), TILE_COLUMN)
        .attach(tiled_points, spread_by, "left_anti", in_radius)
        .drop(TILE_COLUMN)
    )


def sum_within_radius(points: DataFrame, sites: DataFrame, radius: float) -> DataFrame:
    """Sum the non-coordinate columns of points within `radius` of each site position, omitting unmatched sites.

    Only points in sparse tiles are joined to sites individually. A dense tile contributes its pre-aggregated sums
    when it lies fully within a site's radius, and is subdivided recursively when it overlaps only partially.
    """
    value_cols = [name for name in points.columns if name not in _SITE_COLUMN_RENAMES]
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    bbox = F.expr("struct(min(x) west, min(y) south, max(x) east, max(y) north) AS box")
    max_distance_sq = squared_length(
        F.expr("greatest(box.east - site_x, site_x - box.west)"),
        F.expr("greatest(box.north - site_y, site_y - box.south)"),
    )

    def iter_contributions(
        points: DataFrame, tiled_sites: DataFrame, tile_size: float
    ) -> Iterator[DataFrame]:
        tiled_points = materialize(with_point_tile(points, tile_size))
        tile_stats = tiled_points.groupBy(TILE_COLUMN, "tile_x", "tile_y").agg(
            F.count("*").alias("point_count"), bbox, *sum_exprs
        )
        dense_tiles = LookupTable(
            tile_stats.where(F.col("point_count") > CROWDED_TILE_POINTS), TILE_COLUMN
        )
        is_last_level = tile_size < MIN_TILE_SIZE_M or dense_tiles.is_empty
        sparse_points = (
            tiled_points
            if is_last_level
            else dense_tiles.attach(tiled_points, ["x", "y"], "left_anti")
        )
        yield LookupTable(tiled_sites, TILE_COLUMN).attach(
            sparse_points, ["x", "y"], where=_squared_distance() <= radius**2
        )
        if not is_last_level:
            site_tile_pairs = dense_tiles.attach(tiled_sites, ["site_x", "site_y"])
            yield site_tile_pairs.where(max_distance_sq <= radius**2)
            subtile_sites = _explode_to_subtiles(
                site_tile_pairs.where(max_distance_sq > radius**2),
                tile_size / SUBTILES,
                radius,
            )
            yield from iter_contributions(
                dense_tiles.attach(tiled_points, ["x", "y"], "left_semi"),
                materialize(subtile_sites),
                tile_size / SUBTILES,
            )

    contributions = iter_contributions(
        points, _index_sites_by_tile(sites, radius), radius
    )
    site_values = union_batches(
        df.selectExpr("site_x AS x", "site_y AS y", *value_cols) for df in contributions
    )
    return site_values.groupBy("x", "y").agg(*sum_exprs)


def join_nearest_site(
    points: DataFrame, sites: DataFrame, site_id_col: str
) -> DataFrame:
    """Add the nearest site's `site_id_col` and `distance_m` to each point, at any distance. Points must be distinct.

    Ties go to the lowest ID; both columns are null if there are no sites. Points and sites are aggregated into a tile
    pyramid, which is traversed top-down, pruning site tiles that cannot contain a nearest neighbour. A remote point
    is therefore compared only with the sites on the near boundary, rather than with all of them.
    """
    point_cols = points.columns
    sites = materialize(
        sites.groupBy("x", "y").agg(F.min(site_id_col).alias(site_id_col))
    )
    extra_levels = _count_extra_levels(sites)
    num_levels = LEVELS + extra_levels
    finest_tile_m = FINEST_TILE_M / 2 ** (LEVEL_BITS * extra_levels)
    points = materialize(with_point_tile(points, finest_tile_m))
    sites = with_point_tile(sites, finest_tile_m)
    pyramid = materialize(
        _build_tile_pyramid(points, "point", num_levels).unionByName(
            _build_tile_pyramid(sites, "site", num_levels)
        )
    )

    pairs = None
    for level in reversed(range(num_levels)):
        point_tiles = _select_level_tiles(pyramid, "point", level)
        site_tiles = _select_level_tiles(pyramid, "site", level)
        if pairs is None:
            pairs = point_tiles.join(
                site_tiles, F.col("point_parent") == F.col("site_parent")
            )
        else:
            parent_pairs = pairs.toDF("point_parent", "site_parent")
            pairs = parent_pairs.join(site_tiles, "site_parent").join(
                point_tiles, "point_parent"
            )
        pairs = _prune_candidate_tiles(pairs)

    # Both sides of these joins are plain shuffles, so adaptive query execution can split skewed tiles.
    tiled_sites = sites.select(
        site_id_col, "x", "y", F.col(TILE_COLUMN).alias("site_tile")
    ).withColumnsRenamed(_SITE_COLUMN_RENAMES)
    candidate_sites = pairs.join(tiled_sites, "site_tile")
    candidate_pairs = points.withColumnRenamed(TILE_COLUMN, "point_tile").join(
        candidate_sites, "point_tile", "left"
    )
    nearest = F.min(
        F.struct(F.sqrt(_squared_distance()).alias("distance_m"), site_id_col)
    )
    return (
        candidate_pairs.groupBy(*point_cols)
        .agg(nearest.alias("best"))
        .select(*point_cols, f"best.{site_id_col}", "best.distance_m")
    )


def _count_extra_levels(sites: DataFrame) -> int:
    """Return the number of extra levels needed to eliminate dense site tiles, capped at `MAX_EXTRA_LEVELS`."""
    for extra_levels in range(MAX_EXTRA_LEVELS):
        counts = (
            with_point_tile(sites, FINEST_TILE_M / 2 ** (LEVEL_BITS * extra_levels))
            .groupBy(TILE_COLUMN)
            .count()
        )
        if counts.where(F.col("count") > DENSE_TILE_SITE_THRESHOLD).isEmpty():
            return extra_levels
    return MAX_EXTRA_LEVELS


def _squared_distance() -> Column:
    return squared_length(F.expr("x - site_x"), F.expr("y - site_y"))


def _index_sites_by_tile(sites: DataFrame, radius: float) -> DataFrame:
    """Replicate each distinct site position to its 3 x 3 neighbourhood of tiles of size `radius`."""
    tiled_sites = explode_bbox_to_tiles(
        sites.select("x", "y").distinct(), bbox_around_point(radius, radius), radius
    )
    return tiled_sites.withColumnsRenamed(_SITE_COLUMN_RENAMES)


def _explode_to_subtiles(
    sites: DataFrame, subtile_size: float, radius: float
) -> DataFrame:
    """Explode each site's tile into the subtiles that may be within `radius` of the site."""
    for axis in ("tile_x", "tile_y"):
        sites = sites.withColumn(
            axis,
            F.expr(
                f"explode(sequence({axis} * {SUBTILES}, ({axis} + 1) * {SUBTILES} - 1))"
            ),
        )
    centres = sites.withColumns(
        {axis: (F.col(f"tile_{axis}") + 0.5) * subtile_size for axis in "xy"}
    )
    return with_tile_id(
        centres.where(_squared_distance() <= (radius + subtile_size) ** 2)
    ).select("site_x", "site_y", TILE_COLUMN)


def _tile_id(level_expr: str) -> Column:
    shift = f"({level_expr}) * {LEVEL_BITS}"
    return F.expr(
        f"shiftleft(shiftright(tile_x, {shift}), 32) + shiftright(tile_y, {shift})"
    )


def _build_tile_pyramid(df: DataFrame, role: str, num_levels: int) -> DataFrame:
    """Return each non-empty tile at every level, with its parent, its points' bounding box and the westernmost point's y."""
    finest_tiles = df.groupBy("tile_x", "tile_y").agg(
        *map(
            F.expr,
            (
                "min(x) west",
                "min(y) south",
                "max(x) east",
                "max(y) north",
                "min_by(y, x) west_y",
            ),
        )
    )
    parent = F.when(F.col("level") < num_levels - 1, _tile_id("level + 1")).otherwise(0)
    bbox = "struct(min(west) west, min(south) south, max(east) east, max(north) north, min_by(west_y, west) west_y)"
    return (
        finest_tiles.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(num_levels - 1)))
        )
        .groupBy("level", _tile_id("level").alias("tile"), parent.alias("parent"))
        .agg(F.expr(bbox).alias("box"))
        .withColumn("role", F.lit(role))
    )


def _select_level_tiles(pyramid: DataFrame, role: str, level: int) -> DataFrame:
    level_tiles = pyramid.where((F.col("role") == role) & (F.col("level") == level))
    return level_tiles.selectExpr(
        *(f"{name} AS {role}_{name}" for name in ("tile", "parent", "box"))
    )


def _prune_candidate_tiles(pairs: DataFrame) -> DataFrame:
    """Drop site tiles whose minimum distance exceeds the point tile's tightest upper bound on nearest-site distance."""
    upper_bound_sq = squared_length(
        F.expr(
            "greatest(point_box.east - site_box.west, site_box.west - point_box.west)"
        ),
        F.expr(
            "greatest(point_box.north - site_box.west_y, site_box.west_y - point_box.south)"
        ),
    )
    bounds = pairs.select(
        "point_tile",
        "site_tile",
        squared_box_distance("point_box", "site_box").alias("least"),
        upper_bound_sq.alias("most"),
    )
    bounds_with_cutoff = bounds.withColumn(
        "sure", F.min("most").over(Window.partitionBy("point_tile"))
    )
    return bounds_with_cutoff.where("least <= sure").select("point_tile", "site_tile")
