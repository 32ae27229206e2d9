"""Single-linkage clustering of points or outlines with a distance threshold.

The plane is divided into grid cells small enough that everything in one cell is connected, which reduces the problem
to finding the connected pairs of neighbouring cells. Per-cell aggregates resolve most pairs, and only the unresolved
ones are compared segment by segment. Pairs of dense cells are compared last, and only if they are still in different
components. They are subdivided until the aggregates resolve them or they are no longer dense, to avoid a cross join.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.segments import (
    Segment,
    are_within_distance,
    squared_box_distance,
    squared_length,
)
from cityshade.operators.components import connected_components, relabel_nodes
from cityshade.operators.containment import join_points_to_outlines
from cityshade.operators.lookup import LookupTable
from cityshade.operators.outlines import split_edges, explode_edges, explode_rings
from cityshade.operators.relational import union_batches
from cityshade.operators.tiles import (
    TILE_COLUMN,
    bbox_around_point,
    explode_bbox_to_tiles,
    with_tile_id,
)
from cityshade.workspace import materialize

# Cell size as a fraction of the distance threshold. Below 1 / sqrt(2), even opposite corners are within the threshold.
CELL_SIZE_RATIO = 0.7

# Maximum segment length as a fraction of the distance threshold. Keeps connected segments within two cells.
PIECE_LENGTH_RATIO = 0.39
_MAX_CELL_OFFSET = math.ceil((1 + PIECE_LENGTH_RATIO) / CELL_SIZE_RATIO)

# If both cells of a pair exceed this segment count, they are subdivided 4 by 4, up to MAX_SUBDIVISIONS times.
DENSE_CELL_THRESHOLD = 200
SUBCELLS = 4
MAX_SUBDIVISIONS = 6

_CELLS_PER_TILE = 8
_CELL_KEY = ("cell_x", "cell_y")


def cluster_points(points: DataFrame, max_distance: float, id_column: str) -> DataFrame:
    """Add a `cluster` ID shared by points (`x`, `y`) that are connected by hops of at most `max_distance`."""
    with_nodes = materialize(
        _assign_cells(points, F.col("x"), F.col("y"), max_distance).withColumn(
            "node", _cell_id()
        )
    )
    segments = with_nodes.selectExpr(
        f"{id_column} AS owner",
        "node",
        "node AS cell",
        *_CELL_KEY,
        "x",
        "y",
        "0D AS dx",
        "0D AS dy",
    )
    return _with_cluster(
        with_nodes.drop(*_CELL_KEY),
        id_column,
        _summarise_cells(segments),
        segments,
        max_distance,
    )


def cluster_outlines(
    outlines: DataFrame, max_distance: float, id_column: str
) -> DataFrame:
    """Replace `outline` with a `cluster` ID shared by polygons connected across gaps of at most `max_distance`."""
    first_vertex = F.expr("outline[0][0][0]")
    # Use the cell of an outline's first vertex as its node ID. Outlines that share that cell are connected anyway.
    with_cells = _assign_cells(
        outlines, first_vertex["x"], first_vertex["y"], max_distance
    ).withColumn("node", _cell_id())
    with_nodes = materialize(with_cells.drop(*_CELL_KEY))
    geometries = with_nodes.select("node", "outline")
    edges = explode_edges(
        explode_rings(
            with_nodes.select(F.xxhash64(id_column).alias("owner"), "node", "outline")
        )
    )
    segments = split_edges(edges, max_distance * PIECE_LENGTH_RATIO).select(
        "owner", "node", "x", "y", "dx", "dy"
    )
    segments = materialize(
        _assign_cells(segments, F.col("x"), F.col("y"), max_distance).withColumn(
            "cell", _cell_id()
        )
    )
    cells = materialize(_summarise_cells(segments))

    mixed_cells = LookupTable(
        cells.where("is_mixed").selectExpr("cell", "node AS b"), "cell"
    )
    same_cell_edges = mixed_cells.attach(segments, ["owner"]).selectExpr(
        "node AS a", "b"
    )

    # A ring may lie inside another outline without being near its edges. That connects its whole cell to the outline.
    sample_points = cells.selectExpr("node AS a", "x", "y")
    candidates = join_points_to_outlines(
        sample_points,
        geometries.withColumnRenamed("node", "b"),
        4 * max_distance,
        ["x", "y"],
    )
    containment_edges = candidates.where("a != b AND is_covered").select("a", "b")

    return _with_cluster(
        with_nodes.drop("outline"),
        id_column,
        cells,
        segments,
        max_distance,
        same_cell_edges,
        containment_edges,
    )


def _assign_cells(
    df: DataFrame, x: Column, y: Column, max_distance: float
) -> DataFrame:
    cell_size = max_distance * CELL_SIZE_RATIO
    return df.withColumns(
        {"cell_x": F.floor(x / cell_size), "cell_y": F.floor(y / cell_size)}
    )


def _cell_id() -> Column:
    """Return a cell ID assigned in blocks of 256 by 256, so that cells with close IDs are spatially close."""
    block_id = "shiftleft(shiftright(cell_x, 8), 20) + shiftright(cell_y, 8)"
    return F.expr(
        f"shiftleft({block_id}, 16) + shiftleft(cell_x & 255, 8) + (cell_y & 255)"
    )


def _summarise_cells(segments: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate segments by cell into a minimum node ID, a bounding box and a sample point (`x`, `y`) on a segment."""
    bbox = "struct(min(x - abs(dx)) west, min(y - abs(dy)) south, max(x + abs(dx)) east, max(y + abs(dy)) north) box"
    aggregations = (
        "min(node) node",
        "min(node) != max(node) is_mixed",
        "count(*) size",
        "min(x) x",
        "min_by(y, x) y",
        bbox,
    )
    return segments.groupBy("cell", *_CELL_KEY, *group_columns).agg(
        *map(F.expr, aggregations)
    )


def _with_cluster(
    df: DataFrame,
    id_column: str,
    cells: DataFrame,
    segments: DataFrame,
    max_distance: float,
    *known_edges: DataFrame,
) -> DataFrame:
    pairs = materialize(_find_candidate_cell_pairs(cells, max_distance))
    resolved = pairs.where("ends IS NULL").select("a", "b")
    confirmed = _confirmed(pairs.where("NOT is_crowded"), segments, max_distance)
    components = LookupTable(
        connected_components(
            union_batches([resolved, confirmed, *known_edges]).distinct()
        ),
        "node",
    )
    df = relabel_nodes(
        df.withColumnRenamed("node", "cluster"), "cluster", components, id_column
    )

    dense_pairs = pairs.where("is_crowded AND ends IS NOT NULL")
    if dense_pairs.isEmpty():
        return df
    disconnected = relabel_nodes(
        relabel_nodes(dense_pairs, "a", components, "b"), "b", components, "a"
    ).where("a != b")
    merged = connected_components(
        union_batches(
            _find_dense_cell_edges(disconnected, segments, max_distance)
        ).distinct()
    )
    return relabel_nodes(df, "cluster", LookupTable(merged, "node"), id_column)


def _find_dense_cell_edges(
    pairs: DataFrame, segments: DataFrame, max_distance: float
) -> Iterator[DataFrame]:
    """Yield graph edges for unresolved pairs of dense cells by subdividing them and comparing their subcells."""
    resolution = max_distance
    for _ in range(MAX_SUBDIVISIONS):
        pairs = materialize(pairs)
        resolution = resolution / SUBCELLS
        if pairs.isEmpty():
            break
        cells = LookupTable(
            pairs.selectExpr("explode(ends.cell) AS cell").distinct(), "cell"
        )
        segments = materialize(
            _subdivide_cells(cells.attach(segments, ["owner"], "left_semi"), resolution)
        )
        subcells = _summarise_cells(segments, "parent")
        parents = pairs.selectExpr(
            "a", "b", "ends[0].cell AS first", "ends[1].cell AS second"
        )
        left = parents.join(subcells.alias("one"), F.expr("one.parent = first"))
        subcell_pairs = materialize(
            _prune_cell_pairs(
                left.join(subcells.alias("other"), F.expr("other.parent = second")),
                max_distance,
            )
        )
        resolved = subcell_pairs.where("ends IS NULL").select("a", "b").distinct()
        unresolved = subcell_pairs.join(resolved, ["a", "b"], "left_anti")
        yield resolved.union(
            _confirmed(unresolved.where("NOT is_crowded"), segments, max_distance)
        )
        pairs = unresolved.where("is_crowded")
    yield _confirmed(pairs, segments, max_distance)


def _subdivide_cells(segments: DataFrame, resolution: float) -> DataFrame:
    """Split the segments further and assign them to subcells. Each `parent` cell gets a few dozen subcells."""
    edge = "struct(x - dx AS x1, y - dy AS y1, x + dx AS x2, y + dy AS y2) AS edge"
    subsegments = split_edges(
        segments.selectExpr("owner", "node", "cell AS parent", edge),
        resolution * PIECE_LENGTH_RATIO,
    ).drop("edge")
    return _assign_cells(subsegments, F.col("x"), F.col("y"), resolution).withColumn(
        "cell", F.xxhash64("parent", *_CELL_KEY)
    )


def _find_candidate_cell_pairs(cells: DataFrame, max_distance: float) -> DataFrame:
    """Return nodes `a` and `b` for each pair of cells that may be connected, with `ends` set for unresolved pairs."""
    offset = _MAX_CELL_OFFSET
    search_bbox = F.expr(
        f"struct(cell_x west, cell_y - {offset} south, cell_x + {offset} east, cell_y + {offset} north)"
    )
    left = explode_bbox_to_tiles(cells, search_bbox, _CELLS_PER_TILE).alias("one")
    tile_coords = (
        f"floor(cell_{axis} / {_CELLS_PER_TILE}) AS tile_{axis}" for axis in "xy"
    )
    right = with_tile_id(cells.selectExpr("*", *tile_coords)).alias("other")
    # A tile has at most 64 cells regardless of their segment counts, which bounds the join fan-out.
    pairs = left.join(right.hint("merge"), TILE_COLUMN).where(
        F.expr(
            "one.cell_x < other.cell_x OR (one.cell_x = other.cell_x AND one.cell_y < other.cell_y)"
        )
        & F.expr("one.node != other.node")
    )
    return _prune_cell_pairs(
        pairs.select("*", F.col("one.node").alias("a"), F.col("other.node").alias("b")),
        max_distance,
    )


def _prune_cell_pairs(pairs: DataFrame, max_distance: float) -> DataFrame:
    """Drop cell pairs (`one`, `other`) whose bounding boxes are too far apart, and set `ends` on unresolved pairs."""
    is_unresolved = (
        squared_length(F.expr("one.x - other.x"), F.expr("one.y - other.y"))
        > max_distance**2
    )
    # The cell with more segments is the probe side, because only that side of a semi join can be split across tasks.
    ends = F.expr("""array(
        struct(one.cell, other.box AS far_box, one.size >= other.size AS probes),
        struct(other.cell, one.box AS far_box, one.size < other.size AS probes))""")
    return pairs.where(
        squared_box_distance("one.box", "other.box") <= max_distance**2
    ).select(
        "a",
        "b",
        F.when(is_unresolved, ends).alias("ends"),
        (F.least("one.size", "other.size") > DENSE_CELL_THRESHOLD).alias("is_crowded"),
    )


def _confirmed(pairs: DataFrame, segments: DataFrame, max_distance: float) -> DataFrame:
    """Return the unresolved pairs with two segments within `max_distance`. Each probe stops at its first match."""
    unresolved_cells = LookupTable(
        pairs.selectExpr("a", "b", "xxhash64(ends) AS pair", "inline(ends)"), "cell"
    )
    with_bbox = segments.withColumn("box", bbox_around_point("abs(dx)", "abs(dy)"))
    candidates = (
        unresolved_cells.attach(
            with_bbox,
            ["owner"],
            where=squared_box_distance("box", "far_box") <= max_distance**2,
        )
        .selectExpr(
            "pair",
            "a",
            "b",
            "probes",
            "x - dx AS x1",
            "y - dy AS y1",
            "x + dx AS x2",
            "y + dy AS y2",
        )
        .distinct()
    )
    probes = candidates.where("probes").alias("probe")
    targets = candidates.where("NOT probes").alias("target")
    same_pair = F.expr(
        "probe.pair = target.pair AND probe.a = target.a AND probe.b = target.b"
    )
    is_near = are_within_distance(
        Segment.of("probe"), Segment.of("target"), max_distance
    )
    return probes.join(targets.hint("merge"), same_pair & is_near, "left_semi").select(
        "a", "b"
    )
