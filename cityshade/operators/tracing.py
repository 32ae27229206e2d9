"""Reconstruct valid polygons from the trapezoids of decomposed outlines.

An aggregation cancels the edges shared by two trapezoids, leaving only boundary edges. These are assembled into rings
by pointer jumping in NumPy, one batch of outlines at a time. Array expressions then assign each hole to its shell.
Vertices are snapped to an integer grid, so the caller's unit should be much smaller than the required precision.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityshade.functions.binding import bind
from cityshade.functions.planar import ring_edges
from cityshade.workspace import portable

# Symmetric shapes intersect at exact half-integers. An offset just under 0.5 snaps both sides to the same point.
_SNAP_OFFSET = 0.4871


def trace_outlines(pieces: DataFrame, key: str) -> DataFrame:
    """Build an `outline` for each `key` with non-zero area. Rings are simple and touch only at isolated points."""

    @F.arrow_udf(
        "array<struct<area: double, ring: array<struct<x: double, y: double>>>>"
    )
    def assemble_rings_udf(edges: pa.Array) -> pa.Array:
        return _assemble_rings(edges)

    edges = _extract_boundary_edges(_snap_to_grid(pieces.repartition(key), key), key)
    boundaries = edges.groupBy(key).agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    return boundaries.select(
        key, F.sort_array(assemble_rings_udf("steps")).alias("loops")
    ).select(key, _group_rings_into_polygons().alias("outline"))


def _snap_to_grid(pieces: DataFrame, key: str) -> DataFrame:
    """Snap pieces to integer coordinates, shifting vertices east to avoid overlapping earlier pieces in the slab."""
    field_names = pieces.schema["piece"].dataType.names
    snapped_coords = (
        F.floor(F.col("piece")[name] + _SNAP_OFFSET).alias(name) for name in field_names
    )
    sort_key = F.expr(
        "piece.left0 + piece.left1 + piece.right0 + piece.right1 AS middle"
    )
    preceding_window = (
        Window.partitionBy(key, "y0")
        .orderBy("middle")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_preceding_x = {
        end: F.max(F.greatest(f"left{end}", f"right{end}")).over(preceding_window)
        for end in "01"
    }
    return (
        pieces.select(key, sort_key, *snapped_coords)
        .where("y0 < y1")
        .withColumns(
            {
                f"left{end}": F.greatest(f"left{end}", max_preceding_x[end])
                for end in "01"
            }
        )
        .withColumns(
            {f"right{end}": F.greatest(f"right{end}", f"left{end}") for end in "01"}
        )
    )


def _extract_boundary_edges(pieces: DataFrame, key: str) -> DataFrame:
    """Return each directed boundary edge as a `step`, oriented with the interior on its left."""
    # Upward edges have sign 1 and downward edges -1. A vertex is encoded as a zero-length edge that opens or closes
    # a covered interval above its y coordinate.
    edges_sql = """stack(6,
        right0, y0, right1, y1, 1,   left0, y0, left1, y1, -1,
        left0, y0, left0, y0, 1,     right0, y0, right0, y0, -1,
        right1, y1, right1, y1, 1,   left1, y1, left1, y1, -1) AS (x0, y0, x1, y1, sign)"""
    net_edges = (
        pieces.selectExpr(key, edges_sql)
        .groupBy(key, "x0", "y0", "x1", "y1")
        .agg(F.sum("sign").alias("sign"))
    )
    x_window = Window.partitionBy(key, "y0", "y1").orderBy("x0")
    is_horizontal = F.col("y0") == F.col("y1")
    signed_edges = net_edges.withColumns(
        {
            "x1": F.when(is_horizontal, F.lead("x0").over(x_window)).otherwise(
                F.col("x1")
            ),
            "sign": F.when(is_horizontal, F.sum("sign").over(x_window)).otherwise(
                F.col("sign")
            ),
        }
    )
    return signed_edges.where("sign != 0").selectExpr(
        key, "if(sign > 0, array(x0, y0, x1, y1), array(x1, y1, x0, y0)) step"
    )


def _group_rings_into_polygons() -> Column:
    """Group `loops`, sorted by signed area, into polygons, largest first.

    Each hole is assigned to the smallest shell that contains it.
    """
    rings = F.col("loops")

    def contains(shell: Column, hole: Column) -> Column:
        # Test the midpoint of a hole edge because, unlike a vertex, it cannot lie on the shell.
        x, y = ((hole["ring"][0][axis] + hole["ring"][1][axis]) / 2 for axis in "xy")

        def crosses_ray(edge: Column) -> Column:
            cross_product = (edge["x2"] - edge["x1"]) * (y - edge["y1"]) - (
                edge["y2"] - edge["y1"]
            ) * (x - edge["x1"])
            return ((edge["y1"] > y) != (edge["y2"] > y)) & (
                (cross_product > 0) == (edge["y2"] > edge["y1"])
            )

        return (shell["area"] > 0) & (
            F.array_size(F.filter(ring_edges(shell["ring"]), crosses_ray)) % 2 == 1
        )

    def assign_to_shell(hole: Column) -> Column:
        shell_index = (
            F.array_position(
                F.transform(rings, lambda shell: contains(shell, hole)), True
            )
            - 1
        )
        return F.struct(shell_index.alias("owner"), hole["ring"].alias("ring"))

    def build_polygons(holes: Column) -> Column:
        def build_polygon(shell: Column, shell_index: Column) -> Column:
            interior_rings = F.filter(holes, lambda hole: hole["owner"] == shell_index)[
                "ring"
            ]
            return F.when(
                shell["area"] > 0, F.concat(F.array(shell["ring"]), interior_rings)
            )

        return F.reverse(F.array_compact(F.transform(rings, build_polygon)))

    return bind(
        F.transform(F.filter(rings, lambda ring: ring["area"] < 0), assign_to_shell),
        build_polygons,
    )


@portable
def _assemble_rings(borders: pa.Array) -> pa.Array:
    """Assemble each row's boundary edges into simple closed rings, each with its signed area."""
    row_ids = np.repeat(np.arange(len(borders)), borders.value_lengths().to_numpy())
    starts, ends = (
        borders.flatten()
        .flatten()
        .to_numpy()
        .astype(float)
        .view(complex)
        .reshape(-1, 2)
        .T
    )
    # A left-turn traversal separates regions that only touch. A right-turn traversal then splits self-touching rings.
    boundary_ids, _ = _label_cycles(_find_successors(starts, ends, row_ids, -1))
    successors = _find_successors(starts, ends, boundary_ids, 1)
    ring_ids, distances = _label_cycles(successors)
    areas = np.bincount(
        ring_ids,
        ((starts - starts[ring_ids]).conj() * (ends - starts[ring_ids])).imag / 2,
    )

    point_keys = np.column_stack([row_ids, starts.real, starts.imag])
    _, point_ids, point_counts = np.unique(
        point_keys, axis=0, return_inverse=True, return_counts=True
    )
    vertex_indices = np.flatnonzero(
        _drop_collinear_points(
            starts, successors, ring_ids, point_counts[point_ids] > 1
        )
    )
    vertex_indices = vertex_indices[
        np.lexsort((-distances[vertex_indices], ring_ids[vertex_indices]))
    ]
    unique_ring_ids, offsets, sizes = np.unique(
        ring_ids[vertex_indices], return_index=True, return_counts=True
    )
    closed_coords = np.insert(
        starts[vertex_indices], offsets + sizes, starts[vertex_indices[offsets]]
    )
    rings = _build_list_array(
        pa.StructArray.from_arrays(
            [closed_coords.real, closed_coords.imag], ["x", "y"]
        ),
        sizes + 1,
    )
    rings_with_area = pa.StructArray.from_arrays(
        [areas[unique_ring_ids], rings], ["area", "ring"]
    )
    return _build_list_array(
        rings_with_area, np.bincount(row_ids[unique_ring_ids], minlength=len(borders))
    )


def _find_successors(
    starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray, direction: int
) -> np.ndarray:
    """Return each edge's successor: the next outgoing edge of its group in angular order around its end point.

    A `direction` of -1 means clockwise.
    """
    points = np.append(starts, ends)
    angles = direction * np.angle(np.append(ends - starts, starts - ends))
    keys = np.stack([angles, points.imag, points.real, np.tile(group_ids, 2)])
    order = np.lexsort(keys)
    vertex_offsets = np.flatnonzero(
        np.diff(keys[1:, order], prepend=np.nan).any(axis=0)
    )
    next_by_angle = np.empty_like(order)
    next_by_angle[order] = np.roll(order, -1)
    next_by_angle[order[np.roll(vertex_offsets, -1) - 1]] = order[vertex_offsets]
    return next_by_angle[len(starts) :]


def _label_cycles(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest index in each element's cycle and the forward distance to it."""
    labels = np.arange(len(successors))
    distances = np.zeros(len(successors), np.int64)
    for iteration in range(len(successors).bit_length()):
        is_lower = labels[successors] < labels
        distances = np.where(
            is_lower, distances[successors] + (1 << iteration), distances
        )
        labels = np.minimum(labels, labels[successors])
        successors = successors[successors]
    return labels, distances


def _drop_collinear_points(
    points: np.ndarray,
    successors: np.ndarray,
    ring_ids: np.ndarray,
    is_junction: np.ndarray,
) -> np.ndarray:
    """Return a mask that excludes the collinear points added at slab boundaries.

    Adjacent points are never dropped in the same pass.
    """
    next_idx = successors.copy()
    prev_idx = np.argsort(successors)
    keep_mask = np.ones(len(points), bool)
    # Derive the removal order from a hash of the coordinates so a ring keeps the same vertices in any batch.
    priorities = np.sin(points.real + np.pi * points.imag)
    while True:
        edge_products = (points - points[prev_idx]).conj() * (points[next_idx] - points)
        is_collinear = (edge_products.real > 0) & (
            np.abs(edge_products.imag)
            <= 2 * np.abs(points[next_idx] - points[prev_idx])
        )
        drop_priorities = np.where(
            keep_mask & is_collinear & ~is_junction, priorities, np.inf
        )
        drop_mask = (drop_priorities < drop_priorities[prev_idx]) & (
            drop_priorities < drop_priorities[next_idx]
        )
        drop_mask &= np.bincount(ring_ids, keep_mask & ~drop_mask)[ring_ids] >= 3
        if not drop_mask.any():
            return keep_mask
        next_idx[prev_idx[drop_mask]], prev_idx[next_idx[drop_mask]], keep_mask = (
            next_idx[drop_mask],
            prev_idx[drop_mask],
            keep_mask & ~drop_mask,
        )


def _build_list_array(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
