"""Planar geometry on projected rings.

A ring is a closed array of `struct<x, y>`. An outline is a multipolygon: an array of parts, each a shell followed by
its holes. It covers its boundary and all points inside a shell but outside that shell's holes (even-odd rule).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityshade.functions.binding import bind
from cityshade.functions.projection import project_ring
from cityshade.functions.rings import closed, map_rings, polygons

# Areas below this threshold are floating-point error from degenerate rings.
MIN_AREA_M2 = 0.001


def outline(coordinates: Column) -> Column:
    """Parse and project JSON coordinates into an outline in metres, or return null if they are invalid."""
    return map_rings(polygons(coordinates), lambda ring: project_ring(closed(ring)))


def ring_edges(ring: Column) -> Column:
    """Return a ring's edges as an array of `struct<x1, y1, x2, y2>`."""

    def build_edge(end: Column, index: Column) -> Column:
        start = F.get(ring, index)
        return F.struct(
            start["x"].alias("x1"),
            start["y"].alias("y1"),
            end["x"].alias("x2"),
            end["y"].alias("y2"),
        )

    return F.transform(F.slice(ring, 2, F.array_size(ring)), build_edge)


def ring_area(ring: Column) -> Column:
    """Compute the unsigned shoelace area. Oppositely wound loops of a self-intersecting ring cancel out.

    Y values are relative to the first point, because products of raw coordinates lose precision on small rings.
    """
    y0 = F.get(ring, 0)["y"]
    twice_area = _sum_over_edges(
        ring,
        lambda start, end: (start["x"] - end["x"]) * (start["y"] - y0 + end["y"] - y0),
    )
    return bind(
        F.abs(twice_area) / 2,
        lambda area: F.when(area < MIN_AREA_M2, 0.0).otherwise(area),
    )


def summed_area(rings: Column) -> Column:
    """Sum the areas of `[lon, lat]` rings. Holes also add to the total, matching the published indicator."""
    return _array_sum(
        F.transform(
            F.transform(rings, lambda ring: project_ring(closed(ring))), ring_area
        )
    )


def net_area(parts: Column) -> Column:
    """Return the area of an outline's shells minus its holes, clamped to a minimum of 0."""
    signed_areas = map_rings(
        parts,
        lambda ring, ring_index: ring_area(ring)
        * F.when(ring_index == 0, 1).otherwise(-1),
    )
    return F.when(
        F.isnotnull(parts), F.greatest(_array_sum(F.flatten(signed_areas)), F.lit(0.0))
    )


def perimeter(parts: Column) -> Column:
    """Return the total length of all rings in an outline."""

    def edge_length(start: Column, end: Column) -> Column:
        return F.hypot(end["x"] - start["x"], end["y"] - start["y"])

    return _array_sum(
        F.transform(F.flatten(parts), lambda ring: _sum_over_edges(ring, edge_length))
    )


def bounding_box(parts: Column) -> Column:
    """Return an outline's bounding box as `struct<west, south, east, north>`."""

    def compute_bounds(points: Column) -> Column:
        xs, ys = points["x"], points["y"]
        bounds = {
            "west": F.array_min(xs),
            "south": F.array_min(ys),
            "east": F.array_max(xs),
            "north": F.array_max(ys),
        }
        return F.struct(*(bound.alias(name) for name, bound in bounds.items()))

    return bind(F.flatten(F.flatten(parts)), compute_bounds)


def is_star_shaped(ring: Column) -> Column:
    """Check whether a ring winds exactly once around its bounding box centre without reversing direction.

    Such a ring cannot cross or touch itself. Most rings pass, so they can skip pairwise edge comparisons.
    """

    def winds_once(centre: Column) -> Column:
        x, y = centre[0], centre[1]

        def orientation(start: Column, end: Column) -> Column:
            return F.signum(
                (start["x"] - x) * (end["y"] - y) - (start["y"] - y) * (end["x"] - x)
            )

        upward_crossings = _sum_over_edges(
            ring, lambda start, end: ((start["y"] <= y) & (end["y"] > y)).cast("double")
        )
        return (upward_crossings == 1) & (
            F.abs(_sum_over_edges(ring, orientation)) == F.array_size(ring) - 1
        )

    return bind(
        F.array(
            *((F.array_min(ring[axis]) + F.array_max(ring[axis])) / 2 for axis in "xy")
        ),
        winds_once,
    )


def is_plain(parts: Column) -> Column:
    """Check whether an outline is a single star-shaped ring, which guarantees validity and an exact `net_area`."""
    rings = F.flatten(parts)
    return (F.array_size(rings) == 1) & F.forall(rings, is_star_shaped)


def _sum_over_edges(
    ring: Column, edge_func: Callable[[Column, Column], Column]
) -> Column:
    endpoints = F.slice(ring, 2, F.array_size(ring))
    return _array_sum(
        F.transform(endpoints, lambda end, index: edge_func(F.get(ring, index), end))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
