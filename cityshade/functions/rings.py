"""Parsing of JSON coordinates into rings of `[lon, lat]` points.

There are two parsers. `valid_rings` is the lenient one used by the published indicators: it treats each valid ring
as a separate polygon. `polygons` follows the standard model, with shells, holes and multiple parts.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityshade.functions.binding import bind
from cityshade.functions.json_text import parse_json_strict, blank_string_literals
from cityshade.functions.numbers import is_finite
from cityshade.functions.projection import in_region


def coordinate_array_type(depth: int) -> str:
    """Return the SQL array type for a nesting depth: 1 is a point, 2 a ring, 3 a polygon, 4 a multipolygon."""
    return "array<" * depth + "double" + ">" * depth


def map_rings(parts: Column, func: Callable[[Column], Column]) -> Column:
    """Apply a function to every ring of every part."""
    return F.transform(parts, lambda part: F.transform(part, func))


def has_valid_points(ring: Column) -> Column:
    """Check whether every point has exactly two finite coordinates."""
    return _all_points(ring, lambda x, y: is_finite(x) & is_finite(y))


def has_three_corners(ring: Column) -> Column:
    """Check whether a ring has at least three distinct points. Unlike `array_distinct`, this runs in linear time."""
    remaining_points = F.array_remove(
        F.array_remove(ring, F.array_min(ring)), F.array_max(ring)
    )
    return F.zeroifnull(F.array_size(remaining_points)) > 0


def is_valid_ring(ring: Column) -> Column:
    """Check for valid points, at least three distinct. The ring may still be open, degenerate or self-intersecting."""
    return has_valid_points(ring) & has_three_corners(ring)


def is_closed(ring: Column) -> Column:
    """Check whether a ring's first and last points are equal."""
    return F.get(ring, 0) == F.try_element_at(ring, F.lit(-1))


def closed(ring: Column) -> Column:
    """Close a ring by appending its first point, unless it is already closed."""
    return F.when(is_closed(ring), ring).otherwise(F.concat(ring, F.slice(ring, 1, 1)))


def parse_ring(text: Column) -> Column:
    """Parse JSON text as `array<array<double>>`, or return null if it does not match that type."""
    return parse_json_strict(text, coordinate_array_type(2))


def split_nested_arrays(coordinates: Column) -> Column:
    """Split a JSON array of arrays into the JSON text of each element, returning null for any other input."""
    return bind(
        parse_json_strict(blank_string_literals(coordinates), "array<string>"),
        lambda elements: F.when(
            F.forall(elements, lambda element: element.startswith("[")), elements
        ),
    )


def valid_rings(coordinates: Column) -> Column:
    """Extract the valid rings from JSON coordinates that hold a single ring or an array of rings.

    Returns an empty array for malformed JSON, arrays with a non-array element, and multipolygons (depth 4).
    """
    # The first parse handles most values. The last parses each element separately, so only bad rings are dropped.
    polygon_rings = bind(
        parse_json_strict(coordinates, coordinate_array_type(3)),
        lambda rings: F.when(F.forall(rings, F.isnotnull), rings),
    )
    single_ring = bind(
        parse_ring(coordinates), lambda ring: F.when(F.isnotnull(ring), F.array(ring))
    )
    fallback_rings = F.transform(
        split_nested_arrays(coordinates),
        lambda element: F.from_json(element, coordinate_array_type(2)),
    )
    return F.filter(
        F.coalesce(polygon_rings, single_ring, fallback_rings, F.array()), is_valid_ring
    )


def polygons(coordinates: Column) -> Column:
    """Parse a ring, polygon or multipolygon into an array of parts, each a shell followed by its holes.

    Returns null unless every ring is valid and within the projection's area of use.
    """
    depth = F.regexp_count(
        F.regexp_extract(coordinates, r"\A[\s\[]*+", 0), F.lit(r"\[")
    )
    parts = (
        F.when(
            depth == 3,
            F.array(parse_json_strict(coordinates, coordinate_array_type(3))),
        )
        .when(depth == 4, parse_json_strict(coordinates, coordinate_array_type(4)))
        .when(depth == 2, F.array(F.array(parse_ring(coordinates))))
    )

    def is_valid_part(part: Column) -> Column:
        all_rings_valid = F.forall(
            part, lambda ring: _all_points(ring, in_region) & has_three_corners(ring)
        )
        return (F.array_size(part) > 0) & all_rings_valid

    return bind(parts, lambda parsed: F.when(F.forall(parsed, is_valid_part), parsed))


def _all_points(ring: Column, predicate: Callable[[Column, Column], Column]) -> Column:
    all_match = F.forall(
        ring,
        lambda point: (F.array_size(point) == 2)
        & predicate(F.get(point, 0), F.get(point, 1)),
    )
    return F.coalesce(all_match, F.lit(False))
