"""Repair malformed green-space coordinates to produce valid polygons.

1. Recover every parseable point, even from malformed JSON.
2. Rebuild outlines with self-intersections or incorrectly nested rings by tracing the area that they cover.
3. If no area remains, as for a line or a single point, fall back to a rectangle with the declared area.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.binding import bind
from cityshade.functions.numbers import DECIMAL
from cityshade.functions.planar import is_plain, net_area
from cityshade.functions.projection import in_region, project_ring
from cityshade.functions.rings import closed, has_three_corners, map_rings, polygons
from cityshade.functions.segments import Segment, are_within_distance
from cityshade.functions.wkt import polygons_to_wkt
from cityshade.operators.crossings import find_candidate_edge_pairs
from cityshade.operators.relational import with_column_evaluated_once
from cityshade.operators.tracing import trace_outlines
from cityshade.operators.trapezoids import piece_area, decompose_into_trapezoids
from cityshade.plans.revisions import distinct_records
from cityshade.workspace import materialize, repartition_if_small

# Coordinates are snapped to an integer grid of about 0.1 mm so that geometric predicates are exact.
STEPS_PER_DEGREE = 1e9
METRES_PER_DEGREE = 111_200.0

# A declared area is rejected if the fallback rectangle's width would be outside this range, in metres.
PLAUSIBLE_WIDTH_RANGE_M = (0.01, 50_000.0)

# Width of the fallback rectangle when the declared area is missing or implausible.
MARKER_WIDTH_M = 1.0

# Lengths and relative area differences below these tolerances are treated as rounding error.
_LENGTH_TOLERANCE = 1e-3
_AREA_TOLERANCE = 1e-9


def repair_outlines(green_spaces: DataFrame) -> DataFrame:
    """Return one row per distinct record, with a valid WKT `geometry` in degrees, its area and the fixes applied.

    `status` is `valid`, `repaired`, `approximated` or, if no point can be parsed, `unusable`. A fallback rectangle
    has the declared area unless `fixes` contains `size_unknown` or `size_implausible`.
    """
    coordinates = F.col("geom_coordinates")
    records = repartition_if_small(
        distinct_records(green_spaces, "surface_totale_reelle", "geom_coordinates")
    )
    parsed = materialize(
        with_column_evaluated_once(
            records, "parts", _parse_parts_leniently(coordinates)
        ).select(
            "recordid",
            F.isnull(polygons(coordinates)).alias("was_salvaged"),
            _drop_degenerate_rings(F.col("parts")).alias("outline"),
            bind(F.flatten(F.flatten("parts")), _fallback_rectangle).alias("stand_in"),
        )
    )
    outlines = parsed.where("array_size(outline) > 0").select("recordid", "outline")
    joined = parsed.join(_rebuild_invalid_outlines(outlines), "recordid", "left")
    repaired = joined.withColumn("outline", F.coalesce("redrawn", "outline"))

    has_area = F.array_size("outline") > 0
    fixes = F.array_compact(
        F.array(
            F.when(F.col("was_salvaged") & F.isnotnull("stand_in"), "points_salvaged"),
            F.when(F.array_size("redrawn") > 0, "redrawn"),
            F.when(~has_area & F.isnotnull("stand_in"), "stand_in"),
            F.when(~has_area, F.col("stand_in.doubt")),
        )
    )
    status = (
        F.when(F.isnull("stand_in"), "unusable")
        .when(~has_area, "approximated")
        .when(F.array_size(fixes) > 0, "repaired")
        .otherwise("valid")
    )
    outline_degrees = map_rings(
        F.when(has_area, F.col("outline")).otherwise(F.col("stand_in.outline")),
        lambda ring: F.transform(
            ring,
            lambda point: F.array(*(point[axis] / STEPS_PER_DEGREE for axis in "xy")),
        ),
    )
    return with_column_evaluated_once(repaired, "degrees", outline_degrees).select(
        "recordid",
        status.alias("status"),
        fixes.alias("fixes"),
        bind(map_rings(F.col("degrees"), project_ring), net_area).alias("area_m2"),
        polygons_to_wkt(F.col("degrees")).alias("geometry"),
    )


def _parse_parts_leniently(coordinates: Column) -> Column:
    """Parse parts, rings and points from the bracket structure, without requiring valid JSON.

    Strips quotes around numbers, ignores Z coordinates, corrects swapped axes, and skips points that are
    incomplete, truncated or outside the region.
    """

    def parse_point(values: Column) -> Column:
        # Latitude is always greater than longitude in this region, which determines the axis order.
        lon = F.array_min(values)
        lat = F.array_max(values)
        snapped = F.struct(
            F.rint(lon * STEPS_PER_DEGREE).alias("x"),
            F.rint(lat * STEPS_PER_DEGREE).alias("y"),
        )
        return F.when(in_region(lon, lat), snapped)

    def parse_ring(text: Column) -> Column:
        pairs = F.regexp_extract_all(text, F.lit(rf"\[({DECIMAL},{DECIMAL})[,\]]"))
        numeric_pairs = F.transform(
            pairs, lambda pair: F.split(pair, ",").cast("array<double>")
        )
        return F.filter(F.transform(numeric_pairs, parse_point), F.isnotnull)

    cleaned = F.regexp_replace(
        coordinates, r'(?<=[\[\],])[\s"]++|[\s"]++(?=[\[\],])', ""
    )
    return F.transform(
        F.split(cleaned, r"(?<=\]\]\]),"),
        lambda part: F.transform(F.split(part, r"(?<=\]\]),"), parse_ring),
    )


def _drop_degenerate_rings(parts: Column) -> Column:
    """Close rings, remove consecutive duplicate points and drop rings with fewer than three vertices.

    Dropping a shell also drops its holes.
    """

    def clean_ring(ring: Column) -> Column:
        return bind(
            F.filter(ring, lambda point, i: ~point.eqNullSafe(F.get(ring, i - 1))),
            closed,
        )

    parts_with_shell = F.filter(parts, lambda part: has_three_corners(F.get(part, 0)))
    return F.transform(
        parts_with_shell,
        lambda part: F.transform(F.filter(part, has_three_corners), clean_ring),
    )


def _fallback_rectangle(points: Column) -> Column:
    """Build a rectangle aligned with the extreme points, or return null if there are no points.

    The result is a struct of the `outline` and an optional size warning in `doubt`.
    """
    first = F.array_min(points)
    last = F.array_max(points)
    y_steps_per_m = F.lit(STEPS_PER_DEGREE / METRES_PER_DEGREE)
    x_steps_per_m = y_steps_per_m / F.cos(F.radians(first["y"] / STEPS_PER_DEGREE))
    dx = (last["x"] - first["x"]) / x_steps_per_m
    dy = (last["y"] - first["y"]) / y_steps_per_m
    area = F.nanvl("surface_totale_reelle", F.lit(0.0))
    span = F.hypot(dx, dy)
    length = F.greatest(span, F.sqrt(area))
    is_plausible = F.try_divide(area, length).between(*PLAUSIBLE_WIDTH_RANGE_M)
    size_warning = F.when(
        area > 0, F.when(~is_plausible, "size_implausible")
    ).otherwise("size_unknown")
    box_fields = {
        "x": (first["x"] + last["x"]) / 2,
        "y": (first["y"] + last["y"]) / 2,
        "x_steps": x_steps_per_m,
        "angle": F.atan2(dy, dx),
        "span": span,
        "length": length,
        "width": F.try_divide(area, length),
        "doubt": size_warning,
    }

    def build_rectangle(box: Column) -> Column:
        length = F.when(box["doubt"].isNull(), box["length"]).otherwise(
            F.greatest(box["span"], F.lit(MARKER_WIDTH_M))
        )
        width = F.when(box["doubt"].isNull(), box["width"]).otherwise(MARKER_WIDTH_M)

        def build_corner(signs: Column) -> Column:
            local_x = signs[0] * length / 2
            local_y = signs[1] * width / 2
            cos = F.cos(box["angle"])
            sin = F.sin(box["angle"])
            x = box["x"] + (local_x * cos - local_y * sin) * box["x_steps"]
            y = box["y"] + (local_x * sin + local_y * cos) * y_steps_per_m
            return F.struct(F.rint(x).alias("x"), F.rint(y).alias("y"))

        corner_signs = F.expr(
            "array(array(-1, -1), array(1, -1), array(1, 1), array(-1, 1), array(-1, -1))"
        )
        return F.struct(
            F.array(F.array(F.transform(corner_signs, build_corner))).alias("outline"),
            box["doubt"].alias("doubt"),
        )

    box = F.struct(*(field.alias(name) for name, field in box_fields.items()))
    return F.when(F.array_size(points) > 0, bind(box, build_rectangle))


def _rebuild_invalid_outlines(outlines: DataFrame) -> DataFrame:
    """Rebuild each invalid outline and return it in the `redrawn` column, which may be an empty array."""
    candidates = materialize(outlines.where(~is_plain(F.col("outline"))))
    covered_areas = (
        _decompose_without_slivers(candidates)
        .groupBy("recordid")
        .agg(F.sum(piece_area()).alias("area"))
    )
    # Non-intersecting rings are correctly nested if and only if shell area minus hole area equals the covered area.
    area = F.col("area")
    is_misnested = area.isNull() | (
        F.abs(net_area(F.col("outline")) - area) > area * _AREA_TOLERANCE
    )
    checked = candidates.join(covered_areas, "recordid", "left").join(
        _find_self_intersections(candidates), "recordid", "left"
    )
    invalid = materialize(
        checked.where(F.col("is_tangled") | is_misnested).select(*candidates.columns)
    )
    traced = invalid.select("recordid").join(
        trace_outlines(_decompose_without_slivers(invalid), "recordid"),
        "recordid",
        "left",
    )
    return traced.select("recordid", F.coalesce("outline", F.array()).alias("redrawn"))


def _decompose_without_slivers(outlines: DataFrame) -> DataFrame:
    return decompose_into_trapezoids(outlines).where(
        F.expr("(piece.right0 - piece.left0) + (piece.right1 - piece.left1)")
        > _LENGTH_TOLERANCE
    )


def _find_self_intersections(outlines: DataFrame) -> DataFrame:
    """Find records in which two edges intersect, other than at the shared vertex of adjacent edges."""
    first = Segment.of("first")
    second = Segment.of("second")
    are_adjacent = F.expr("""
        first.part_no = second.part_no AND first.ring_no = second.ring_no
        AND second.edge_no - first.edge_no IN (1, first.edge_count - 1)""")
    reverses_direction = F.expr(
        "(first.x2 - first.x1) * (second.x2 - second.x1) + (first.y2 - first.y1) * (second.y2 - second.y1) < 0"
    )
    start_side, end_side = first.sides(second)
    intersects = F.when(
        are_adjacent, reverses_direction & (start_side == end_side)
    ).otherwise(are_within_distance(first, second, _LENGTH_TOLERANCE))
    pairs = find_candidate_edge_pairs(outlines, within=["recordid"])
    return (
        pairs.where(intersects)
        .select("recordid", F.lit(True).alias("is_tangled"))
        .distinct()
    )
