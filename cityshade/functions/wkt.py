"""Conversion of WKT, GeoJSON and plain coordinate lists to normalised WKT.

The intermediate representation is `struct<format, kind, parts>`. `parts` always nests as parts, point lists,
points and `[x, y]`, so all six geometry types share the same validation and serialisation.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityshade.functions.binding import bind
from cityshade.functions.json_text import parse_json_strict
from cityshade.functions.numbers import DECIMAL, plain_decimal
from cityshade.functions.rings import (
    closed,
    has_valid_points,
    is_closed,
    map_rings,
    coordinate_array_type,
)
from cityshade.functions.text import matches


class _GeometryType(NamedTuple):
    geojson_name: str
    geojson_depth: int
    wkt_body: str


def _list_pattern(element_pattern: str) -> str:
    return rf"\({element_pattern}(?:,{element_pattern})*+\)"


_COORDINATE_PAIR = f"{DECIMAL} {DECIMAL}"
_GEOMETRY_TYPES = {
    "POLYGON": _GeometryType(
        "Polygon", 3, _list_pattern(_list_pattern(_COORDINATE_PAIR))
    ),
    "MULTIPOLYGON": _GeometryType(
        "MultiPolygon", 4, _list_pattern(_list_pattern(_list_pattern(_COORDINATE_PAIR)))
    ),
    "LINESTRING": _GeometryType("LineString", 2, _list_pattern(_COORDINATE_PAIR)),
    "MULTILINESTRING": _GeometryType(
        "MultiLineString", 3, _list_pattern(_list_pattern(_COORDINATE_PAIR))
    ),
    "POINT": _GeometryType("Point", 1, rf"\({_COORDINATE_PAIR}\)"),
    "MULTIPOINT": _GeometryType(
        "MultiPoint",
        2,
        _list_pattern(rf"(?:{_COORDINATE_PAIR}|\({_COORDINATE_PAIR}\))"),
    ),
}


def to_wkt(geom_type: Column, parts: Column) -> Column:
    """Serialise a geometry to WKT, with one space after the geometry type and after each comma."""

    def format_list(elements: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(elements, ", "), F.lit(")"))

    def format_points(points: Column) -> Column:
        pairs = F.transform(
            points, lambda point: F.array_join(F.transform(point, plain_decimal), " ")
        )
        elements = F.when(
            geom_type == "MULTIPOINT",
            F.transform(pairs, lambda pair: format_list(F.array(pair))),
        ).otherwise(pairs)
        return format_list(elements)

    def format_body(point_lists: Column) -> Column:
        return (
            F.when(
                geom_type == "MULTIPOLYGON",
                format_list(F.transform(point_lists, format_list)),
            )
            .when(
                geom_type.isin("POINT", "MULTIPOINT", "LINESTRING"),
                F.get(F.flatten(point_lists), 0),
            )
            .otherwise(format_list(F.flatten(point_lists)))
        )

    return F.concat(
        geom_type, F.lit(" "), bind(map_rings(parts, format_points), format_body)
    )


def polygons_to_wkt(parts: Column) -> Column:
    """Serialise one part as a POLYGON and several as a MULTIPOLYGON, or return null if there are none."""
    part_count = F.array_size(parts)
    return to_wkt(
        F.when(part_count == 1, "POLYGON").when(part_count > 1, "MULTIPOLYGON"), parts
    )


def rings_to_wkt(rings: Column) -> Column:
    """Serialise rings to WKT, closing each ring and treating it as a separate polygon."""
    return bind(F.transform(rings, lambda ring: F.array(closed(ring))), polygons_to_wkt)


def normalized_geometry(text: Column) -> Column:
    """Normalise geometry text to `struct<format, wkt>`, where the input format is `wkt`, `geojson` or `pairs`.

    Returns null unless the text is a non-empty, finite, 2D point, line, polygon or multipart equivalent.
    """
    geometry = (
        F.when(text.rlike(r"\A\s*+[A-Za-z]"), _parse_wkt(text))
        .when(text.rlike(r"\A\s*+\{"), _parse_geojson(text))
        .otherwise(_parse_coordinate_pairs(text))
    )

    def serialise_if_valid(parsed: Column) -> Column:
        geom_type, parts = parsed["kind"], parsed["parts"]
        result = F.struct(
            parsed["format"].alias("format"), to_wkt(geom_type, parts).alias("wkt")
        )
        return F.when(_is_well_formed(geom_type, parts), result)

    return bind(geometry, serialise_if_valid)


def _geometry_struct(text_format: str, geom_type: Column, parts: Column) -> Column:
    return F.struct(
        F.lit(text_format).alias("format"),
        geom_type.alias("kind"),
        parts.alias("parts"),
    )


def _is_well_formed(geom_type: Column, parts: Column) -> Column:
    def is_valid_for_type(points: Column) -> Column:
        point_count = F.array_size(points)
        return (
            F.when(
                geom_type.endswith("POLYGON"), (point_count >= 4) & is_closed(points)
            )
            .when(geom_type.endswith("LINESTRING"), point_count >= 2)
            .otherwise(point_count >= 1)
        )

    def is_valid_part(part: Column) -> Column:
        return (F.array_size(part) > 0) & F.forall(
            part, lambda line: has_valid_points(line) & is_valid_for_type(line)
        )

    return (F.array_size(parts) > 0) & F.forall(parts, is_valid_part)


def _normalise_whitespace(text: Column) -> Column:
    """Collapse whitespace between coordinates to a single space and remove it around punctuation."""
    return F.regexp_replace(
        F.trim(F.regexp_replace(text, r"\s++", " ")), r" (?=[(),])|(?<=[(),]) ", ""
    )


def _parse_points(pairs: Column) -> Column:
    return F.transform(
        F.split(pairs, ","),
        lambda pair: F.split(pair, " ").cast(coordinate_array_type(1)),
    )


def _parse_wkt(text: Column) -> Column:
    wkt_pattern = "|".join(
        f"(?i:{name}){spec.wkt_body}" for name, spec in _GEOMETRY_TYPES.items()
    )

    def parse_geometry(normalised: Column) -> Column:
        geom_type = F.upper(F.substring_index(normalised, "(", 1))
        body = F.btrim(F.substr(normalised, F.instr(normalised, "(")), F.lit("()"))
        body = F.when(geom_type == "MULTIPOINT", F.translate(body, "()", "")).otherwise(
            body
        )
        parts = F.transform(
            F.split(body, r"\)\),\(\("),
            lambda part: F.transform(F.split(part, r"\),\("), _parse_points),
        )
        return F.when(
            matches(normalised, wkt_pattern), _geometry_struct("wkt", geom_type, parts)
        )

    return bind(_normalise_whitespace(text), parse_geometry)


def _parse_geojson(text: Column) -> Column:
    def parse_parts_at_depth(geom_type: Column, depth: int) -> Column:
        parts = parse_json_strict(
            text, f"struct<coordinates: {coordinate_array_type(depth)}>"
        )["coordinates"]
        for _ in range(depth, 4):
            parts = F.array(parts)
        return F.when(
            geom_type.isin(
                [
                    spec.geojson_name
                    for spec in _GEOMETRY_TYPES.values()
                    if spec.geojson_depth == depth
                ]
            ),
            parts,
        )

    def parse_geometry(geom_type: Column) -> Column:
        parts = F.coalesce(
            *(parse_parts_at_depth(geom_type, depth) for depth in range(1, 5))
        )
        parts = map_rings(
            parts,
            lambda points: F.when(
                geom_type.endswith("Polygon"), closed(points)
            ).otherwise(points),
        )
        return _geometry_struct("geojson", F.upper(geom_type), parts)

    return bind(F.get_json_object(text, "$.type"), parse_geometry)


def _parse_coordinate_pairs(text: Column) -> Column:
    def parse_geometry(pairs: Column) -> Column:
        parts = F.array(F.transform(F.array(_parse_points(pairs)), closed))
        return F.when(
            matches(pairs, f"{_COORDINATE_PAIR}(?:,{_COORDINATE_PAIR})*+"),
            _geometry_struct("pairs", F.lit("POLYGON"), parts),
        )

    return bind(
        F.array_join(
            F.array_remove(F.split(_normalise_whitespace(text), ","), ""), ","
        ),
        parse_geometry,
    )
