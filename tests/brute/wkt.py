"""Reference implementations for parsing geometry text and serializing it as WKT."""

import re
from decimal import Decimal

from tests.brute.geometry import close_ring, is_point, load_json
from tests.brute.keys import NUMBER_PATTERN

NESTING_DEPTHS = {
    "Point": 0,
    "LineString": 1,
    "MultiPoint": 1,
    "Polygon": 2,
    "MultiLineString": 2,
    "MultiPolygon": 3,
}


def number(value):
    return format(Decimal(repr(float(value))).normalize(), "f")


def write(geom_type, coordinates):
    def format_coordinates(value, depth):
        if depth == 0:
            pair = " ".join(map(number, value))
            return f"({pair})" if geom_type.endswith("Point") else pair
        return (
            "("
            + ", ".join(format_coordinates(child, depth - 1) for child in value)
            + ")"
        )

    return f"{geom_type.upper()} {format_coordinates(coordinates, NESTING_DEPTHS[geom_type])}"


def write_rings(rings):
    if len(rings) < 2:
        return write("Polygon", [close_ring(rings[0])]) if rings else None
    return write("MultiPolygon", [[close_ring(ring)] for ring in rings])


def read_wkt(text):
    wkt_match = re.fullmatch(r"\s*([A-Za-z]+)\s*(\([^\[\]]*\))\s*", text)
    geom_type = wkt_match and next(
        (name for name in NESTING_DEPTHS if name.upper() == wkt_match[1].upper()), None
    )
    if not geom_type:
        return None, None
    body = re.sub(
        rf"({NUMBER_PATTERN})\s+({NUMBER_PATTERN})",
        lambda xy: f'{{"p": [{float(xy[1])}, {float(xy[2])}]}}',
        wkt_match[2],
    )

    def extract_coordinates(value, depth):
        if (
            depth == 0
            and geom_type.endswith("Point")
            and type(value) is list
            and len(value) == 1
        ):
            value = value[0]
        if depth == 0:
            return value["p"] if type(value) is dict else None
        return (
            [extract_coordinates(child, depth - 1) for child in value]
            if type(value) is list
            else None
        )

    return geom_type, extract_coordinates(
        load_json(body.replace("(", "[").replace(")", "]")), NESTING_DEPTHS[geom_type]
    )


def validate_coordinates(geom_type, value, depth, auto_close):
    if depth == 0:
        return value if is_point(value) else None
    children = (
        [
            validate_coordinates(geom_type, child, depth - 1, auto_close)
            for child in value
        ]
        if type(value) is list
        else []
    )
    if not children or None in children:
        return None
    if depth == 1 and geom_type.endswith("Polygon"):
        children = close_ring(children) if auto_close else children
        return children if len(children) >= 4 and children[0] == children[-1] else None
    return (
        None
        if depth == 1 and geom_type.endswith("LineString") and len(children) < 2
        else children
    )


def normalize(text):
    """Return the detected format and normalized WKT of a geometry string."""
    geojson = load_json(text)
    pairs = [entry.split() for entry in (text or "").split(",")]
    ring = [
        [
            float(token) if re.fullmatch(NUMBER_PATTERN, token) else None
            for token in pair
        ]
        for pair in pairs
        if pair
    ]
    parsed_by_format = {
        "wkt": read_wkt(text or ""),
        "geojson": (
            (geojson.get("type"), geojson.get("coordinates"))
            if type(geojson) is dict
            else (None, None)
        ),
        "pairs": ("Polygon", [ring]),
    }
    for format_name, (geom_type, value) in parsed_by_format.items():
        if str(geom_type) in NESTING_DEPTHS and (
            coordinates := validate_coordinates(
                geom_type, value, NESTING_DEPTHS[geom_type], format_name != "wkt"
            )
        ):
            return format_name, write(geom_type, coordinates)
    return "invalid", None
