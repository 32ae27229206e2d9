"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityshade.functions.binding import bind
from cityshade.functions.numbers import DECIMAL

_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}

# Spark's parsers reformat all numbers except plain integers. To preserve those literals, they are encoded as
# strings prefixed with this sentinel, a Unicode noncharacter reserved for internal use.
_NUMBER_SENTINEL = "\ufdd0"
_LOSSY_NUMBER = r"(?:-?+(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|-0|NaN|-?+Infinity)(?=\s*+[,\]}])"
_UP_TO_LOSSY_NUMBER = rf'\G((?:{_JSON_STRING}|[^"\w.+-]++|(?!{_LOSSY_NUMBER})[\w.+-]++)*+)({_LOSSY_NUMBER})'


def preserve_number_literals(text: Column) -> Column:
    """Encode number literals in JSON text so that `as_written` can restore them exactly after parsing."""
    return F.regexp_replace(text, _UP_TO_LOSSY_NUMBER, f'$1"{_NUMBER_SENTINEL}$2"')


def as_written(value: Column) -> Column:
    """Undo `preserve_number_literals` in a parsed string that holds either a single number or nested JSON."""
    return (
        F.when(~value.contains(_NUMBER_SENTINEL), value)
        .when(value.startswith(_NUMBER_SENTINEL), F.substr(value, F.lit(2)))
        .otherwise(F.regexp_replace(value, f'"{_NUMBER_SENTINEL}([^"]*+)"', "$1"))
    )


def parse_json_strict(text: Column, sql_type: str) -> Column:
    """Parse text as exactly one JSON value of the given type, or return null.

    `from_json` alone ignores trailing content and returns partial results on a schema mismatch. Wrapping the text
    in an envelope detects both: the envelope must parse through to its end marker with no corrupt record.
    """
    wrapped_text = F.concat(F.lit('{"content":['), text, F.lit('],"ended":true}'))
    envelope = F.from_json(
        wrapped_text,
        f"content array<{sql_type}>, ended boolean, broken string",
        _OPTIONS,
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        content = parsed["content"]
        return F.when(
            parsed["ended"] & F.isnull(parsed["broken"]) & (F.array_size(content) == 1),
            F.get(content, 0),
        )

    return bind(envelope, unwrap_if_valid)


def blank_string_literals(text: Column) -> Column:
    """Empty every JSON string literal so that quoted brackets and digits are not mistaken for JSON tokens."""
    return F.regexp_replace(text, _JSON_STRING, '""')


def number_count(text: Column) -> Column:
    """Count the unquoted numbers in JSON text at any nesting depth."""
    return F.regexp_count(blank_string_literals(text), F.lit(DECIMAL))


def parse_geojson_fields(geojson: Column) -> Column:
    """Parse a GeoJSON object into `struct<type, coordinates>`, keeping coordinates of any depth as JSON text."""

    def stringify_fields(geometry: Column) -> Column:
        coordinates = geometry["coordinates"]
        text = F.when(
            ~F.is_variant_null(coordinates), bind(F.to_json(coordinates), as_written)
        )
        return F.struct(
            as_written(geometry["type"]).alias("type"), text.alias("coordinates")
        )

    return bind(
        parse_json_strict(
            preserve_number_literals(geojson),
            "struct<type: string, coordinates: variant>",
        ),
        stringify_fields,
    )
