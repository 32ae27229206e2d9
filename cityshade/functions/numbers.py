"""Number parsing, formatting and unit conversion."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityshade.functions.binding import bind
from cityshade.functions.text import matches, word_array

# An ASCII decimal number with optional sign, fraction and exponent.
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. NaN fails too, because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign as `sql_type`, returning null on invalid input or overflow."""
    return F.when(matches(text, "-?[0-9]+"), text.try_cast(sql_type))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number, returning null for anything else, such as `inf` or `1d`."""
    number = text.try_cast("double")
    return F.when(matches(text, DECIMAL) & is_finite(number), number)


def m2_to_km2(area: Column) -> Column:
    """Convert square metres to square kilometres, treating NaN as null."""
    return F.nanvl(area, F.lit(None)) / 1_000_000


def density(count: Column, area: Column) -> Column:
    """Return the count per unit area, or null if the area is null or zero."""
    return F.try_divide(count, area)


def plain_decimal(number: Column) -> Column:
    """Format a finite double as its shortest round-trip decimal, without an exponent or trailing zeros."""
    magnitude = F.abs(number)
    casts_without_exponent = ((magnitude >= 1e-3) & (magnitude < 1e7)) | (
        magnitude == 0
    )
    sign = F.when(number < 0, "-").otherwise("")
    return F.when(
        casts_without_exponent, F.regexp_replace(number.cast("string"), r"\.0$", "")
    ).otherwise(
        F.concat(sign, bind(_shortest_scientific(magnitude), _to_plain_decimal))
    )


def _shortest_scientific(magnitude: Column) -> Column:
    formats = word_array(f"%.{precision}e" for precision in range(18))
    candidates = F.transform(formats, lambda fmt: F.printf(fmt, magnitude))
    return F.get(F.filter(candidates, lambda text: text.cast("double") == magnitude), 0)


def _to_plain_decimal(scientific: Column) -> Column:
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    point_position = F.substring_index(scientific, "e", -1).cast("int") + 1
    return (
        F.when(
            point_position <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_position), digits),
        )
        .when(point_position >= F.length(digits), F.rpad(digits, point_position, "0"))
        .otherwise(F.overlay(digits, F.lit("."), point_position + 1, 0))
    )
