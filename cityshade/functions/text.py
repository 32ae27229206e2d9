"""Free-text cleaning and normalisation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def word_array(words: Iterable[str]) -> Column:
    """Build a constant array of words without spaces. Unlike `lit` on a list, this sends them all in one JVM call."""
    return F.split(F.lit(" ".join(words)), " ")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def stripped(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only removes plain spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def normalise_category(text: Column) -> Column:
    """Trim and lowercase a manually entered category, returning null if the result is empty."""
    return empty_as_null(F.lower(F.trim(text)))


def facet(text: Column) -> Column:
    """Normalise a category for use as a grouping key, replacing null with `(none)`."""
    return F.coalesce(normalise_category(text), F.lit("(none)"))


def header_name(text: Column) -> Column:
    """Normalise a column name for publishing: strip it and replace the remaining spaces with underscores."""
    return F.translate(stripped(text), " ", "_")


def title_case(text: Column) -> Column:
    """Capitalise every sequence of letters, including those after a hyphen, apostrophe or digit."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(
        F.transform(
            tokens,
            lambda token: F.when(token.rlike(r"\p{L}"), F.initcap(token)).otherwise(
                token
            ),
        ),
        "",
    )
