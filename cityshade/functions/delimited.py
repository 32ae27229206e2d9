"""Parsing and formatting of delimited lines with a variable number of fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityshade.functions.text import matches

# A field is either fully double-quoted, with embedded quotes escaped by doubling, or contains no double quotes.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^";]*+)'


def split_semicolons(line: Column) -> Column:
    """Split a semicolon-delimited line into values, or return null if its quoting is malformed."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(f"({_FIELD});"))
    return F.when(~line.contains('"'), F.split(line, ";")).when(
        matches(line, f"{_FIELD}(?:;{_FIELD})*+"), F.transform(fields, _unquote)
    )


def to_csv_line(values: Column) -> Column:
    """Join values into a CSV line, quoting only where needed."""
    return F.array_join(F.transform(values, _quote_if_needed), ",")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _quote_if_needed(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(r'[,"\r\n]'), quoted).otherwise(value)
