"""Parse raw bulk exports, stored as a table of numbered, semicolon-delimited lines.

Line 0 of a run is its header; a run without a valid header is treated as having no export. Each export has its own
schema, so lines are split into arrays of values and joined to their header.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.delimited import split_semicolons
from cityshade.functions.text import BYTE_ORDER_MARK, empty_as_null
from cityshade.operators.lookup import LookupTable
from cityshade.operators.relational import (
    with_non_null_column,
    with_column_evaluated_once,
)


def extract_export_headers(lines_df: DataFrame) -> DataFrame:
    """Return `run_id` and `header`, the array of raw column names, for each run that has an export."""
    header_lines_df = _non_empty_lines(lines_df.where("line_no = 0"))
    return with_non_null_column(
        header_lines_df, "header", split_semicolons(F.col("line_text"))
    ).select("run_id", "header")


def with_column_names(
    headers_df: DataFrame, clean_name: Callable[[Column], Column]
) -> DataFrame:
    """Add each header's distinct cleaned `names` and the zero-based `positions` of their first occurrences."""
    cleaned_names = F.col("cleaned")
    return (
        headers_df.withColumn("cleaned", F.transform("header", clean_name))
        .withColumn("names", F.array_distinct(cleaned_names))
        .withColumn(
            "positions",
            F.transform(
                "names",
                lambda name: F.array_position(cleaned_names, name).cast("int") - 1,
            ),
        )
        .drop("cleaned")
    )


def validate_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Join non-empty lines to their run's header, adding the parsed `values` and a `problem` column.

    `problem` is `broken_quoting`, `too_many_fields`, or null for a well-formed line.
    """
    # Trim lines after the join, so that hot key detection does not have to scan the line text.
    joined_df = _non_empty_lines(
        LookupTable(headers_df, "run_id").attach(
            lines_df.where("line_no >= 0"), spread_by=["line_no"]
        )
    )
    error_reason = F.when(F.isnull("values"), "broken_quoting").when(
        F.array_size("values") > F.array_size("header"), "too_many_fields"
    )
    return with_column_evaluated_once(
        joined_df, "values", split_semicolons(F.col("line_text"))
    ).withColumn("problem", error_reason)


def is_data_line() -> Column:
    """Return a predicate on validated lines that matches well-formed, non-header lines."""
    return F.isnull("problem") & (F.col("line_no") > 0)


def line_fields() -> Column:
    """Map the names from `with_column_names` to a validated line's values. Empty and missing values are null."""
    values = F.transform(
        "positions", lambda position: empty_as_null(F.get("values", position))
    )
    return F.map_from_arrays("names", values)


def count_data_lines(validated_df: DataFrame) -> DataFrame:
    """Count each export's data lines as `line_count`, which is 0 for a header-only export."""
    return validated_df.groupBy("run_id").agg(
        F.count_if(is_data_line()).alias("line_count")
    )


def get_malformed_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation and should be quarantined."""
    return validated_df.where(F.isnotnull("problem")).select(
        "run_id", "line_no", "problem", "line_text"
    )


def _non_empty_lines(lines_df: DataFrame) -> DataFrame:
    text = F.col("line_text")
    bom_length = ((F.col("line_no") == 0) & text.startswith(BYTE_ORDER_MARK)).cast(
        "int"
    )
    cr_length = text.endswith("\r").cast("int")
    trimmed_text = F.substring(
        text, bom_length + 1, F.length(text) - bom_length - cr_length
    )
    return with_column_evaluated_once(lines_df, "line_text", trimmed_text).where(
        text != ""
    )
