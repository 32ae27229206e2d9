"""Flatten paginated records whose schema is not known in advance.

Each record is parsed as a VARIANT and converted to a list of entries with dotted names. Nested objects are expanded a
few levels per pass until none remain, so there is no depth limit and no schema inference.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.binding import bind
from cityshade.functions.json_text import as_written
from cityshade.operators.relational import (
    with_non_null_column,
    with_column_evaluated_once,
)
from cityshade.sources import pages
from cityshade.workspace import materialize, repartition_if_small

# The members of portal records are two levels deep, so one pass is usually enough.
LEVELS_PER_PASS = 2


def flatten_paged_records(responses: DataFrame) -> DataFrame:
    """Return one row per paginated record that has a `datasetid`, with its leaves as `entries`; see `flatten_entries`."""
    deduplicated = pages.deduplicate_responses(
        pages.parse_readable_responses(responses, pages.parse_members)
    )
    records = repartition_if_small(deduplicated).select(
        F.explode("records").alias("members")
    )
    valid_records = with_non_null_column(
        records, "datasetid", as_written(F.col("members")["datasetid"].cast("string"))
    )
    with pages.allow_duplicate_json_keys(responses.sparkSession):
        return flatten_entries(
            valid_records.select("datasetid", F.map_entries("members").alias("entries"))
        )


def flatten_entries(
    records: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Flatten each row's `entries`, pairs of a `key` and a VARIANT `value`, into leaf entries.

    A leaf has a dotted `name`, a `text` that is null for JSON null, and an `is_list` flag. Lists are kept as JSON text.
    For duplicate keys, the last value is kept. A literal key `a.b` collides with a key `b` nested under `a`, and only
    one of them is kept.
    """
    root_entries = F.transform(
        F.reverse("entries"),
        lambda member: _build_entry(member["key"], member["value"]),
    )
    flat_records = _flatten_recursively(
        records.withColumn("entries", root_entries), materialize_fn
    )
    unique_entries = F.filter(
        "entries", lambda entry, i: F.array_position("names", entry["name"]) == i + 1
    )
    return (
        with_column_evaluated_once(flat_records, "names", F.col("entries.name"))
        .withColumn("entries", unique_entries)
        .select(*records.columns)
    )


def build_column_report(flat_records: DataFrame) -> DataFrame:
    """Report the total, non-null and list-valued record counts for each dataset and column."""
    totals = flat_records.groupBy("datasetid").agg(F.count("*").alias("total_rows"))
    column_counts = (
        flat_records.select("datasetid", F.inline("entries"))
        .groupBy("datasetid", F.col("name").alias("column_name"))
        .agg(
            F.count("text").alias("filled_rows"),
            F.count_if("is_list").alias("list_rows"),
        )
    )
    report = column_counts.join(totals, "datasetid")
    return report.select(
        "datasetid", "column_name", "total_rows", "filled_rows", "list_rows"
    )


def entries_to_field_map(flat_records: DataFrame) -> DataFrame:
    """Convert each flattened record's entries to a `fields` map from name to text."""
    return flat_records.select(
        "datasetid", F.map_from_arrays("entries.name", "entries.text").alias("fields")
    )


def _flatten_recursively(
    records: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    entries = F.col("entries")
    for _ in range(LEVELS_PER_PASS):
        entries = F.flatten(F.transform(entries, _expand_entry))
    is_nested = F.exists("entries", lambda entry: F.isnotnull(entry["members"]))
    expanded = materialize_fn(
        records.withColumn("entries", entries).withColumn("is_nested", is_nested)
    )
    nested_records = expanded.where("is_nested")
    flat_records = expanded.where("NOT is_nested")
    return (
        flat_records
        if nested_records.isEmpty()
        else flat_records.union(_flatten_recursively(nested_records, materialize_fn))
    )


def _expand_entry(entry: Column) -> Column:
    def build_child_entry(member: Column) -> Column:
        return _build_entry(
            F.concat_ws(".", entry["name"], member["key"]), member["value"]
        )

    return F.coalesce(
        F.transform(F.map_entries(entry["members"]), build_child_entry), F.array(entry)
    )


def _build_entry(name: Column, value: Column) -> Column:
    """Build an entry struct. Objects keep their `members` until expanded; other values are converted to text."""

    def build_struct(members: Column) -> Column:
        text = F.when(F.isnull(members), bind(value.cast("string"), as_written))
        is_list = F.isnotnull(value.try_cast("array<variant>"))
        return F.struct(
            name.alias("name"),
            text.alias("text"),
            is_list.alias("is_list"),
            members.alias("members"),
        )

    return bind(value.try_cast("map<string, variant>"), build_struct)
