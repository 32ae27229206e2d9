"""Clean and validate rows before loading them into a keyed table, since Parquet does not enforce key constraints."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.districts import district_from_any
from cityshade.functions.wkt import normalized_geometry
from cityshade.operators.columns import nullify_empty_strings, get_published_types
from cityshade.operators.districts import DISTRICT_COLUMN
from cityshade.operators.relational import union_batches, with_column_evaluated_once
from cityshade.schemas import MAX_TEXT_LENGTH, TEXT_TYPE

_CLEANERS = {
    DISTRICT_COLUMN: district_from_any,
    "geometry": lambda text: normalized_geometry(text)["wkt"],
}


class TableValidationResult(NamedTuple):
    """The result of validating a table."""

    rows_read: int
    rows_dropped: int
    is_loadable: bool


def with_clean_values(df: DataFrame) -> DataFrame:
    """Normalise the district and geometry columns, if present. `is_usable` is false if either fails to normalise."""
    is_usable = F.lit(True)
    for name, clean in _CLEANERS.items():
        if name in df.columns:
            df = with_column_evaluated_once(df, name, clean(F.col(name)))
            is_usable &= F.isnotnull(name)
    return nullify_empty_strings(df).withColumn("is_usable", is_usable)


def filter_usable_rows(cleaned_df: DataFrame) -> DataFrame:
    """Keep the rows flagged `is_usable` and drop the flag."""
    return cleaned_df.where("is_usable").drop("is_usable")


def validate_table(cleaned_df: DataFrame, key: str) -> TableValidationResult:
    """Count the rows and check that usable rows have unique, non-null keys and no text over the length limit."""
    is_usable = F.col("is_usable")
    key_counts_df = cleaned_df.groupBy(key).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_usable).alias("usable_count"),
        F.count_if(
            is_usable
            & (F.isnull(key) | _exceeds_max_text_length(filter_usable_rows(cleaned_df)))
        ).alias("faulty_count"),
    )
    totals_df = key_counts_df.selectExpr(
        "zeroifnull(sum(row_count))",
        "zeroifnull(sum(row_count - usable_count))",
        "count_if(usable_count > 1 OR faulty_count > 0) = 0",
    )
    return TableValidationResult(*totals_df.first())


def find_rejected_batches(
    df: DataFrame, key: str, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the `batch_id` and rejection `reason` of each batch that cannot be loaded in full.

    A key conflicts if it appears in `existing_df` or in an earlier batch, even a rejected one.
    No batch's result therefore depends on another's, so all batches are validated at once.
    """
    batch_keys_df = df.groupBy("batch_id", key).agg(
        F.count("*").alias("copies"),
        F.bool_or(_exceeds_max_text_length(df)).alias("has_long_text"),
    )
    key_dfs = [batch_keys_df.select(key, "batch_id")] + (
        [] if existing_df is None else [existing_df.select(key)]
    )
    first_batch = F.when(F.every(F.isnotnull("batch_id")), F.min("batch_id"))
    key_owners_df = (
        union_batches(key_dfs).groupBy(key).agg(first_batch.alias("batch_id"))
    )
    owned_key_counts_df = key_owners_df.groupBy("batch_id").agg(
        F.count("*").alias("owned_keys")
    )
    batch_stats_df = batch_keys_df.groupBy("batch_id").agg(
        F.count("*").alias("offered_keys"),
        F.when(F.bool_or(F.isnull(key)), "missing_key")
        .when(F.bool_or("has_long_text"), "text_too_long")
        .when(F.max("copies") > 1, "repeated_key")
        .alias("fault"),
    )
    reason = F.coalesce(
        "fault", F.when(F.zeroifnull("owned_keys") < F.col("offered_keys"), "key_taken")
    )
    return (
        batch_stats_df.join(owned_key_counts_df, "batch_id", "left")
        .select("batch_id", reason.alias("reason"))
        .dropna()
    )


def _exceeds_max_text_length(df: DataFrame) -> Column:
    text_columns = [
        df[name].cast("string")
        for name, sql_type in get_published_types(df).items()
        if sql_type == TEXT_TYPE
    ]
    return (
        F.greatest(F.lit(0), F.lit(0), *map(F.length, text_columns)) > MAX_TEXT_LENGTH
    )
