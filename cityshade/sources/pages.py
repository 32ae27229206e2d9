"""Parse raw responses to paginated API requests.

A response is readable if its status is 200 and its body is a single complete JSON object with a `records` array.
A page may have been requested several times; deduplication keeps the readable response with the lowest `page_id`.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityshade.functions.binding import bind
from cityshade.functions.json_text import (
    as_written,
    parse_json_strict,
    preserve_number_literals,
)
from cityshade.operators.relational import (
    with_non_null_column,
    with_column_evaluated_once,
)
from cityshade.schemas import ENVELOPE_FIELDS, to_ddl
from cityshade.workspace import setting, repartition_if_small

PAGE_KEY = ("run_id", "page_start")
HTTP_OK = 200

_FIELDS_TYPE = "map<string, string>"
_MEMBERS_TYPE = "map<string, variant>"
_ENVELOPE_TYPE = f"struct<{to_ddl(ENVELOPE_FIELDS)}>"
_RECORD_TYPE = f"struct<{to_ddl(ENVELOPE_FIELDS)}, fields {_FIELDS_TYPE}>"


def parse_records(body: Column) -> Column:
    """Parse a response body into records with an envelope and a `fields` string map, or null if it is unreadable.

    Only a body containing a malformed record is reparsed, record by record, to recover the valid ones.
    """

    def parse_with_fallback(record_json: Column) -> Column:
        envelope_only = parse_json_strict(record_json, _ENVELOPE_TYPE).withField(
            "fields", F.lit(None).cast(_FIELDS_TYPE)
        )
        return F.coalesce(parse_json_strict(record_json, _RECORD_TYPE), envelope_only)

    def restore_record_literals(record: Column) -> Column:
        return F.struct(
            *envelope_columns(record),
            restore_number_literals(record["fields"]).alias("fields"),
        )

    return F.transform(
        _parse_records(body, _RECORD_TYPE, parse_with_fallback), restore_record_literals
    )


def parse_envelopes(body: Column) -> Column:
    """Parse only the record envelopes. Faster than `parse_records` because it skips `fields`."""
    envelopes = _parse_records(
        body,
        _ENVELOPE_TYPE,
        lambda record_json: parse_json_strict(record_json, _ENVELOPE_TYPE),
    )
    return F.transform(envelopes, lambda record: F.struct(*envelope_columns(record)))


def parse_members(body: Column) -> Column:
    """Parse each record into a map of JSON keys to VARIANT values. Use `as_written` to recover their original text.

    Must be evaluated inside `allow_duplicate_json_keys`.
    """
    return _parse_records(
        body,
        _MEMBERS_TYPE,
        lambda record_json: parse_json_strict(record_json, _MEMBERS_TYPE),
    )


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow duplicate keys in VARIANT objects, keeping the last value. By default such objects are lost."""
    return setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def envelope_columns(record: Column) -> list[Column]:
    """Return a parsed record's envelope fields as string columns with their original text."""
    return [
        as_written(record[name].cast("string")).alias(name) for name in ENVELOPE_FIELDS
    ]


def restore_number_literals(string_map: Column) -> Column:
    """Restore the original number literals in a parsed string map."""
    return F.transform_values(string_map, lambda _, value: as_written(value))


def parse_readable_responses(
    pages_df: DataFrame, parser: Callable[[Column], Column] = parse_records
) -> DataFrame:
    """Filter to readable responses and replace the body with a parsed `records` array."""
    successful_df = repartition_if_small(
        pages_df.where(F.col("http_status") == HTTP_OK)
    )
    return with_non_null_column(successful_df, "records", parser(F.col("body"))).drop(
        "body", "http_status"
    )


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Keep the response with the lowest `page_id` for each page."""
    response = F.struct(
        *(name for name in responses_df.columns if name not in PAGE_KEY)
    )
    return (
        responses_df.groupBy(*PAGE_KEY)
        .agg(F.min_by(response, "page_id").alias("kept"))
        .select(*PAGE_KEY, "kept.*")
    )


def explode_records(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one row per record, with its position in the page as `record_no`."""
    page_columns = [name for name in responses_df.columns if name != "records"]
    records_df = responses_df.select(
        *page_columns, F.posexplode("records").alias("record_no", "record")
    )
    return records_df.select(*page_columns, "record_no", "record.*")


def extract_page_records(pages_df: DataFrame) -> DataFrame:
    """Parse and deduplicate page responses, returning one row per record."""
    return explode_records(deduplicate_responses(parse_readable_responses(pages_df)))


def count_page_records(pages_df: DataFrame) -> DataFrame:
    """Return the `page_id` and `record_count` of each requested page's first readable response, or nulls if none."""
    record_count = F.when(
        F.col("http_status") == HTTP_OK,
        F.array_size(_parse_records_strict(F.col("body"), "string")),
    )
    return select_page_counts(
        with_column_evaluated_once(
            repartition_if_small(pages_df), "record_count", record_count
        )
    )


def select_page_counts(response_counts_df: DataFrame) -> DataFrame:
    """Like `count_page_records`, for responses with a precomputed `record_count` (null if unreadable)."""
    readable_page_id = F.when(F.isnotnull("record_count"), F.col("page_id"))
    return response_counts_df.groupBy(*PAGE_KEY).agg(
        F.min(readable_page_id).alias("page_id"),
        F.min_by("record_count", readable_page_id).alias("record_count"),
    )


def _parse_records(
    body: Column, record_type: str, fallback_parser: Callable[[Column], Column]
) -> Column:
    def parse_body(text: Column) -> Column:
        return F.coalesce(
            _parse_records_strict(text, record_type),
            F.transform(_parse_records_strict(text, "string"), fallback_parser),
        )

    return bind(preserve_number_literals(body), parse_body)


def _parse_records_strict(body: Column, record_type: str) -> Column:
    return parse_json_strict(body, f"struct<records: array<{record_type}>>")["records"]
