"""Data quality reports for the raw tables, including the rows that the indicators reject."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.districts import (
    district_from_any,
    district_from_label,
    district_from_postcode,
)
from cityshade.functions.rings import valid_rings
from cityshade.operators.districts import DISTRICT_COLUMN
from cityshade.operators.relational import (
    with_non_null_column,
    union_batches,
    with_column_evaluated_once,
)

MAX_DISPLAY_LENGTH = 100
PREVIEW_ROWS = 3


class ValidationRules(NamedTuple):
    """Row-level validation rules that an indicator applies to a raw table."""

    row_id: str
    district_column: str | None = None
    district_rule: Callable[[Column], Column] | None = None
    needs_geometry: bool = False


VALIDATION_RULES = {
    "raw_trees": ValidationRules("idbase", "arrondissement", district_from_label),
    "raw_green_spaces": ValidationRules(
        "recordid", "adresse_codepostal", district_from_postcode, needs_geometry=True
    ),
    "raw_cooling_spaces": ValidationRules(
        "recordid", "arrondissement", district_from_any
    ),
    "raw_air_quality": ValidationRules("recordid"),
    "raw_arrondissements": ValidationRules("recordid", needs_geometry=True),
}

EXPECTED_PRIMARY_KEYS = {
    "raw_trees": "idbase",
    "raw_green_spaces": "nsq_espace_vert",
    "raw_cooling_spaces": "identifiant",
    "raw_air_quality": "annee",
    "raw_shapes": "shape_id",
}


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find null or duplicate primary keys, with the total and distinct row counts for each."""

    def hash_rows(table_name: str, df: DataFrame) -> DataFrame:
        # Hash each row so that only the key and digest are shuffled.
        digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
        return df.select(
            F.col(EXPECTED_PRIMARY_KEYS[table_name]).cast("bigint").alias("key_value"),
            digest.alias("digest"),
        )

    violation = F.when(F.isnull("key_value"), "missing").when(
        F.sum("count") > 1, "repeated"
    )
    return (
        _union_table_reports(tables, hash_rows)
        .groupBy("table_name", "key_value", "digest")
        .count()
        .groupBy("table_name", "key_value")
        .agg(
            violation.alias("violation"),
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
        )
        .where(F.isnotnull("violation"))
    )


def rejected_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every row that an indicator rejects, with the reason and the truncated invalid value."""

    def select_rejected(table_name: str, df: DataFrame) -> DataFrame:
        rules = VALIDATION_RULES[table_name]
        bad_value = F.col("geom_coordinates") if rules.needs_geometry else F.lit(None)
        if rules.district_column:
            bad_value = F.when(
                F.col("reason").endswith("_key"), F.col(rules.district_column)
            ).otherwise(bad_value)
        return with_non_null_column(df, "reason", _rejection_reason(rules)).select(
            F.col(rules.row_id).cast("string").alias("row_id"),
            "reason",
            F.substring(bad_value, 1, MAX_DISPLAY_LENGTH).alias("bad_value"),
        )

    return _union_table_reports(tables, select_rejected)


def count_district_spellings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows for each raw district spelling in each table, alongside its normalised value."""

    def count_spellings(table_name: str, df: DataFrame) -> DataFrame:
        rules = VALIDATION_RULES[table_name]
        counts = df.groupBy(F.col(rules.district_column).alias("raw_key")).agg(
            F.count("*").alias("row_count")
        )
        return counts.dropna().select(
            "raw_key",
            rules.district_rule(F.col("raw_key")).alias(DISTRICT_COLUMN),
            "row_count",
        )

    return _union_table_reports(
        {
            table_name: df
            for table_name, df in tables.items()
            if VALIDATION_RULES[table_name].district_column
        },
        count_spellings,
    )


def count_rows_by_stage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows read, the rows with a valid district and the rows accepted by the indicator for each table."""

    def count_rows(table_name: str, df: DataFrame) -> DataFrame:
        return with_column_evaluated_once(
            df, "reason", _rejection_reason(VALIDATION_RULES[table_name])
        ).selectExpr(
            "count(*) AS rows_read",
            "count(*) - count_if(endswith(reason, '_key')) AS rows_valid_key",
            "count_if(reason IS NULL) AS rows_accepted",
        )

    return _union_table_reports(tables, count_rows)


def build_previews(
    tables: Mapping[str, DataFrame], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `num_rows` rows of each table, ordered by id and serialised as JSON."""

    def build_preview(table_name: str, df: DataFrame) -> DataFrame:
        row_id = F.col(VALIDATION_RULES[table_name].row_id)
        row_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        sorted_rows = F.sort_array(
            F.collect_list(F.struct(row_id.alias("id"), row_json.alias("json")))
        )
        first_rows = (
            df.orderBy(row_id)
            .limit(num_rows)
            .select(F.posexplode(sorted_rows).alias("position", "row"))
        )
        return first_rows.selectExpr(
            "position + 1 AS row_no", "string(row.id) AS row_id", "row.json AS row_json"
        )

    return _union_table_reports(tables, build_preview)


def _union_table_reports(
    tables: Mapping[str, DataFrame], build_report: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    return union_batches(
        build_report(table_name, df).select(F.lit(table_name).alias("table_name"), "*")
        for table_name, df in tables.items()
    )


def _rejection_reason(rules: ValidationRules) -> Column:
    """Return a row's rejection reason, or null if valid. Geometry is parsed only if the district check passes."""
    reason = F.lit(None).cast("string")
    if rules.needs_geometry:
        coordinates = F.col("geom_coordinates")
        has_no_ring = F.array_size(valid_rings(coordinates)) == 0
        reason = F.when(coordinates.isNull(), "missing_geometry").when(
            has_no_ring, "invalid_geometry"
        )
    if rules.district_column:
        key = F.col(rules.district_column)
        has_no_district = F.isnull(rules.district_rule(key))
        reason = (
            F.when(key.isNull(), "missing_key")
            .when(has_no_district, "invalid_key")
            .otherwise(reason)
        )
    return reason
