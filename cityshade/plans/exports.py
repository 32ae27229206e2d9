"""Parsing, schema inference and schema drift handling for bulk exports."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.delimited import to_csv_line
from cityshade.functions.numbers import DECIMAL
from cityshade.functions.text import header_name, matches
from cityshade.operators.relational import union_batches
from cityshade.operators.sequences import Sequences, max_before, min_after, sum_before
from cityshade.schemas import (
    GEOMETRY_COLUMNS,
    REQUIRED_FIELDS,
    MAX_TEXT_LENGTH,
    TEXT_TYPE,
)
from cityshade.sinks.datasets import StoredTable
from cityshade.sources import exports
from cityshade.workspace import materialize

# Exports store coordinates inside a GeoJSON column.
_EXPORT_COLUMN_NAMES = {"geom_coordinates": "geom"}

# SQL storage type for each inferred type.
SQL_TYPES = {
    "geometry": "string",
    "integer": "bigint",
    "float": "double",
    TEXT_TYPE: TEXT_TYPE,
}

# Sort order of a dataset's loads. An existing table is treated as the first load.
_LOAD_ORDER = ("is_export", "started_at", "run_id")


def normalize_csv_lines(validated_lines: DataFrame) -> DataFrame:
    """Rewrite `line_text` as comma-separated values, padded to the header's width.

    Headers are rewritten too. Lines with a `problem` are left unchanged.
    """
    padding = F.array_repeat(F.lit(""), F.array_size("header") - F.array_size("values"))
    line = F.when(
        F.isnull("problem"), to_csv_line(F.concat("values", padding))
    ).otherwise(F.col("line_text"))
    return validated_lines.select(
        "run_id", "line_no", "problem", line.alias("line_text")
    )


def parse_run_headers(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the headers of known runs, with normalized column names and the columns of `runs`."""
    return exports.with_column_names(
        exports.extract_export_headers(lines), header_name
    ).join(runs, "run_id")


def build_header_report(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each export's normalized column names, its missing required columns, and whether it is `accepted`."""
    return (
        exports.extract_export_headers(lines)
        .join(runs, "run_id")
        .select(
            "run_id",
            "datasetid",
            F.transform("header", header_name).alias("column_names"),
        )
        .withColumn(
            "missing_columns", F.array_except(_required_columns(), "column_names")
        )
        .withColumn("accepted", F.array_size("missing_columns") == 0)
    )


def parse_export_lines(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse the well-formed lines of known runs into a `fields` map keyed by normalized column name.

    Headers are kept as rows with all-null fields, so that empty columns and empty exports are not lost.
    """
    validated_lines = exports.validate_lines(
        lines,
        parse_run_headers(runs.select("run_id", "datasetid", "started_at"), lines),
    )
    well_formed_lines = validated_lines.where(F.isnull("problem")).withColumn(
        "values", F.when(F.col("line_no") > 0, F.col("values"))
    )
    return well_formed_lines.select(
        "run_id",
        "datasetid",
        "started_at",
        "line_no",
        exports.line_fields().alias("fields"),
    )


def column_types(parsed_lines: DataFrame, *group_columns: str) -> DataFrame:
    """Infer the narrowest type that fits every value of each column, per group of parsed lines."""
    cells = parsed_lines.select(
        *group_columns,
        "line_no",
        F.explode_outer("fields").alias("column_name", "value")
    )
    value = F.col("value")
    is_integer = F.when(
        matches(value, "[+-]?[0-9]+"), F.isnotnull(value.try_cast("bigint"))
    )
    value_count = F.count(value)
    column_type = (
        F.when(F.col("column_name").isin(*GEOMETRY_COLUMNS), "geometry")
        .when((value_count > 0) & (F.count_if(is_integer) == value_count), "integer")
        .when(F.count_if(matches(value, DECIMAL)) == value_count, "float")
        .otherwise(TEXT_TYPE)
    )
    return cells.groupBy(*group_columns, "column_name").agg(
        column_type.alias("column_type"),
        value_count.alias("value_count"),
        F.zeroifnull(F.max(F.length(value))).alias("max_length"),
        F.count_if(F.col("line_no") > 0).alias("row_count"),
    )


def build_schema_drift_log(
    parsed_lines: DataFrame, stored_tables: Sequence[StoredTable]
) -> DataFrame:
    """Compute the outcome of loading each dataset's exports in chronological order.

    A change in the set of column names recreates the table with string columns. See `_with_load_outcome` for the
    outcome columns.
    """
    loads = parsed_lines.groupBy("run_id", "datasetid", "started_at").agg(
        F.count_if(F.col("line_no") > 0).alias("row_count"),
        F.max(F.when(F.col("line_no") == 0, F.map_keys("fields"))).alias("names"),
    )
    string_types = F.map_from_arrays(
        "names", F.array_repeat(F.lit("string"), F.array_size("names"))
    )
    history = _build_load_history(
        loads.withColumn("types", string_types).drop("names"), stored_tables
    )
    added = _added_columns("names", "previous.names")
    removed = _added_columns("previous.names", "names")
    return _with_load_outcome(history, _schema_drift_action()).withColumns(
        {"added_columns": added, "removed_columns": removed}
    )


def infer_load_schemas(parsed_lines: DataFrame) -> DataFrame:
    """Return each export's `row_count`, inferred SQL `types`, non-empty columns (`filled`) and `is_refused` flag."""
    columns = column_types(parsed_lines, "run_id", "datasetid", "started_at")
    is_too_long = (F.col("column_type") != "geometry") & (
        F.col("max_length") > MAX_TEXT_LENGTH
    )
    typed_columns = columns.withColumn("is_too_long", is_too_long).replace(
        SQL_TYPES, subset="column_type"
    )
    loads = typed_columns.groupBy("run_id", "datasetid", "started_at").agg(
        F.max("row_count").alias("row_count"),
        F.map_from_entries(
            F.collect_list(F.struct("column_name", "column_type"))
        ).alias("types"),
        F.collect_list(F.when(F.col("value_count") > 0, F.col("column_name"))).alias(
            "filled"
        ),
        F.some("is_too_long").alias("is_refused"),
    )
    has_missing_columns = (
        F.array_size(F.array_except(_required_columns(), F.map_keys("types"))) > 0
    )
    return loads.withColumn("is_refused", F.col("is_refused") | has_missing_columns)


def build_typed_load_log(
    loads: DataFrame, stored_tables: Sequence[StoredTable]
) -> DataFrame:
    """Build a load log like `build_schema_drift_log` from the output of `infer_load_schemas`.

    An export is appended only if its values are compatible with the table's types. Neither a rejected export nor a
    type mismatch changes the table's schema, so loads do not have to be evaluated sequentially.
    """
    created_schema = F.when(
        _schema_drift_action() != "append",
        F.struct(*_LOAD_ORDER, F.map_entries("types").alias("columns")),
    )
    history = _build_load_history(
        loads.where("NOT is_refused"), stored_tables
    ).with_running(founder=max_before(created_schema))

    def has_type_mismatch(column: Column) -> Column:
        source_type = F.col("types")[column["key"]]
        target_type = column["value"]
        is_populated_numeric = target_type.isin("bigint", "double") & F.array_contains(
            "filled", column["key"]
        )
        return (
            is_populated_numeric
            & (source_type != target_type)
            & (source_type != "bigint")
        )

    mismatched_columns = F.sort_array(
        F.filter("founder.columns", has_type_mismatch)["key"]
    )
    mismatched_columns = F.when(
        _schema_drift_action() == "append", mismatched_columns
    ).otherwise(F.array())
    action = F.when(F.array_size(mismatched_columns) > 0, "misfit").otherwise(
        _schema_drift_action()
    )
    classified_loads = history.rows.withColumns(
        {"verdict": action, "misfit_columns": mismatched_columns}
    ).drop("previous", "founder")
    rejection_columns = {
        "is_export": F.lit(True),
        "verdict": F.lit("refused"),
        "misfit_columns": F.array(),
    }
    all_loads = materialize(
        union_batches(
            [classified_loads, loads.where("is_refused").withColumns(rejection_columns)]
        )
    )
    return _with_load_outcome(
        Sequences.of(all_loads, "datasetid", _LOAD_ORDER), F.col("verdict")
    )


def _build_load_history(
    loads: DataFrame, stored_tables: Sequence[StoredTable]
) -> Sequences:
    """Order each dataset's stored table and loads, adding each one's column `names` and those of the `previous` one."""
    tables_json = json.dumps([table._asdict() for table in stored_tables])
    tables = F.from_json(
        F.lit(tables_json),
        "array<struct<datasetid string, types map<string, string>, row_count bigint>>",
    )
    initial_loads = (
        loads.sparkSession.range(1, numPartitions=1)
        .select(F.explode(tables).alias("own"))
        .select("own.*")
    )
    all_loads = union_batches(
        [
            loads.withColumn("is_export", F.lit(True)),
            initial_loads.withColumn("is_export", F.lit(False)),
        ]
    )
    history = Sequences.of(
        all_loads.withColumn("names", F.map_keys("types")), "datasetid", _LOAD_ORDER
    )
    return history.with_running(previous=max_before(F.struct(*_LOAD_ORDER, "names")))


def _added_columns(names: str, baseline_names: str) -> Column:
    return F.coalesce(F.sort_array(F.array_except(names, baseline_names)), F.array())


def _schema_drift_action() -> Column:
    has_changed = F.sort_array("names") != F.sort_array("previous.names")
    return (
        F.when(F.isnull("previous"), "create")
        .when(has_changed, "recreate")
        .otherwise("append")
    )


def _with_load_outcome(history: Sequences, action: Column) -> DataFrame:
    """Add each load's `action`, `rows_loaded` and `rows_after`, and whether it remains in the final table (`survives`).

    This lets the final tables be written in a single pass. Each stored table also has a row, with `is_export` false.
    """
    creates_table = action.isin("create", "recreate")
    is_loaded = creates_table | (action == "append")
    rows_loaded = F.when(is_loaded, F.col("row_count")).otherwise(0)
    rows_discarded = F.when(creates_table, F.col("rows_earlier"))
    running_totals = history.with_running(
        rows_earlier=sum_before(rows_loaded)
    ).with_running(
        discarded_earlier=max_before(rows_discarded),
        discarded_later=min_after(rows_discarded),
    )
    total_discarded = F.coalesce(rows_discarded, "discarded_earlier", F.lit(0))
    return running_totals.rows.withColumns(
        {
            "action": action,
            "rows_loaded": rows_loaded,
            "rows_after": F.col("rows_earlier") + rows_loaded - total_discarded,
            "survives": is_loaded & F.isnull("discarded_later"),
        }
    )


def _required_columns() -> Column:
    required = F.array().cast("array<string>")
    for dataset, fields in REQUIRED_FIELDS.items():
        names = sorted(_EXPORT_COLUMN_NAMES.get(field, field) for field in fields)
        required = F.when(F.col("datasetid") == dataset, F.lit(names)).otherwise(
            required
        )
    return required
