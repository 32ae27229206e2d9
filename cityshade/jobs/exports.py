"""Jobs for landed bulk exports. Jobs that write tables fail if the total column count exceeds `most_columns`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityshade.operators.lookup import LookupTable
from cityshade.operators.relational import collect_at_most
from cityshade.plans import exports
from cityshade.sinks.datasets import (
    MAX_COLUMNS,
    StoredTable,
    collect_dataset_schemas,
    create_dataset_tables,
    describe_stored_tables,
    write_dataset_tables,
)
from cityshade.sinks.files import write_lines
from cityshade.sinks.versioned import replace_table
from cityshade.sinks.warehouse import Warehouse
from cityshade.sources.exports import (
    validate_lines,
    extract_export_headers,
    get_malformed_lines,
)
from cityshade.sources.tables import read_table, read_tables
from cityshade.workspace import materialize, resolve_output_folder, stage


def get_typed_warehouse(spark: SparkSession, output_dir: str) -> Warehouse:
    """Return the warehouse that holds each dataset's typed table."""
    return Warehouse(spark, f"{output_dir}/typed")


def bulk_csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert semicolon-delimited exports to comma-delimited CSV and quarantine malformed lines.

    Output is partitioned by `run_id=<id>`. Read in name order, a partition's files give the header, then the lines in order.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    lines = read_table(spark, data_dir, "export_lines")
    normalized = stage(
        exports.normalize_csv_lines(
            validate_lines(lines, extract_export_headers(lines))
        )
    )
    valid_lines = normalized.where(F.isnull("problem")).selectExpr(
        "run_id", "line_no", "line_text AS csv_line"
    )
    write_lines(
        valid_lines,
        f"{output_dir}/exports/comma_separated",
        "run_id",
        "line_no",
        "csv_line",
    )
    replace_table(
        get_malformed_lines(normalized), f"{output_dir}/quarantine/export_lines"
    )
    return valid_lines


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each export's header and reject exports missing a column required by their indicator."""
    return exports.build_header_report(
        *read_tables(spark, data_dir, "fetch_runs", "export_lines")
    )


def create_typed_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Infer each dataset's schema from all exported values and create an empty table with that schema."""
    column_types = materialize(
        exports.column_types(_read_parsed_lines(spark, data_dir), "datasetid").drop(
            "row_count"
        )
    )
    schemas = collect_dataset_schemas(
        column_types.replace(exports.SQL_TYPES, subset="column_type"), most_columns
    )
    create_dataset_tables(
        get_typed_warehouse(spark, resolve_output_folder(spark, output_dir)), schemas
    )
    return column_types


def load_with_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Load each dataset's exports chronologically, recreating its table whenever the column set changes.

    Resumes from the existing string-typed tables in `output_dir`, so pass only new exports.
    Returns the log of all loads. Rows that a later load would discard are never written.
    """
    warehouse = Warehouse(spark, f"{resolve_output_folder(spark, output_dir)}/loaded")
    parsed = stage(_read_parsed_lines(spark, data_dir))
    load_log = materialize(
        exports.build_schema_drift_log(
            parsed, _get_stored_tables(warehouse, parsed, most_columns)
        )
    )
    _write_accepted_exports(warehouse, parsed, load_log, most_columns)
    change_columns = "added_columns", "removed_columns", "rows_loaded", "rows_after"
    return load_log.where("is_export").select(
        "run_id", "datasetid", "action", *change_columns
    )


def load_into_existing_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Load new exports chronologically into the existing typed tables in `output_dir`.

    An export is `refused` if it lacks a required column or exceeds the text length limit. Its inferred schema is used if
    the table is missing (`create`) or the column set differs (`recreate`). Otherwise it is appended, unless a value is
    incompatible with a numeric column (`misfit`). Each table is updated atomically. Returns the log of all loads.
    """
    warehouse = get_typed_warehouse(spark, resolve_output_folder(spark, output_dir))
    parsed = stage(_read_parsed_lines(spark, data_dir))
    load_schemas = materialize(exports.infer_load_schemas(parsed))
    load_log = materialize(
        exports.build_typed_load_log(
            load_schemas, _get_stored_tables(warehouse, parsed, most_columns)
        )
    )
    _write_accepted_exports(warehouse, parsed, load_log, most_columns)
    return load_log.where("is_export").select(
        "run_id", "datasetid", "action", "misfit_columns", "rows_after"
    )


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.parse_export_lines(
        *read_tables(spark, data_dir, "fetch_runs", "export_lines")
    )


def _get_stored_tables(
    warehouse: Warehouse, parsed: DataFrame, most_columns: int
) -> list[StoredTable]:
    return describe_stored_tables(
        warehouse, _collect_dataset_ids(parsed.where("line_no = 0"), most_columns)
    )


def _collect_dataset_ids(df: DataFrame, max_datasets: int) -> set[str]:
    return {
        row.datasetid
        for row in collect_at_most(
            df.select("datasetid").distinct(), max_datasets, "datasets"
        )
    }


def _write_accepted_exports(
    warehouse: Warehouse, parsed: DataFrame, load_log: DataFrame, most_columns: int
) -> None:
    retained_exports = load_log.where("survives AND is_export")
    retained_tables = load_log.where("survives AND NOT is_export")
    schema_sources = load_log.where("survives AND action != 'append'").join(
        retained_exports.select("datasetid").distinct(), "datasetid"
    )
    columns = schema_sources.select(
        "datasetid", F.explode("types").alias("column_name", "column_type")
    )
    records = LookupTable(retained_exports.select("run_id"), "run_id").attach(
        parsed.where("line_no > 0"), ["line_no"], "left_semi"
    )
    schemas = collect_dataset_schemas(columns, most_columns)
    write_dataset_tables(
        warehouse,
        records,
        schemas,
        appended=_collect_dataset_ids(retained_tables, most_columns),
    )
