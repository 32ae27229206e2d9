"""Write one table per dataset, with datasets and schemas discovered at runtime."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityshade.operators.columns import make_safe_column_names
from cityshade.operators.relational import collect_at_most
from cityshade.sinks.warehouse import Warehouse, declared_type, empty_table, table_name
from cityshade.workspace import run_concurrently, stage

# Exceeding this column count across all datasets usually means that values were parsed as column names.
MAX_COLUMNS = 100_000

# Metadata key that preserves a column's original name when it is sanitized for storage.
_SOURCE_NAME_KEY = "name_in_data"

Schemas = Mapping[str, Mapping[str, str]]


class StoredTable(NamedTuple):
    """Column types and row count of a dataset table written by a previous run."""

    datasetid: str
    types: dict[str, str]
    row_count: int


def collect_dataset_schemas(columns_df: DataFrame, max_columns: int) -> Schemas:
    """Collect distinct `datasetid` and `column_name` rows into schemas, failing if they exceed `max_columns`.

    Types default to string when there is no `column_type` column.
    """
    column_type = (
        "column_type" if "column_type" in columns_df.columns else F.lit("string")
    )
    column_rows = collect_at_most(
        columns_df.select("datasetid", "column_name", column_type),
        max_columns,
        "columns",
    )
    schemas: dict[str, dict[str, str]] = defaultdict(dict)
    for dataset, name, sql_type in sorted(column_rows):
        schemas[dataset][name] = sql_type
    return schemas


def describe_stored_tables(
    warehouse: Warehouse, datasets: Iterable[str]
) -> list[StoredTable]:
    """Return the column types and row count for each of the given datasets that has a table."""

    def describe_table(dataset: str) -> StoredTable:
        df = warehouse.files(table_name(dataset)).read()
        column_types = {
            field.metadata.get(_SOURCE_NAME_KEY, field.name): declared_type(field)
            for field in df.schema
        }
        return StoredTable(dataset, column_types, df.count())

    return run_concurrently(
        warehouse.spark,
        [name for name in datasets if warehouse.exists(table_name(name))],
        describe_table,
    )


def create_dataset_tables(warehouse: Warehouse, schemas: Schemas) -> None:
    """Create an empty table for each dataset, replacing any existing table."""
    empty_df = empty_table(warehouse.spark, {"fields": "map<string, string>"})
    run_concurrently(
        warehouse.spark,
        schemas,
        lambda dataset: _write(warehouse, dataset, empty_df, schemas[dataset], False),
    )


def write_dataset_tables(
    warehouse: Warehouse,
    records_df: DataFrame,
    schemas: Schemas,
    appended: Collection[str] = (),
) -> None:
    """Write each dataset's records to its table, expanding the `fields` map into columns.

    Datasets in `appended` are appended to, and all others are overwritten. Each table write is atomic.
    """
    staged_df = stage(
        records_df.select(F.sha1("datasetid").alias("dataset"), "fields"), "dataset"
    )

    def write_dataset(dataset: str) -> None:
        dataset_df = staged_df.where(F.col("dataset") == F.sha1(F.lit(dataset)))
        _write(warehouse, dataset, dataset_df, schemas[dataset], dataset in appended)

    run_concurrently(warehouse.spark, schemas, write_dataset)


def _write(
    warehouse: Warehouse,
    dataset: str,
    records_df: DataFrame,
    column_types: Mapping[str, str],
    append: bool,
) -> None:
    safe_names = make_safe_column_names(sorted(column_types))
    df = records_df.select(
        *(
            F.col("fields")[name].alias(
                safe_names[name], metadata={_SOURCE_NAME_KEY: name}
            )
            for name in safe_names
        )
    )
    if append:
        warehouse.load(table_name(dataset), df)
    else:
        warehouse.replace(
            table_name(dataset),
            df,
            {safe_name: column_types[name] for name, safe_name in safe_names.items()},
        )
