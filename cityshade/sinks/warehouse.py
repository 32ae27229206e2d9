"""Typed tables in the session's catalog, for dashboards and SQL users."""

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cityshade.operators.columns import require_columns
from cityshade.schemas import to_ddl, quoted
from cityshade.sinks.versioned import VersionedTable

# Spark reports a varchar column as a string and stores its declared type under this metadata key.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"

# Metadata key that persists each column's declared type in the table's files, for use by later sessions.
_STORED_TYPE_KEY = "declared_type"


def table_name(label: str) -> str:
    """Convert a label from the data to a safe table and folder name. Distinct labels get distinct names."""
    if re.fullmatch(r"[a-z][a-z0-9_]{0,63}", label):
        return label
    return f"t_{re.sub(r'[^a-z0-9]+', '_', label.lower())[:40]}_{_short_hash(label)}"


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given column names and types."""
    return spark.range(0).select(
        *(
            _cast_checked(F.lit(None), sql_type).alias(name)
            for name, sql_type in columns.items()
        )
    )


def declared_type(field: StructField) -> str:
    """Return the declared SQL type of a stored column, falling back to its Spark type."""
    return field.metadata.get(_STORED_TYPE_KEY, field.dataType.simpleString())


class Warehouse:
    """A catalog database whose tables are stored in `folder`.

    Every overwrite or append writes a new version and then points the catalog at it, so readers see either the old
    rows or the new ones. If `database` is omitted, the name is derived from the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = folder
        self.database = database or f"cityshade_{_short_hash(folder)}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {_sql_string_literal(folder)}"
        )

    def files(self, table: str) -> VersionedTable:
        """Return the `VersionedTable` that backs a catalog table."""
        return VersionedTable(self.spark, f"{self.folder}/{table}")

    def exists(self, table: str) -> bool:
        """Return whether the table has been written, in this session or an earlier one."""
        return self.files(table).exists()

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read a table, optionally selecting only the given columns."""
        if not self.spark.catalog.tableExists(self._name(table)):
            # Without a metastore, catalog entries do not persist across sessions.
            self._register(table, self.column_types(table))
        df = self.spark.table(self._name(table))
        return df.select(*map(quoted, columns)) if columns else df

    def column_types(self, table: str) -> dict[str, str]:
        """Return the column names and declared types stored in the table's files."""
        return {
            field.name: declared_type(field)
            for field in self.files(table).read().schema
        }

    def create(self, table: str, columns: Mapping[str, str]) -> None:
        """Create an empty table with the given column types, replacing any existing table."""
        self.replace(table, empty_table(self.spark, columns), columns)

    def replace(
        self, table: str, df: DataFrame, columns: Mapping[str, str] | None = None
    ) -> None:
        """Overwrite a table's schema and data."""
        columns = columns or dict(df.dtypes)
        self.files(table).replace(_conform_to_schema(df, columns, table))
        self._register(table, columns)

    def load(self, table: str, df: DataFrame, truncate: bool = False) -> None:
        """Append to an existing table, or overwrite its data if `truncate` is set. Columns are matched by name."""
        columns = self.column_types(table)
        if truncate:
            self.replace(table, df, columns)
        else:
            self.files(table).append(_conform_to_schema(df, columns, table))
            self._register(table, columns)

    def load_with_drift(self, table: str, df: DataFrame) -> None:
        """Append `df` if the table has the same set of column names; otherwise create or replace the table."""
        if self.exists(table) and set(self.column_types(table)) == set(df.columns):
            self.load(table, df)
        else:
            self.replace(table, df)

    def _register(self, table: str, columns: Mapping[str, str]) -> None:
        qualified_name = self._name(table)
        location = _sql_string_literal(self.files(table).location())
        if self.spark.catalog.tableExists(qualified_name):
            if list(self._declared_types(table).items()) == list(columns.items()):
                self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
                return
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({to_ddl(columns)}) USING parquet LOCATION {location}"
        )

    def _declared_types(self, table: str) -> dict[str, str]:
        schema = self.spark.table(self._name(table)).schema
        return {
            field.name: field.metadata.get(
                _DECLARED_TYPE_KEY, field.dataType.simpleString()
            )
            for field in schema
        }

    def _name(self, table: str) -> str:
        return f"{quoted(self.database)}.{quoted(table)}"


def _conform_to_schema(
    df: DataFrame, columns: Mapping[str, str], table: str
) -> DataFrame:
    def cast_with_metadata(name: str, sql_type: str) -> Column:
        metadata = df.schema[name].metadata | {_STORED_TYPE_KEY: sql_type}
        return _cast_checked(F.col(quoted(name)), sql_type).alias(
            name, metadata=metadata
        )

    return require_columns(df, columns, f"The input for {table}").select(
        *map(cast_with_metadata, columns, columns.values())
    )


def _cast_checked(value: Column, sql_type: str) -> Column:
    """Cast a value and enforce `varchar` length. Spark checks it only on insert, which direct file writes bypass."""
    varchar_match = re.fullmatch(r"varchar\((\d+)\)", sql_type)
    if not varchar_match:
        return value.cast(sql_type)
    text = value.cast("string")
    length_error = F.raise_error(f"Text exceeds the length of {sql_type}")
    return F.when(F.length(text) > int(varchar_match[1]), length_error).otherwise(text)


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
