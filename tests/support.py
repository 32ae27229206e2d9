"""Helpers for writing test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cityshade.jobs import duckdb_statements
from cityshade.schemas import TABLE_SCHEMAS

DUCKDB_STATEMENTS = duckdb_statements()

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class LazyTables(dict):
    """Lazily load and cache a folder's Parquet tables as lists of dictionaries."""

    def __init__(self, folder):
        super().__init__()
        self.folder = str(folder)

    def __missing__(self, table):
        return self.setdefault(
            table, pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        )


def to_arrow_table(table, rows):
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {name: ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
        ),
    )


def append_tables(folder, **tables):
    """Append one Parquet part file to each given table and return the folder path."""
    for table, rows in tables.items():
        table_dir = Path(folder) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(table, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def duckdb_rows(tables, job):
    """Run a job's DuckDB statement and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            if table in DUCKDB_STATEMENTS[job]:
                connection.register(table, to_arrow_table(table, tables[table]))
        result = connection.sql(DUCKDB_STATEMENTS[job])
        return result.columns, result.fetchall()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_rows(actual, expected, ordered=False, tolerance=1e-9):
    """Assert that a DataFrame or rows match `expected`. Floats may differ by `tolerance` (absolute) or 1e-7 (relative)."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-7, abs_tol=tolerance) or (
                left != left and right != right
            )
        return left == right and type(left) is type(right)

    actual = collect_rows(actual) if hasattr(actual, "collect") else list(actual)
    expected = [
        tuple(value.item() if hasattr(value, "item") else value for value in row)
        for row in expected
    ]
    if not ordered:
        actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def select_fields(row, *names):
    return tuple(row[name] for name in names)


def read_part_files(folder):
    """Return the contents of an output folder's part files, sorted by file name."""
    return [path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*"))]
