"""Column validation and schema normalisation for DataFrames."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from cityshade.functions.text import BYTE_ORDER_MARK, empty_as_null
from cityshade.schemas import GEOMETRY_COLUMNS, TEXT_TYPE, quoted


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` if it lacks a required column. Extra columns are allowed."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {missing}; it has {df.columns}"
        )
    return df


def clean_headers(df: DataFrame) -> DataFrame:
    """Strip byte-order marks and surrounding whitespace from column names, and replace spaces with underscores."""
    return df.toDF(
        *(
            name.removeprefix(BYTE_ORDER_MARK).strip().replace(" ", "_")
            for name in df.columns
        )
    )


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: empty_as_null(F.col(quoted(name))) for name in string_columns}
    )


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into columns with dot-separated names. Arrays are serialised as JSON strings."""
    return df.select(*_iter_leaf_columns(df.schema, ()))


def get_published_types(df: DataFrame) -> dict[str, str]:
    """Return each column's published type: unchanged for numerics, string for geometry and bounded text otherwise."""
    numeric_types = ("tinyint", "smallint", "int", "bigint", "float", "double")
    return {
        name: (
            "string"
            if name in GEOMETRY_COLUMNS
            else sql_type if sql_type in numeric_types else TEXT_TYPE
        )
        for name, sql_type in df.dtypes
    }


def make_safe_column_names(
    names: Iterable[str], existing_columns: Iterable[str] = ()
) -> dict[str, str]:
    """Map distinct names found in data to column names that do not collide with each other or `existing_columns`.

    Spark cannot store an empty name, nor two that differ only in case, so these get trailing underscores.
    """
    safe_names: dict[str, str] = {}
    used_names = {"", *map(str.lower, existing_columns)}
    for name in names:
        candidate = name
        while candidate.lower() in used_names:
            candidate += "_"
        used_names.add(candidate.lower())
        safe_names[name] = candidate
    return safe_names


def _iter_leaf_columns(
    schema: StructType, parent_path: Sequence[str]
) -> Iterator[Column]:
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_columns(field.dataType, path)
        else:
            column = F.col(".".join(map(quoted, path)))
            yield (
                F.to_json(column) if isinstance(field.dataType, ArrayType) else column
            ).alias(".".join(path))
