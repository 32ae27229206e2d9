"""Read CSV and JSON source files and conform them to the declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from cityshade.functions.json_text import parse_geojson_fields
from cityshade.operators.columns import clean_headers, flatten_structs, require_columns
from cityshade.schemas import DATASET_FIELDS, REQUIRED_FIELDS
from cityshade.workspace import glob_paths

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    # An unquoted empty field is always null. A custom null marker keeps a quoted empty field as an empty string.
    "nullValue": "\0",
}

# Infer numeric types only. Timestamps stay as raw strings, because revisions are ordered by those strings.
_CSV_HEADER_OPTIONS = {
    "enforceSchema": False,
    "preferDate": False,
    "timestampFormat": "'no'",
    "timestampNTZFormat": "'no'",
}

# Each line must be a complete record. Spark validates the field count only when it parses every column.
_SPLITTABLE_CSV_OPTIONS = {
    "multiLine": False,
    "mode": "FAILFAST",
    "columnPruning": False,
}

# This separator cannot occur in JSON in any encoding, so each file is read once and parsed in memory. With
# `multiLine`, Spark rereads the file for every number or array that it preserves as raw text.
_WHOLE_FILE_JSON_OPTIONS = {"lineSep": "\0" * 8, "mode": "FAILFAST"}


def read_csv(
    spark: SparkSession, path: str, splittable: bool = False, **options: str | bool
) -> DataFrame:
    """Read UTF-8 CSV with a header. Columns are strings unless `inferSchema` is set to infer numeric types.

    Handles byte-order marks, CRLF, blank lines and quoted line breaks. All files in a folder must have the same
    header. Each file is read by a single task unless `splittable` is set, in which case a line that is not a complete
    record (e.g. after a quoted line break) raises an error. In a CRLF file, a quoted CRLF is read as a line feed.
    """
    options = (
        _CSV_OPTIONS
        | _CSV_HEADER_OPTIONS
        | (_SPLITTABLE_CSV_OPTIONS if splittable else {})
        | options
    )
    return clean_headers(spark.read.options(**options).csv(path))


def read_padded_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV, trimming any whitespace padding around values."""
    return read_csv(
        spark, path, ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True
    )


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read CSV using the schema it was written with."""
    return spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)


def read_json_or_csv(
    spark: SparkSession, stem: str, splittable: bool = False
) -> DataFrame:
    """Read the array of records in `<stem>.json`, falling back to `<stem>.csv` if it does not exist.

    Each array is loaded into memory by a single task, so large inputs should be a folder with one array per file.
    """
    path = f"{stem}.json"
    if not glob_paths(spark, path):
        return read_csv(spark, f"{stem}.csv", splittable)
    reader = spark.read.options(**_WHOLE_FILE_JSON_OPTIONS)
    return reader.schema(_with_string_leaves(reader.json(path).schema)).json(path)


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns by name, returning null for values that cannot be cast.

    Integers may have a trailing `.0`, as is common in spreadsheet and DataFrame exports.
    """

    def try_cast_column(name: str, sql_type: str):
        is_string_to_integer = (
            sql_type in ("int", "bigint") and (name, "string") in df.dtypes
        )
        value = (
            F.regexp_replace(name, r"\.0*\s*\z", "")
            if is_string_to_integer
            else F.col(name)
        )
        return value.try_cast(sql_type)

    return df.withColumns(
        {
            name: try_cast_column(name, sql_type)
            for name, sql_type in column_types.items()
        }
    )


def select_indicator_fields(raw_df: DataFrame, dataset: str) -> DataFrame:
    """Select and cast the fields required by a dataset's indicator, from any supported raw layout.

    A field may be top-level (`x`), dotted (`fields.x`) or nested, and coordinates may be inside a GeoJSON `geom`.
    """
    flattened_df = flatten_structs(raw_df)
    normalized_df = flattened_df.toDF(
        *(
            name.removeprefix("fields.").replace(".", "_")
            for name in flattened_df.columns
        )
    )
    if (
        "geom" in normalized_df.columns
        and "geom_coordinates" not in normalized_df.columns
    ):
        normalized_df = normalized_df.withColumn(
            "geom_coordinates", parse_geojson_fields(F.col("geom"))["coordinates"]
        )
    required_fields = {
        name: DATASET_FIELDS[dataset][name] for name in REQUIRED_FIELDS[dataset]
    }
    return cast_columns(
        require_columns(normalized_df, required_fields, f"raw_{dataset}").select(
            *required_fields
        ),
        required_fields,
    )


def _with_string_leaves(data_type: DataType) -> DataType:
    """Replace every non-struct type with string. An inferred array type would not fit arrays of mixed depth."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    return StringType()
