"""Test bulk export jobs against a line-by-line reference implementation."""

import csv
import io
import re

import pytest

from cityshade.jobs import exports
from cityshade.schemas import DAY_COUNT_COLUMNS
from cityshade.sinks.versioned import VersionedTable
from cityshade.sinks.warehouse import Warehouse, table_name
from tests.brute import downloads
from tests.brute.downloads import export_fields, header_name
from tests.brute.keys import NUMBER_PATTERN, group_by
from tests.sample_city import FakePortal
from tests.support import assert_rows, append_tables, read_part_files, select_fields

REQUIRED_COLUMNS = {
    "trees": {"arrondissement"},
    "cooling_spaces": {"arrondissement"},
    "green_spaces": {"adresse_codepostal", "geom"},
    "arrondissements": {"c_ar", "surface", "l_aroff", "geom"},
    "air_quality": {"annee", *DAY_COUNT_COLUMNS},
}


@pytest.fixture(scope="module")
def loads(city):
    """Return runs that have an export, oldest first, with normalized column `names` and parsed `records`."""
    exports_by_run = downloads.parse_exports(city["export_lines"])
    return [
        run
        | {
            "names": list(map(header_name, export[0])),
            "records": export_fields(export, header_name),
        }
        for run in sorted(
            city["fetch_runs"], key=lambda run: (run["started_at"], run["run_id"])
        )
        if (export := exports_by_run.get(run["run_id"]))
    ]


def test_converts_exports_to_comma_delimited_csv(spark, city, tmp_path, many_tasks):
    def to_csv_line(values):
        return ",".join(
            '"' + v.replace('"', '""') + '"' if set(v) & set(',"\r\n') else v
            for v in values
        )

    parsed = downloads.parse_exports(city["export_lines"])
    expected = [
        (run_id, no, to_csv_line(values))
        for run_id, export in parsed.items()
        for no, values in export.items()
    ]
    assert_rows(exports.bulk_csv_scan(spark, city.folder, str(tmp_path)), expected)
    for run_id, export in parsed.items():
        text = "".join(
            read_part_files(tmp_path / f"exports/comma_separated/run_id={run_id}")
        )
        assert list(csv.reader(io.StringIO(text, newline=""))) == [
            export[line_no] for line_no in sorted(export)
        ]

    non_empty = [
        select_fields(line, "run_id", "line_no")
        for line in city["export_lines"]
        if line["line_text"] not in ("", "\r")
    ]
    malformed = [
        (run_id, line_no)
        for run_id, line_no in non_empty
        if run_id in parsed and line_no not in parsed[run_id]
    ]
    quarantine_df = VersionedTable(spark, f"{tmp_path}/quarantine/export_lines").read()
    assert_rows(quarantine_df.select("run_id", "line_no"), malformed)


def test_rejects_exports_missing_required_columns(spark, city, loads):
    def build_expected_row(load):
        missing = sorted(
            REQUIRED_COLUMNS.get(load["datasetid"], set()) - set(load["names"])
        )
        return load["run_id"], load["datasetid"], load["names"], missing, not missing

    assert_rows(
        exports.require_columns(spark, city.folder), map(build_expected_row, loads)
    )


def column_type(name, values):
    if name in ("geom", "geometry"):
        return "geometry"
    if values and all(
        re.fullmatch("[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63
        for value in values
    ):
        return "integer"
    return (
        "float"
        if all(re.fullmatch(NUMBER_PATTERN, value) for value in values)
        else "varchar(255)"
    )


def test_inferred_column_types_fit_all_values(spark, city, loads, tmp_path):
    report_df = exports.create_typed_table(spark, city.folder, str(tmp_path))
    expected = []
    for dataset, dataset_loads in group_by(loads, "datasetid").items():
        types = []
        for name in sorted({name for load in dataset_loads for name in load["names"]}):
            values = [
                record[name]
                for load in dataset_loads
                for record in load["records"]
                if record.get(name)
            ]
            types.append(column_type(name, values))
            expected.append(
                (
                    dataset,
                    name,
                    types[-1],
                    len(values),
                    max(map(len, values), default=0),
                )
            )
        stored_df = Warehouse(spark, f"{tmp_path}/typed").read(table_name(dataset))
        assert stored_df.isEmpty()
        spark_types = {"integer": "bigint", "float": "double"}
        assert [dtype for _, dtype in stored_df.dtypes] == [
            spark_types.get(dtype, "string") for dtype in types
        ]
    assert_rows(report_df, expected)


def test_load_with_schema_drift_matches_sequential_loads(spark, city, loads, tmp_path):
    log_df = exports.load_with_drift(spark, city.folder, str(tmp_path))
    expected = []
    for dataset, dataset_loads in group_by(loads, "datasetid").items():
        columns, records = None, []
        for load in dataset_loads:
            previous_columns, columns = columns or set(load["names"]), set(
                load["names"]
            )
            action = (
                "create"
                if load is dataset_loads[0]
                else "append" if columns == previous_columns else "recreate"
            )
            records = (records if action == "append" else []) + load["records"]
            schema_diff = sorted(columns - previous_columns), sorted(
                previous_columns - columns
            )
            expected.append(
                (
                    load["run_id"],
                    dataset,
                    action,
                    *schema_diff,
                    len(load["records"]),
                    len(records),
                )
            )
        stored_df = Warehouse(spark, f"{tmp_path}/loaded").read(table_name(dataset))
        assert_rows(
            stored_df,
            [
                tuple(record[name] or None for name in sorted(columns))
                for record in records
            ],
        )
    assert_rows(log_df, expected)


def write_exports(folder, *lines_per_export):
    """Write synthetic exports of the trees dataset in chronological order."""
    portal = FakePortal()
    for lines in lines_per_export:
        portal.run("trees", 1, None).export(*lines)
    return append_tables(folder, fetch_runs=portal.runs, export_lines=portal.lines)


def test_detects_schema_drift_against_existing_table(spark, tmp_path):
    def load_export(name, *lines):
        return exports.load_with_drift(
            spark, write_exports(tmp_path / name, lines), str(tmp_path)
        ).first()[2:]

    warehouse = Warehouse(spark, f"{tmp_path}/loaded")
    assert load_export("first", "a;A", "1;2") == ("create", [], [], 1, 1)
    assert load_export("second", "A;a", "4;3") == ("append", [], [], 1, 2)
    assert_rows(warehouse.read("trees"), [("2", "1"), ("4", "3")])
    assert load_export("third", "a;b", "5;") == ("recreate", ["b"], ["A"], 1, 1)
    assert_rows(warehouse.read("trees"), [("5", None)])


def test_column_limit_is_enforced_and_configurable(spark, tmp_path):
    folder = write_exports(tmp_path, ["a;b;c"])
    with pytest.raises(ValueError, match="more than 2 columns"):
        exports.create_typed_table(spark, folder, most_columns=2)
    assert exports.create_typed_table(spark, folder, most_columns=3).count() == 3


def test_typed_loads_match_sequential_loads(spark, city, loads, tmp_path):
    log_df = exports.load_into_existing_tables(spark, city.folder, str(tmp_path))
    expected = []
    warehouse = exports.get_typed_warehouse(spark, str(tmp_path))
    converters = {"integer": int, "float": float}
    for dataset, dataset_loads in group_by(loads, "datasetid").items():
        schema, records = {}, []
        for load in dataset_loads:
            values = {
                name: [row[name] for row in load["records"] if row[name]]
                for name in sorted(load["names"])
            }
            inferred, mismatches = {
                name: column_type(name, raw_values)
                for name, raw_values in values.items()
            }, []
            lengths = [
                len(text)
                for name in values
                if inferred[name] != "geometry"
                for text in values[name]
            ]
            if (
                not REQUIRED_COLUMNS.get(dataset, set()) <= set(values)
                or max(lengths, default=0) > 255
            ):
                action = "refused"
            elif set(schema) != set(values):
                action, schema, records = (
                    "recreate" if schema else "create",
                    inferred,
                    load["records"],
                )
            else:
                numeric_columns = [
                    name
                    for name in values
                    if values[name] and schema[name] in converters
                ]
                mismatches = [
                    name
                    for name in numeric_columns
                    if inferred[name] not in ("integer", schema[name])
                ]
                action, records = (
                    ("misfit", records)
                    if mismatches
                    else ("append", records + load["records"])
                )
            expected.append((load["run_id"], dataset, action, mismatches, len(records)))
        assert warehouse.exists(table_name(dataset)) == bool(schema)
        if schema:
            casts = {name: converters.get(dtype, str) for name, dtype in schema.items()}
            rows = [
                [cast(row[name]) if row[name] else None for name, cast in casts.items()]
                for row in records
            ]
            assert_rows(warehouse.read(table_name(dataset)), rows)
    assert_rows(log_df, expected)


def test_typed_loads_preserve_existing_rows_and_schema(spark, tmp_path):
    existing_warehouse = Warehouse(spark, f"{tmp_path}/typed", "earlier_session")
    existing_warehouse.replace(
        "trees", spark.sql("SELECT 1L AS id, 0.5D AS height, 'x' AS arrondissement")
    )
    header = "arrondissement;id;height"
    new_exports = [
        [header, "7;+2;3", ";;"],
        [header, "y;2.5;tall"],
        [header, f"{'z' * 256};4;4"],
        ["id", "5"],
    ]
    new_exports.append([header, "w;;1e1"])
    log_df = exports.load_into_existing_tables(
        spark, write_exports(tmp_path / "new", *new_exports), str(tmp_path)
    )
    expected = [
        ("append", [], 3),
        ("misfit", ["height", "id"], 3),
        *[("refused", [], 3)] * 2,
        ("append", [], 4),
    ]
    assert [row[2:] for row in sorted(log_df.collect())] == expected
    stored_df = exports.get_typed_warehouse(spark, str(tmp_path)).read("trees")
    assert_rows(
        stored_df, [(1, 0.5, "x"), (2, 3.0, "7"), (None, None, None), (None, 10.0, "w")]
    )
