"""Test ingest jobs against a reference implementation that reads pages and exports sequentially."""

import json
from itertools import pairwise

import pytest

from cityshade.jobs import ingest
from cityshade.schemas import DATASET_FIELDS
from cityshade.sinks.versioned import VersionedTable
from cityshade.sinks.warehouse import Warehouse, table_name
from tests.brute import downloads
from tests.brute.keys import distinct, group_by
from tests.sample_city import FakePortal
from tests.support import assert_rows, append_tables, select_fields, collect_rows

TREE_SUMMARY_COLUMNS = ("arrondissement", "genre", "circonferenceencm", "hauteurenm")


@pytest.fixture(scope="module")
def runs(city):
    return downloads.assess_runs(city)


@pytest.fixture(scope="module")
def records(city):
    return downloads.extract_page_records(city["record_pages"])


def typed_tree(fields):
    return downloads.cast_record(downloads.as_object(fields), DATASET_FIELDS["trees"])


def current_records(runs, dataset):
    current_runs = [
        run for run in runs if run["is_current"] and run["datasetid"] == dataset
    ]
    return [
        run | downloads.cast_record(record, DATASET_FIELDS[dataset])
        for run in current_runs
        for record in run["records"]
    ]


def test_page_scan_returns_records_from_first_parseable_response(spark, city, records):
    def expected_row(record_key, record):
        non_null_count = sum(
            value is not None
            for value in downloads.as_object(record.get("fields")).values()
        )
        return (
            *record_key,
            *map(record.get, ("datasetid", "recordid", "record_timestamp")),
            non_null_count,
        )

    assert_rows(
        ingest.record_pages_scan(spark, city.folder),
        [expected_row(*item) for item in records.items()],
    )


def test_raw_tables_contain_records_from_current_runs(spark, city, runs, tmp_path):
    report_df = ingest.ingest_datasets(spark, city.folder, str(tmp_path))
    run_columns = ("run_id", "datasetid", "feed_id", "verdict", "source")
    assert_rows(
        report_df,
        [
            (*select_fields(run, *run_columns), len(run["records"]), run["is_current"])
            for run in runs
        ],
    )
    for dataset, schema in DATASET_FIELDS.items():
        fields = [name for name in schema if not name.startswith("geom_")]
        stored_df = ingest.raw_table(spark, str(tmp_path), dataset).read()
        expected = [
            select_fields(record, "run_id", *fields)
            for record in current_records(runs, dataset)
        ]
        assert_rows(
            stored_df.select("run_id", *(f"`fields.{name}`" for name in fields)),
            expected,
        )


def test_tree_types_are_consistent_across_pages_and_exports(
    spark, city, runs, tmp_path, large_lookups
):
    trees_df = ingest.ingest_trees(spark, city.folder, str(tmp_path))
    assert_rows(
        trees_df,
        [
            select_fields(record, *trees_df.columns)
            for record in current_records(runs, "trees")
        ],
    )

    current_runs = [
        run for run in runs if run["is_current"] and run["datasetid"] == "trees"
    ]
    export_run_ids = {
        run["run_id"] for run in current_runs if run["source"] == "export"
    }
    parsed = downloads.parse_exports(city["export_lines"])
    lines = [
        line
        for line in city["export_lines"]
        if line["run_id"] in export_run_ids and line["line_text"] not in ("", "\r")
    ]
    malformed = [
        select_fields(line, "run_id", "line_no")
        for line in lines
        if line["line_no"] not in parsed[line["run_id"]]
    ]
    quarantine_df = VersionedTable(spark, f"{tmp_path}/quarantine/trees_lines").read()
    assert_rows(quarantine_df.select("run_id", "line_no"), malformed)


def test_green_space_coordinates_are_preserved_at_any_nesting_depth(spark, city, runs):
    def normalize_json(text):
        return text and repr(json.loads(text, parse_int=float))

    def count_numbers(text):
        numbers = []
        return (
            text
            and (
                json.loads(text, parse_int=numbers.append, parse_float=numbers.append),
                len(numbers),
            )[1]
        )

    spaces_df = ingest.ingest_green_spaces(spark, city.folder)
    expected = [
        select_fields(record, *spaces_df.columns[:-1])
        for record in current_records(runs, "green_spaces")
    ]
    assert_rows(
        [
            (*row[:-2], normalize_json(row[-2]), row[-1])
            for row in collect_rows(spaces_df)
        ],
        [
            (*row[:-1], normalize_json(row[-1]), count_numbers(row[-1]))
            for row in expected
        ],
    )


def test_flatten_discovers_all_columns_and_writes_one_table_per_dataset(
    spark, city, records, tmp_path
):
    report_df = ingest.flatten_records(spark, city.folder, str(tmp_path))
    expected = []
    for dataset, group in group_by(
        [r for r in records.values() if r.get("datasetid") is not None], "datasetid"
    ).items():
        flat_records = [dict(downloads.leaves(record)) for record in group]
        columns = sorted({name for record in flat_records for name in record})
        non_null_counts = [
            sum(record.get(name) is not None for record in flat_records)
            for name in columns
        ]
        array_counts = [
            sum(type(record.get(name)) is list for record in flat_records)
            for name in columns
        ]
        expected += [
            (dataset, name, len(group), *counts)
            for name, *counts in zip(columns, non_null_counts, array_counts)
        ]

        stored_rows = collect_rows(
            Warehouse(spark, f"{tmp_path}/flat").read(table_name(dataset))
        )
        assert len(stored_rows) == len(group)
        assert [
            sum(value is not None for value in column) for column in zip(*stored_rows)
        ] == non_null_counts
    assert_rows(report_df, expected)


def test_flatten_keeps_record_with_duplicate_field_names(spark, sample, tmp_path):
    body = '{"records": [{"datasetid": "d", "a": null, "a": [1], "b.c": 1, "b": {"c": 2}}]}'
    report_df = ingest.flatten_records(
        spark,
        append_tables(
            tmp_path, record_pages=[sample["record_pages"][0] | {"body": body}]
        ),
    )
    assert_rows(
        report_df,
        [("d", "datasetid", 1, 1, 0), ("d", "a", 1, 1, 1), ("d", "b.c", 1, 1, 0)],
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_raw_tables_preserve_all_fields_and_number_formatting(spark, tmp_path):
    coordinates = '["NaN",NaN,1e400,-0,2.50,{"x":1.10},"3.0]"]'
    geom = f'{{"coordinates": {coordinates}, "bbox": [1.0]}}'
    fields = f'{{"nom_ev": 12.50, "adresse_codepostal":1e2 , "geom": {geom}, "extra": {{"a": {{"b": {{"c": 0.10}}}}}}}}'
    record = f'{{"recordid": 1.10, "fields": {fields}, "geometry": {{"type": "Point"}}, "Source": true}}'
    portal = (
        FakePortal().run("green_spaces", 1, 1).response(0, f'{{"records": [{record}]}}')
    )
    line = '12.50;1e2;"{}";today'.format(geom.replace('"', '""'))
    portal.run("green_spaces", 2, None).export(
        "nom_ev;adresse_codepostal;geom;date de releve", line
    )
    data_dir = append_tables(
        tmp_path,
        fetch_runs=portal.runs,
        record_pages=portal.pages,
        export_lines=portal.lines,
    )

    spaces_df = ingest.ingest_green_spaces(spark, data_dir, data_dir)
    assert [row[3:] for row in collect_rows(spaces_df)] == [
        ("12.50", "1e2", None, coordinates, 4)
    ] * 2
    assert ingest.record_pages_scan(spark, data_dir).first().recordid == "1.10"
    stored_columns = (
        ingest.raw_table(spark, data_dir, "green_spaces")
        .read()
        .orderBy("run_id")
        .toArrow()
        .to_pydict()
    )
    assert dict(list(stored_columns.items())[-5:]) == {
        "Source_": ["true", None],
        "fields.date de releve": [None, "today"],
        "fields.extra.a.b.c": ["0.10", None],
        "fields.geom.bbox": ["[1.0]", None],
        "geometry.type": ["Point", None],
    }


def test_missing_page_ranges_match_offset_gaps(spark, city, records):
    keys_by_run = group_by(records, lambda record_key: record_key[0])
    expected = []
    for run in (run for run in city["fetch_runs"] if (run["nhits"] or 0) > 0):
        offsets = {
            start + position for _, start, position in keys_by_run[run["run_id"]]
        }
        boundaries = [
            -1,
            *sorted(offset for offset in offsets if 0 <= offset < run["nhits"]),
            run["nhits"],
        ]
        gaps = [(a + 1, b - 1, b - a - 1) for a, b in pairwise(boundaries) if b - a > 1]
        expected += [(run["run_id"], *gap, run["datasetid"]) for gap in gaps]
    assert_rows(ingest.missing_page_ranges(spark, city.folder), expected)


def test_union_keeps_all_saved_and_paginated_trees(spark, city, records):
    saved_rows = [
        ("saved", None, None, *select_fields(tree, "idbase", *TREE_SUMMARY_COLUMNS))
        for tree in city["raw_trees"]
    ]
    page_rows = [
        ("page", record.get("recordid"), record.get("record_timestamp"))
        + select_fields(
            typed_tree(record.get("fields")), "idbase", *TREE_SUMMARY_COLUMNS
        )
        for record in records.values()
        if record.get("datasetid") == "trees"
    ]
    assert_rows(ingest.union_batches(spark, city.folder), saved_rows + page_rows)


def test_upsert_replaces_entire_row_with_latest_record(spark, city, records):
    existing = {
        tree["idbase"]: ("kept", *select_fields(tree, *TREE_SUMMARY_COLUMNS))
        for tree in distinct(city["raw_trees"], "idbase")
    }
    merged = dict(existing)
    for _, record in sorted(
        records.items(),
        key=lambda item: (item[1].get("record_timestamp") or "", item[0]),
    ):
        tree = typed_tree(record.get("fields"))
        if record.get("datasetid") == "trees" and tree["idbase"] is not None:
            merged[tree["idbase"]] = (
                "replaced" if tree["idbase"] in existing else "inserted",
                *select_fields(tree, *TREE_SUMMARY_COLUMNS),
            )
    assert_rows(
        ingest.upsert_trees(spark, city.folder),
        [(idbase, *row) for idbase, row in merged.items()],
    )


def test_detects_changes_between_consecutive_snapshots(spark, city, runs):
    def build_snapshot(run):
        trees_by_id = group_by(
            (
                tree
                for tree in map(typed_tree, run["records"])
                if tree["idbase"] is not None
            ),
            "idbase",
        )
        tracked_columns = ("arrondissement", "circonferenceencm", "hauteurenm")
        return {
            idbase: {select_fields(tree, *tracked_columns) for tree in trees}
            for idbase, trees in trees_by_id.items()
        }

    usable_runs = [
        run for run in runs if run["datasetid"] == "trees" and run["source"] != "none"
    ]
    expected = []
    for feed_id, feed_runs in group_by(usable_runs, "feed_id").items():
        for previous_run, current_run in pairwise(feed_runs):
            old, new = build_snapshot(previous_run), build_snapshot(current_run)
            for idbase in (
                idbase for idbase in old | new if old.get(idbase) != new.get(idbase)
            ):
                change_type = (
                    "added"
                    if idbase not in old
                    else "removed" if idbase not in new else "changed"
                )
                expected.append(
                    (
                        current_run["run_id"],
                        idbase,
                        feed_id,
                        previous_run["run_id"],
                        change_type,
                    )
                )
    assert_rows(ingest.tree_snapshot_changes(spark, city.folder), expected)
