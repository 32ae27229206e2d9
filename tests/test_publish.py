"""Test the transform and publish stages and the full refresh."""

import csv
import json

import pytest
from pyspark.errors import AnalysisException

from cityshade.jobs import dashboard, indicators, publish
from cityshade.operators.columns import MissingColumnsError
from cityshade.plans import dashboard as dashboard_plans
from cityshade.plans.indicators import (
    AIR_QUALITY,
    COOLING_SPACES,
    DISTRICTS,
    GREEN_SPACES,
    TREE_DENSITY,
)
from cityshade.schemas import DATASET_FIELDS, TABLE_SCHEMAS
from cityshade.sinks.warehouse import empty_table
from tests.brute import geometry, wkt
from tests.brute.keys import from_any, group_by
from tests.support import (
    assert_rows,
    duckdb_rows,
    append_tables,
    read_part_files,
    collect_rows,
)

BOM = "\N{BYTE ORDER MARK}"


def expected_districts(tables):
    return [
        (
            f"750{row['c_ar']:02}",
            row["l_aroff"] and row["l_aroff"].title(),
            (
                None
                if row["surface"] is None or row["surface"] != row["surface"]
                else row["surface"] / 1e6
            ),
            wkt.write_rings(rings),
        )
        for row in tables["raw_arrondissements"]
        if row["c_ar"] is not None
        and (rings := geometry.valid_rings(row["geom_coordinates"]))
    ]


def expected_rows(tables, indicator):
    return (
        expected_districts(tables)
        if indicator is DISTRICTS
        else duckdb_rows(tables, indicator.compute.__name__)[1]
    )


def measure_sum(indicator, rows):
    return sum(
        (row[list(indicator.columns).index(indicator.measure)] or 0 for row in rows),
        0.0,
    )


def has_unique_non_null_keys(rows):
    return len({row[0] for row in rows} - {None}) == len(rows)


def write_raw_csv(output_dir, tables):
    """Write raw tables as third-party-style CSVs with a BOM, CRLF, prefixed column names and reversed column order."""
    for dataset in DATASET_FIELDS:
        columns = list(TABLE_SCHEMAS[f"raw_{dataset}"])[::-1]
        with open(
            output_dir / f"raw_{dataset}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            writer = csv.writer(file)
            writer.writerows(
                [["fields." + name.replace("geom_", "geom.") for name in columns], []]
            )
            writer.writerows(
                [row[name] for name in columns] for row in tables[f"raw_{dataset}"]
            )
    return str(output_dir)


def test_district_table_is_written_as_csv_with_bom(spark, city, tmp_path):
    for _ in range(2):
        assert_rows(
            indicators.district_dimension(spark, city.folder, str(tmp_path)),
            expected_districts(city),
        )
    [text] = read_part_files(DISTRICTS.path(str(tmp_path)))
    assert text.startswith(f"{BOM}arrondissement,name,area_km2,geometry\n")


def test_transform_fails_before_writing_if_a_file_or_column_is_missing(
    spark, sample, tmp_path
):
    with pytest.raises(AnalysisException, match="raw_trees.csv"):
        indicators.process_indicators(spark, str(tmp_path), str(tmp_path))
    write_raw_csv(tmp_path, sample)
    (tmp_path / "raw_cooling_spaces.csv").write_text("nom,district\na,75001\n")
    with pytest.raises(
        MissingColumnsError, match="raw_cooling_spaces lacks.*arrondissement"
    ):
        indicators.process_indicators(spark, str(tmp_path), str(tmp_path))
    assert not (tmp_path / "processed").exists()


def test_rejected_publish_preserves_existing_table(spark, tmp_path):
    warehouse = publish.published(spark, str(tmp_path))

    def publish_rows(*rows):
        return publish.publish_indicator(
            warehouse, DISTRICTS, spark.createDataFrame(rows, list(DISTRICTS.columns))
        )

    invalid_rows = ("75021", "a", "1", "POINT (1 2)"), ("75001", "a", "1", "?")
    assert publish_rows((" 75001.0", "", "1.5", "point(1 2)"), *invalid_rows) == (
        3,
        2,
        True,
    )
    assert publish_rows(
        ("75002", "a", "1", "POINT (1 2)"), ("075002", "a", "1", "POINT (1 2)")
    ) == (2, 0, False)
    assert publish_rows(("75002", "a" * 256, "1", "POINT (1 2)")) == (1, 0, False)
    assert_rows(warehouse.read(DISTRICTS.table), [("75001", None, 1.5, "POINT (1 2)")])


def test_duplicate_district_causes_two_table_rejections_on_every_refresh(
    spark, sample, tmp_path
):
    [run] = [
        run for run in sample["fetch_runs"] if run["datasetid"] == "arrondissements"
    ]
    page = next(
        page for page in sample["record_pages"] if page["run_id"] == run["run_id"]
    )
    pages = [*sample["record_pages"], page | {"page_id": 9999, "page_start": 500}]
    data_dir = append_tables(
        tmp_path,
        fetch_runs=sample["fetch_runs"],
        record_pages=pages,
        export_lines=sample["export_lines"],
    )
    first_result = publish.full_refresh(spark, data_dir, data_dir).first()
    assert (
        first_result.tables_published,
        first_result.tree_total,
        first_result.avg_tree_density,
    ) == (3, 0, 0)
    assert_rows(publish.full_refresh(spark, data_dir, data_dir), [first_result])
    with pytest.raises(FileNotFoundError, match="tree_density"):
        dashboard.dashboard_kpis(spark, data_dir, from_published=True)


def test_export_to_data_directory_does_not_affect_other_jobs(spark, sample, tmp_path):
    data_dir = append_tables(
        tmp_path,
        **{name: sample[name] for name in ("raw_green_spaces", "raw_cooling_spaces")},
    )
    dashboard.green_spaces_csv_export(spark, data_dir, data_dir)
    assert not (tmp_path / "published").exists()
    assert_rows(
        dashboard.top_district(spark, data_dir), duckdb_rows(sample, "top_district")[1]
    )


def test_batches_load_atomically(spark, city):
    cleaned_rows = [
        (row["shape_id"], row["batch_id"], district, row["nom"] or None, shape)
        for row in city["raw_shapes"]
        if (district := from_any(row["arrondissement"]))
        and (shape := wkt.normalize(row["geom"])[1])
    ]
    expected, seen_keys = [], set()
    for _, batch in sorted(group_by(cleaned_rows, 1).items()):
        keys = {row[0] for row in batch}
        if (
            has_unique_non_null_keys(batch)
            and not keys & seen_keys
            and all(len(row[3] or "") <= 255 for row in batch)
        ):
            expected += batch
        seen_keys |= keys
    assert_rows(publish.bulk_load(spark, city.folder), expected)


def test_append_checks_existing_keys_and_reports_rejected_batches(
    spark, sample, tmp_path
):
    warehouse = publish.published(spark, str(tmp_path))
    existing_rows = collect_rows(publish.bulk_load(spark, sample.folder, str(tmp_path)))
    reasons = [
        (2, "missing_key"),
        (3, "repeated_key"),
        (4, "text_too_long"),
        (5, "key_taken"),
        (7, "key_taken"),
    ]
    assert_rows(warehouse.read("shapes_refused"), reasons)

    shape = {"arrondissement": "75003", "geom": "POINT (3 4)"}
    new_data_dir = append_tables(
        tmp_path,
        raw_shapes=[
            shape | {"batch_id": 0, "shape_id": 6},
            shape | {"batch_id": 9, "shape_id": 9},
        ],
    )
    result_df = publish.bulk_load(spark, new_data_dir, str(tmp_path), truncate=False)
    assert_rows(result_df, [*existing_rows, (9, 9, "75003", None, "POINT (3 4)")])
    assert_rows(warehouse.read("shapes_refused"), [(0, "key_taken")])
    assert_rows(
        publish.bulk_load(spark, new_data_dir, str(tmp_path)).select("shape_id"),
        [(6,), (9,)],
    )


def test_kpis_use_defaults_for_empty_tables(spark):
    kpi_indicators = AIR_QUALITY, GREEN_SPACES, TREE_DENSITY, COOLING_SPACES
    tables = (empty_table(spark, indicator.columns) for indicator in kpi_indicators)
    assert_rows(dashboard_plans.compute_kpis(*tables), [(0.0, 0.0, 0.0, "N/A", 0.0)])


def test_trend_is_sorted_by_year_with_nulls_last(spark, sample):
    years = [
        row.year for row in dashboard.air_quality_trend(spark, sample.folder).collect()
    ]
    assert years == [2015, 2016, 2017, 2018, 2019, 2020, 2020, None]


def test_exports_write_plain_text_and_overwrite_previous_output(
    spark, sample, tmp_path
):
    for _ in range(2):
        dashboard.air_quality_json_export(spark, sample.folder, str(tmp_path))
    lines = "".join(read_part_files(tmp_path / "exports/air_quality.json")).splitlines()
    assert len(lines) == len(sample["raw_air_quality"])
    assert (
        '{"year":2015,"avg_code_qual":3.195890410958904,"lib_qual":"Dégradé"}' in lines
    )
    assert {"year": None, "avg_code_qual": None, "lib_qual": "Inconnu"} in map(
        json.loads, lines
    )

    dashboard.green_spaces_csv_export(spark, sample.folder, str(tmp_path))
    [text] = read_part_files(tmp_path / "exports/green_spaces.csv")
    header, *lines = text.splitlines()
    assert header == "arrondissement,area_km2"
    assert lines == sorted(lines)
