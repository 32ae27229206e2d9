"""Test individual pipeline steps against pure-Python reference implementations and downstream metrics."""

from statistics import fmean

import pytest

from cityshade.jobs import ingest, steps
from tests.brute import downloads, geometry, keys, wkt
from tests.support import assert_rows, duckdb_rows, select_fields


@pytest.fixture
def run(spark, sample):
    return lambda job: job(spark, sample.folder)


def test_district_key_steps(sample, run):
    for job, table, columns, parse_key in [
        (
            steps.district_from_label,
            "raw_trees",
            ("idbase", "arrondissement"),
            keys.from_label,
        ),
        (
            steps.district_from_postcode,
            "raw_green_spaces",
            ("recordid", "adresse_codepostal"),
            keys.from_postcode,
        ),
        (
            steps.district_from_any,
            "raw_cooling_spaces",
            ("recordid", "arrondissement"),
            keys.from_any,
        ),
    ]:
        assert_rows(
            run(job),
            [
                (*select_fields(row, *columns), parse_key(row[columns[-1]]))
                for row in sample[table]
            ],
        )


def test_file_steps(sample, run):
    assert_rows(
        run(steps.csv_sink), [tuple(row.values()) for row in sample["raw_trees"]]
    )
    headers = {
        run_id: export[0]
        for run_id, export in downloads.parse_exports(sample["export_lines"]).items()
    }
    header_fields = [
        (run_id, *indexed_name)
        for run_id, header in headers.items()
        for indexed_name in enumerate(header)
    ]
    assert_rows(
        run(steps.clean_headers),
        [(*row, downloads.header_name(row[2])) for row in header_fields],
    )
    assessed_df = run(ingest.complete_or_fallback)
    expected_runs = downloads.assess_runs(sample)
    assert_rows(
        assessed_df,
        [
            (*select_fields(row, *assessed_df.columns[:-1]), len(row["records"]))
            for row in expected_runs
        ],
    )


def test_name_and_geometry_steps(sample, run):
    rows = sample["raw_arrondissements"] + sample["raw_green_spaces"]
    names = [(row["recordid"], row.get("l_aroff", row.get("nom_ev"))) for row in rows]
    assert_rows(
        run(steps.title_case),
        [(key, name, name and name.title()) for key, name in names],
    )
    geometries = [
        (row["recordid"], geometry.valid_rings(row["geom_coordinates"])) for row in rows
    ]
    assert_rows(
        run(steps.geometry_to_wkt),
        [(key, wkt.write_rings(rings)) for key, rings in geometries if rings],
    )


def test_air_quality_steps(sample, run):
    _, yearly_rows = duckdb_rows(sample, "air_quality_from_daily")
    assert_rows(run(steps.fill_nulls), [row[:-2] for row in yearly_rows])
    assert_rows(run(steps.weighted_index), [row[:-1] for row in yearly_rows])
    assert_rows(run(steps.quality_band), yearly_rows)
    assert_rows(run(steps.select_rename), [row[:2] + row[-2:] for row in yearly_rows])
    assert_rows(
        run(steps.global_average),
        [(len(yearly_rows), fmean(row[-2] for row in yearly_rows))],
    )
