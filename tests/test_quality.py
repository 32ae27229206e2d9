"""Test data-quality reports against a pure-Python reference implementation."""

import json

from cityshade.jobs import quality
from tests.brute.geometry import valid_rings
from tests.brute.keys import from_any, from_label, from_postcode
from tests.support import assert_rows, collect_rows

RULES = {
    "raw_trees": ("idbase", [("key", "arrondissement", from_label)]),
    "raw_green_spaces": (
        "recordid",
        [
            ("key", "adresse_codepostal", from_postcode),
            ("geometry", "geom_coordinates", valid_rings),
        ],
    ),
    "raw_cooling_spaces": ("recordid", [("key", "arrondissement", from_any)]),
    "raw_air_quality": ("recordid", []),
    "raw_arrondissements": (
        "recordid",
        [("geometry", "geom_coordinates", valid_rings)],
    ),
}


def expected_rejects(city, table):
    id_column, checks = RULES[table]
    for row in city[table]:
        for check_name, column, validator in checks:
            if not validator(value := row[column]):
                error_type = "missing" if value is None else "invalid"
                yield table, str(
                    row[id_column]
                ), f"{error_type}_{check_name}", value and value[:100]
                break


def test_every_dropped_row_is_reported_with_its_reason(spark, city):
    assert_rows(
        quality.rejected_rows(spark, city.folder),
        [row for table in RULES for row in expected_rejects(city, table)],
    )


def test_accepted_and_rejected_counts_sum_to_input_count(spark, city):
    def expected_counts(table):
        reasons = [reason for _, _, reason, _ in expected_rejects(city, table)]
        input_count = len(city[table])
        return (
            table,
            input_count,
            input_count - sum(reason.endswith("key") for reason in reasons),
            input_count - len(reasons),
        )

    assert_rows(
        quality.stage_row_counts(spark, city.folder), map(expected_counts, RULES)
    )


def test_preview_returns_full_rows_with_lowest_ids(spark, city):
    def json_round_trip(row):
        return json.loads(json.dumps(row), parse_constant=str)

    expected = [
        (table, row_no, str(row[id_column]), json_round_trip(row))
        for table, (id_column, _) in RULES.items()
        for row_no, row in enumerate(
            sorted(city[table], key=lambda row: row[id_column])[:3], 1
        )
    ]
    assert_rows(
        [
            (*row[:3], json.loads(row[3]))
            for row in collect_rows(quality.preview_rows(spark, city.folder))
        ],
        expected,
    )
