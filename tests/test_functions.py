"""Example-based and property-based tests for column functions."""

import math

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cityshade.functions import (
    air,
    delimited,
    districts,
    json_text,
    numbers,
    planar,
    projection,
    rings,
    text,
    wkt,
)
from tests import sample_city
from tests.brute import keys
from tests.brute import wkt as brute_wkt

few_examples = hypothesis_settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def apply_to_values(spark, column_fn, values, sql_type="string"):
    array_col = F.lit(list(values)).cast(f"array<{sql_type}>")
    result_df = (
        spark.range(1)
        .select(F.explode(array_col).alias("value"))
        .select(column_fn(F.col("value")))
    )
    return [row[0] for row in result_df.collect()]


def assert_cases(spark, column_fn, cases, sql_type="string"):
    assert dict(zip(cases, apply_to_values(spark, column_fn, cases, sql_type))) == cases


def indicator_area(coordinates):
    return planar.summed_area(rings.valid_rings(coordinates))


def box(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def test_district_from_label(spark):
    valid = {
        "PARIS 1ER ARRDT": "75001",
        "PARIS 20E ARRDT": "75020",
        "5": "75005",
        "07": "75007",
    }
    valid["1PARIS 2"] = "75012"
    invalid = [
        "PARIS 21E ARRDT",
        "paris 5e arrdt",
        " 5",
        "5\n",
        "HORS PARIS",
        "75005",
        "007",
        "0",
        "",
        "٥",
        None,
    ]
    assert_cases(spark, districts.district_from_label, valid | dict.fromkeys(invalid))


def test_district_from_postcode(spark):
    valid = dict.fromkeys(["75012", "75012.0", "750129"], "75012")
    assert_cases(
        spark,
        districts.district_from_postcode,
        valid | dict.fromkeys(["75116", " 75012", "7501", "75000", None]),
    )


def test_district_from_any(spark):
    variants = [
        "75017",
        "75017.0",
        " 75017\t",
        "\xa075017",
        "75017 Paris",
        "750179",
        "075017",
        "7.50179e4",
        "+75017.",
    ]
    invalid = [
        "75000",
        "75021",
        "75116",
        "17",
        "n/a",
        "",
        "7501",
        "inf",
        "NaN",
        "075017d",
        "-75017",
        "1e400",
        None,
    ]
    assert_cases(
        spark,
        districts.district_from_any,
        dict.fromkeys(variants, "75017") | dict.fromkeys(invalid),
    )
    assert_cases(
        spark, districts.district_from_any, {75017.9: "75017", 17.0: None}, "double"
    )


@few_examples
@given(
    st.lists(
        st.from_regex(
            r"\s?[+-]?0?7\.?50[0-2][0-9]\.?[0-9]?(e[0-4])?\s?", fullmatch=True
        ),
        min_size=50,
    )
)
def test_district_from_any_is_idempotent(spark, values):
    values = [value for value in values if not set(value) & set("\x1c\x1d\x1e\x1f")]
    cleaned_twice = apply_to_values(
        spark,
        lambda v: districts.district_from_any(districts.district_from_any(v)),
        values,
    )
    assert cleaned_twice == list(map(keys.from_any, values))


def test_district_from_number(spark):
    assert_cases(
        spark,
        districts.district_from_number,
        {7: "75007", 21: "75021", 116: "750116", None: None},
        "bigint",
    )


def test_title_case(spark):
    cases = {
        "hôtel-de-ville l'éLYSÉE 2e": "Hôtel-De-Ville L'Élysée 2E",
        " pré-l’île ": " Pré-L’Île ",
    }
    assert_cases(spark, text.title_case, cases | {"": "", None: None})


def test_weighted_index_and_quality_band(spark):
    cases = {
        "5 281 55 24 0 0": (3.195890410958904, "Dégradé"),
        "3 253 64 43 1 0": (3.287087912087912, "Dégradé"),
        "5 281 51 25 2 0": (3.1991758241758244, "Dégradé"),
        "0 0 0 0 0 0": (None, "Inconnu"),
        "- - - - - -": (None, "Inconnu"),
        "2 1 0 0 0 0": (2.0, "Bon"),
        "- 9 0 0 0 0": (3.0, "Moyen"),
        "0 0 0 9 0 0": (4.0, "Dégradé"),
        "0 0 0 1 1 0": (4.5, "Mauvais"),
    }

    def compute_index_and_band(day_counts):
        index = air.weighted_index(
            [F.split(day_counts, " ")[level].try_cast("bigint") for level in range(6)]
        )
        return F.struct(index, air.quality_band(index))

    assert_cases(spark, compute_index_and_band, cases)


def test_density_is_null_without_valid_area(spark):
    cases = {1824612.86048666: 922.3874480151976, 0.0: None, math.nan: None, None: None}
    assert_cases(
        spark,
        lambda area: numbers.density(F.lit(1683), numbers.m2_to_km2(area)),
        cases,
        "double",
    )


def test_number_parsing_is_strict(spark):
    invalid_integers = ["+7", " 7", "7.0", "2147483648"]
    invalid_doubles = ["1d", "NaN", "1e999", "0x1p1", "1\n"]
    assert_cases(
        spark,
        lambda v: numbers.parse_integer(v, "int"),
        {"-07": -7} | dict.fromkeys(invalid_integers),
    )
    assert_cases(
        spark,
        numbers.parse_double,
        {"-.5e1": -5.0, "2.": 2.0} | dict.fromkeys(invalid_doubles),
    )


@few_examples
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False) | st.floats(-180, 180),
        min_size=100,
    )
)
def test_formats_numbers_as_shortest_plain_decimals(spark, values):
    values += [2.0, 100.0, 0.0, 0.0005, 48.85, 1e7, 2e23, -1.5e-9]
    assert apply_to_values(spark, numbers.plain_decimal, values, "double") == list(
        map(brute_wkt.number, values)
    )


def test_parse_json_strict_rejects_invalid_input(spark):
    invalid = ["[1] x", "[1]]", "[1],[2]", "[1,]", "[1", "['1']", '[1, "2"]', "", None]
    assert_cases(
        spark,
        lambda v: json_text.parse_json_strict(v, "array<int>"),
        {" [1,\n2] ": [1, 2]} | dict.fromkeys(invalid),
    )


def test_splits_semicolon_delimited_lines(spark):
    cases = {
        "a;;": ["a", "", ""],
        '"a;""b""";"";c': ['a;"b"', "", "c"],
        '"a\nb"': ["a\nb"],
    }
    assert_cases(
        spark,
        delimited.split_semicolons,
        cases | dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', '"a"\n']),
    )


def test_parses_long_values_without_truncation(spark):
    line = ";".join(['"' + 'x""' * 50_000 + '"', *["y"] * 50_000])
    assert apply_to_values(spark, delimited.split_semicolons, [line]) == [
        ['x"' * 50_000, *["y"] * 50_000]
    ]
    linestring = "LINESTRING (" + ", ".join(f"{i} 0.5" for i in range(50_000)) + ")"
    assert apply_to_values(spark, wkt.normalized_geometry, [linestring]) == [
        ("wkt", linestring)
    ]


def test_projection_control_points(spark):
    positions = [[3, 46.5], [2.35, 48.85], [2, 90]]
    points = apply_to_values(
        spark, lambda p: projection.lambert93(p[0], p[1]), positions, "array<double>"
    )
    assert points[0] == pytest.approx((700000, 6600000), abs=0.001)
    assert points[1] == pytest.approx((652301.565, 6861302.726), abs=0.001)
    assert points[2] == (None, None)


def test_projected_area_matches_ellipsoid_area_on_standard_parallel(spark):
    semi_major = 6378137
    squared_eccentricity = 0.00669438002290
    side = math.radians(0.001)
    w = 1 - squared_eccentricity * math.sin(math.radians(49)) ** 2
    ellipsoid_area = (
        semi_major**2
        * (1 - squared_eccentricity)
        / w**2
        * math.cos(math.radians(49))
        * side**2
    )
    areas = apply_to_values(
        spark, indicator_area, [str(box(2.35, 48.9995, 2.351, 49.0005))]
    )
    assert areas == pytest.approx([ellipsoid_area], rel=1e-8)


def test_area_ignores_winding_start_vertex_and_closure_and_adds_holes(spark):
    shell = box(2.35, 48.85, 2.351, 48.851)
    hole = box(2.3502, 48.8502, 2.3504, 48.8504)
    variants = [
        shell,
        [shell],
        [shell[::-1]],
        [shell[:-1]],
        [shell[2:] + shell[1:2]],
        [shell, hole],
    ]
    areas = apply_to_values(spark, indicator_area, map(str, variants))
    assert areas == pytest.approx(
        [8159.704695] * 5 + [8159.704695 + 326.389382], rel=1e-8
    )


def test_geometry_normalization_is_idempotent(spark):
    normalized = [
        result.wkt
        for result in apply_to_values(
            spark, wkt.normalized_geometry, sample_city.EDGE_CASE_SHAPES
        )
        if result
    ]
    assert "POLYGON ((0 0, 4 0, 4 4, 0 0))" in normalized
    assert apply_to_values(spark, wkt.normalized_geometry, normalized) == [
        ("wkt", shape) for shape in normalized
    ]
