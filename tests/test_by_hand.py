"""Test jobs on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from cityshade.cli import find_jobs
from cityshade.plans import dashboard
from cityshade.plans.indicators import (
    AIR_QUALITY,
    COOLING_SPACES,
    GREEN_SPACES,
    TREE_DENSITY,
)
from cityshade.schemas import to_ddl
from tests.brute import geometry
from tests.brute.keys import DISTRICT_CODES
from tests.sample_city import rectangle
from tests.support import assert_rows, append_tables, collect_rows

PLOT = str([rectangle(0, 0, 100, 100)])
PLOT_M2 = float(geometry.summed_area(PLOT))
PLOT_KM2 = PLOT_M2 / 1e6

# The city's published figures for districts 1 to 20: green area in km2, trees per km2 and cooling space count.
# These are real values; all other rows in this module are synthetic.
PUBLISHED = [
    (0.005365055924839567, 922.3874480151976, 8),
    (0.0041742225620609325, 597.2837242841008, 4),
    (0.025135517089857302, 1096.6084471383836, 12),
    (0.05192088681552821, 1818.7093165814385, 21),
    (0.06619920078073702, 1140.4382693070659, 27),
    (0.030148750247476014, 842.0434333978611, 15),
    (0.04807681565834467, 2133.7109982235293, 27),
    (0.14673392156521287, 1973.6928256227097, 11),
    (0.017508269892972557, 660.6059021258066, 8),
    (0.05873063122352733, 1297.4889597581578, 22),
    (0.08196120127460023, 1719.3017293434236, 36),
    (1.0048075232236775, 816.2535962679854, 225),
    (0.2878019603071494, 2482.8965719744506, 60),
    (0.15723651435006772, 2185.0878166404686, 57),
    (0.39183114274020964, 2135.6106698830604, 61),
    (0.7704745041372691, 1062.1441595942233, 170),
    (0.4001467714163552, 2133.419134126759, 55),
    (0.4527185937378793, 1899.4167018848789, 49),
    (0.36612105736828393, 2248.4593584874597, 46),
    (0.8458718919383031, 2777.830684310012, 67),
]


def day(offset):
    """Return the date `offset` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(offset)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    def make_rows(columns, *rows):
        return [dict(zip(columns.split(), row)) for row in rows]

    def make_bulletin(zone, day_offset, level, postcode, hour=0):
        return zone, day(day_offset), datetime(2024, 6, 1, hour), postcode, level

    folder = append_tables(
        tmp_path_factory.mktemp("by_hand"),
        raw_arrondissements=make_rows("c_ar surface", (1, 1e6), (2, 2e6), (3, 5e5)),
        raw_trees=make_rows(
            "idbase arrondissement genre circonferenceencm",
            *[(1, "PARIS 1ER ARRDT", "Acer", 100)] * 2,
            (2, "PARIS 1ER ARRDT", " TILIA", 200),
            (3, "2", "Acer", 0),
            (4, "2", "ACER", 300),
            (5, "3", None, None),
            (6, "BOIS", "Acer", 100),
        ),
        raw_green_spaces=make_rows(
            "recordid record_timestamp nsq_espace_vert adresse_codepostal type_espace geom_coordinates",
            ("a", "t1", 1, "75001", "Square", PLOT),
            ("b", "t2", 1, "75002.0", " SQUARE", PLOT),
            ("c", "t1", 2, "75002.0", None, PLOT),
            *[("d", "t1", 3, "75003", "square", PLOT)] * 2,
            ("e", "t1", None, "75003", "square", PLOT),
        ),
        raw_cooling_spaces=make_rows(
            "recordid record_timestamp identifiant arrondissement statut_ouverture canicule_ouverture",
            ("d", "t4", 1, "75001", "Ouvert", "Oui"),
            ("a", "t1", 1, "75001", "Ouvert", "Oui"),
            ("b", "t2", 1, "75001", " OUVERT", "oui"),
            ("c", "t3", 1, "75002", "", "Non"),
            *[("e", "t1", 2, "075003", "Fermé", None)] * 2,
        ),
        raw_air_quality=make_rows("annee", (2020,)),
        raw_shapes=[],
        raw_air_daily=make_rows(
            "code_zone date_ech date_dif code_postal indice",
            make_bulletin(1, -1, 4, "75001"),
            make_bulletin(1, 0, 1, "75001"),
            make_bulletin(1, 0, 6, "75001", hour=1),
            make_bulletin(1, 1, 4, "75001"),
            make_bulletin(1, 1, 0, "75001", hour=1),
            make_bulletin(1, 30, 2, "75001"),
            make_bulletin(2, 0, 1, "75002"),
        ),
    )
    return lambda job_name, condition="true": collect_rows(
        find_jobs()[job_name](spark, folder).where(condition)
    )


def test_daily_air_quality_aggregations(run):
    assert_rows(run("air_pollution_episodes"), [(1, day(-1), day(1), 3, 6)])
    yearly = (1, 2023, 0, 0, 0, 1, 0, 0, 4.0, "Dégradé"), (
        1,
        2024,
        0,
        1,
        0,
        1,
        0,
        1,
        4.0,
        "Dégradé",
    )
    assert_rows(
        run("air_quality_from_daily"),
        [*yearly, (2, 2024, 1, 0, 0, 0, 0, 0, 1.5, "Bon")],
    )
    windows = (
        (day(-1), 1, 4.0),
        (day(0), 2, 4.5),
        (day(1), 3, 13 / 3),
        (day(30), 2, 3.5),
    )
    assert_rows(
        run("air_quality_rolling_mean"),
        [*((1, *window, 4.0) for window in windows), (2, day(0), 1, 1.5, 1.5)],
    )
    first_district = ("75001", 2023, 1, 4.0, 4.0, 3.0), (
        "75001",
        2024,
        3,
        4.0,
        3.375,
        3.0,
    )
    assert_rows(
        run("tree_density_vs_air_quality"),
        [*first_district, ("75002", 2024, 1, 1.5, 3.375, 1.0)],
    )


def test_cooling_facets_and_history(run):
    counts = ("75001", "ouvert", 3), ("75002", "(none)", 1), ("75003", "fermé", 2)
    expected = [
        (code, "statut_ouverture", value, count, 1.0) for code, value, count in counts
    ]
    assert_rows(run("cooling_facet_counts", "facet = 'statut_ouverture'"), expected)
    open_state = "75001", "ouvert", True
    periods = (
        (1, 1, *open_state, "t1", "t3"),
        (1, 2, "75002", None, False, "t3", "t4"),
        (1, 3, *open_state, "t4", None),
    )
    assert_rows(
        run("cooling_space_history"),
        [*periods, (2, 1, "75003", "fermé", False, "t1", None)],
    )


def test_distinct_keys_and_primary_key_violations(run):
    trees = (
        ("PARIS 1ER ARRDT", "75001", 3),
        ("2", "75002", 2),
        ("3", "75003", 1),
        ("BOIS", None, 1),
    )
    green = ("75001", "75001", 1), ("75002.0", "75002", 2), ("75003", "75003", 3)
    cooling = ("75001", "75001", 3), ("75002", "75002", 1), ("075003", "75003", 2)
    keys_by_table = {
        "raw_trees": trees,
        "raw_green_spaces": green,
        "raw_cooling_spaces": cooling,
    }
    assert_rows(
        run("distinct_keys"),
        [(table, *row) for table, rows in keys_by_table.items() for row in rows],
    )
    violations = [
        ("raw_trees", 1, "repeated", 2, 1),
        ("raw_green_spaces", 1, "repeated", 2, 2),
        ("raw_green_spaces", 3, "repeated", 2, 1),
        ("raw_green_spaces", None, "missing", 1, 1),
        ("raw_cooling_spaces", 1, "repeated", 4, 4),
        ("raw_cooling_spaces", 2, "repeated", 2, 1),
    ]
    assert_rows(run("primary_key_violations"), violations)


def test_scorecard_and_correlations(run):
    scores = [
        ("75001", 1.0, 3, 3.0, PLOT_KM2, PLOT_KM2, 3, 3.0, 1, 2, 2),
        ("75002", 2.0, 2, 1.0, 2 * PLOT_KM2, PLOT_KM2, 1, 0.5, 3, 2, 3),
        ("75003", 0.5, 1, 2.0, 3 * PLOT_KM2, 6 * PLOT_KM2, 2, 4.0, 2, 1, 1),
        ("75004", None, 0, None, 0.0, None, 0, None, None, None, None),
    ]
    assert_rows(run("district_scorecard", "arrondissement <= '75004'"), scores)
    correlations = [
        ("green_km2", "tree_density", 3, -0.5, -0.5, -0.5 / PLOT_KM2, 3.0),
        ("tree_density", "cooling_space_count", 3, 1.0, 1.0, 1.0, 0.0),
        ("green_km2", "cooling_space_count", 3, -0.5, -0.5, -0.5 / PLOT_KM2, 3.0),
    ]
    assert_rows(run("indicator_correlations"), correlations)


def test_green_area_and_vegetation(run):
    plot_counts = [
        ("75001", "square", 1),
        ("75002", "square", 1),
        ("75002", "(none)", 1),
        ("75003", "square", 3),
    ]
    plot_counts += [("75001", "ALL", 1), ("75002", "ALL", 2), ("75003", "ALL", 3)]
    plot_counts += [("ALL", "square", 5), ("ALL", "(none)", 1), ("ALL", "ALL", 6)]
    assert_rows(
        run("green_area_by_type"), [(*row, row[2] * PLOT_M2) for row in plot_counts]
    )
    vegetation = [
        ("75001", 2, 5 / (4 * math.pi), 2, math.log(2), PLOT_KM2),
        ("75002", 1, 9 / (4 * math.pi), 1, 0.0, 2 * PLOT_KM2),
        ("75003", 0, 0.0, 0, 0.0, 3 * PLOT_KM2),
    ]
    assert_rows(run("vegetation_proxy", "green_km2 > 0"), vegetation)


def test_streaming_jobs_deduplicate_by_key(run):
    densities = [("75001", 2, 1.0, 2.0), ("75002", 2, 2.0, 1.0), ("75003", 1, 0.5, 2.0)]
    assert_rows(run("stream_tree_density", "tree_count > 0"), densities)
    assert_rows(
        run("stream_green_space_area", "space_count > 0"),
        [("75002", 2, 2 * PLOT_M2), ("75003", 1, PLOT_M2)],
    )
    sites = [
        (1, "d", "t4", "75001", "ouvert", True),
        (2, "e", "t1", "75003", "fermé", False),
    ]
    assert_rows(run("stream_cooling_spaces"), sites)
    weeks = [
        ("75001", day(-7), 1, 1, 4.0),
        ("75001", day(0), 2, 2, 4.5),
        ("75001", day(28), 1, 0, 3.0),
    ]
    assert_rows(
        run("stream_air_quality_windows"), [*weeks, ("75002", day(0), 1, 0, 1.5)]
    )


@pytest.mark.parametrize(
    ("districts", "figures"),
    [
        (
            PUBLISHED,
            (5.212964432254352, 1597.1694873483486, "75012", 0.2606482216127176),
        ),
        (
            [(0.1, 1000.0, 7), (0.0, 0.0, 9), (0.4, 2000.0, 9)],
            (0.5, 1500.0, "75002", 0.25),
        ),
    ],
)
def test_kpis_use_unweighted_means_of_positive_values(spark, districts, figures):
    indexes = (3.195890410958904, 3.287087912087912, 3.1991758241758244, None)
    by_code = list(zip(DISTRICT_CODES, districts))
    indicator_rows = [
        (AIR_QUALITY, [(year, index, "") for year, index in enumerate(indexes, 2021)]),
        (GREEN_SPACES, [(code, km2 * 1e6, km2) for code, (km2, _, _) in by_code]),
        (
            TREE_DENSITY,
            [(code, round(density), 1.0, density) for code, (_, density, _) in by_code],
        ),
        (COOLING_SPACES, [(code, count) for code, (_, _, count) in by_code]),
    ]
    dfs = (
        spark.createDataFrame(rows, to_ddl(indicator.columns))
        for indicator, rows in indicator_rows
    )
    for actual, expected in zip(
        dashboard.compute_kpis(*dfs).first(), (3.22738471574088, *figures), strict=True
    ):
        assert actual == expected or math.isclose(actual, expected, rel_tol=1e-12)
