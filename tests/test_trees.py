"""Check tree analyses against brute-force references and evaluate models on a holdout set."""

import math
import statistics
from collections import Counter
from itertools import product

import numpy as np
import pytest

from cityshade.jobs import trees as jobs
from tests.brute import geometry
from tests.brute.keys import (
    DISTRICT_CODES,
    latest_records,
    distinct,
    from_label,
    group_by,
    heatwave_refuges,
)
from tests.sample_city import place, rectangle
from tests.support import assert_rows, append_tables, collect_rows


@pytest.fixture(scope="module")
def trees(city):
    return distinct(city["raw_trees"], "idbase")


@pytest.fixture(scope="module")
def space_counts(city, trees):
    _, points = geometry.project_valid_rows(trees)
    outlines = geometry.outlines_by_key(distinct(city["raw_green_spaces"], "recordid"))
    return [
        (key, geometry.net_area(parts), geometry.covers(parts, points).sum())
        for key, parts in outlines.items()
    ]


@pytest.fixture(scope="module")
def reordered(city, tmp_path_factory):
    """Write the tree records in reverse order, then append a duplicate set in a second file."""
    folder = append_tables(
        tmp_path_factory.mktemp("reordered"), raw_trees=city["raw_trees"][::-1]
    )
    return append_tables(folder, raw_trees=city["raw_trees"])


def districts_at(city, points):
    boundaries = geometry.outlines_by_key(city["raw_arrondissements"], "c_ar")
    codes = np.full(len(points), None)
    for number in sorted(set(boundaries) & set(range(1, 21)), reverse=True):
        codes[geometry.covers(boundaries[number], points)] = DISTRICT_CODES[number - 1]
    return codes


def cell_counts(trees):
    return Counter(
        map(tuple, (geometry.project_valid_rows(trees)[1] // 100).astype(int).tolist())
    )


def test_assigns_trees_to_districts_by_coordinates(spark, city, trees):
    valid_trees, points = geometry.project_valid_rows(trees)
    district_by_id = {
        tree["idbase"]: code
        for tree, code in zip(valid_trees, districts_at(city, points))
    }

    def build_expected_row(tree):
        label_code = from_label(tree["arrondissement"])
        spatial_code = district_by_id.get(tree["idbase"])
        statuses = {
            "no_position": tree["idbase"] not in district_by_id,
            "outside": spatial_code is None,
            "recovered": label_code is None,
            "agrees": label_code == spatial_code,
            "conflicts": True,
        }
        return (
            tree["idbase"],
            label_code,
            spatial_code,
            next(status for status, applies in statuses.items() if applies),
        )

    assert_rows(jobs.locate_trees(spark, city.folder), map(build_expected_row, trees))


@pytest.mark.with_giants
def test_trees_are_counted_in_every_space_that_covers_them(spark, city, space_counts):
    expected = [
        (key, area, count, count * 10000 / area if area else None)
        for key, area, count in space_counts
    ]
    assert_rows(
        jobs.trees_per_green_space(spark, city.folder), expected, tolerance=1e-5
    )


@pytest.mark.parametrize("pile", [0, 3, 400])
def test_counts_colocated_trees_and_ignores_duplicates(
    spark, tmp_path, large_lookups, pile
):
    # Synthetic tree and park records.
    plot = str([rectangle(0, 0, 100, 100)])
    empty_plot = str([rectangle(150, 0, 20, 100)])
    trees = [(tree_id, *place(99, 50)) for tree_id in range(pile)] * 2 + [
        (-1, None, None),
        (-2, *place(101, 50)),
    ]
    parks = [
        ("a", plot),
        ("a", plot),
        ("b", plot),
        ("c", empty_plot),
        ("d", None),
        ("e", "[]"),
        ("f", ""),
    ]
    folder = append_tables(
        tmp_path,
        raw_trees=[dict(zip(("idbase", "lon", "lat"), row)) for row in trees],
        raw_green_spaces=[
            dict(zip(("recordid", "geom_coordinates"), row)) for row in parks
        ],
    )
    counts_df = jobs.trees_per_green_space(spark, folder).select(
        "recordid", "tree_count"
    )
    assert_rows(counts_df, [("a", pile), ("b", pile), ("c", 0)])


def test_planting_need_matches_least_squares_fit(spark, city, space_counts):
    spaces = [space for space in space_counts if space[1] >= 1]
    log_values = [math.log(area) for _, area, _ in spaces], [
        math.log1p(count) for *_, count in spaces
    ]
    slope, intercept = statistics.linear_regression(*log_values) if spaces else (0, 0)

    def build_expected_row(key, area, count):
        predicted_count = max(math.exp(intercept + slope * math.log(area)) - 1, 0.0)
        return (
            key,
            area,
            count,
            slope,
            predicted_count,
            predicted_count >= 2 and count < predicted_count / 2,
        )

    assert_rows(
        jobs.planting_need_model(spark, city.folder),
        [build_expected_row(*s) for s in spaces],
        tolerance=1e-6,
    )


def test_grid_counts_and_smooths_over_neighbours(spark, city, trees):
    counts = cell_counts(trees)
    expected = [
        (
            x,
            y,
            count,
            sum(counts[x + dx, y + dy] for dx, dy in product((-1, 0, 1), repeat=2))
            / 0.09,
        )
        for (x, y), count in counts.items()
    ]
    assert_rows(jobs.tree_density_grid(spark, city.folder), expected)


def test_groves_are_connected_components_of_nearby_trees(spark, city, trees):
    valid_trees, points = geometry.project_valid_rows(trees)
    order = np.argsort(points[:, 0])
    ids, points = [valid_trees[i]["idbase"] for i in order], points[order]
    window_ends = np.searchsorted(points[:, 0], points[:, 0] + 11)
    edges = [
        (ids[i], ids[i + j])
        for i, end in enumerate(window_ends)
        for j in np.flatnonzero(np.linalg.norm(points[i:end] - points[i], axis=1) <= 10)
    ]
    expected = [
        (idbase, min(grove), len(grove))
        for idbase, grove in geometry.connected_components(ids, edges).items()
    ]
    assert_rows(jobs.tree_groves(spark, city.folder), expected)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, city, reordered
):
    groups = group_by(
        city["raw_trees"], lambda tree: from_label(tree["arrondissement"])
    )
    groups = {code: groups[code] for code in DISTRICT_CODES} | {
        "ALL": [tree for code in DISTRICT_CODES for tree in groups[code]]
    }
    rows = collect_rows(jobs.approx_distinct_trees(spark, city.folder))
    assert_rows(
        [row[:2] for row in rows],
        [(name, len(group)) for name, group in groups.items()],
    )
    for name, _, *estimates in rows:
        for estimate, column in zip(estimates, ("idbase", "adresse")):
            exact = len({tree[column] for tree in groups[name]} - {None})
            assert estimate == pytest.approx(exact, rel=0.03)
    assert_rows(
        jobs.approx_distinct_trees(spark, reordered),
        [(name, 2 * count, *rest) for name, count, *rest in rows],
    )


def test_audit_sample_is_unbiased_and_deterministic(spark, city, trees, reordered):
    trees_by_district = group_by(trees, lambda tree: from_label(tree["arrondissement"]))
    rows = jobs.tree_audit_sample(spark, city.folder).collect()
    samples_by_district = group_by(rows, "arrondissement")
    below_median = 0
    assert set(samples_by_district) == set(trees_by_district) - {None}
    for code, sampled_rows in samples_by_district.items():
        population = {tree["idbase"] for tree in trees_by_district[code]}
        size = min(50, len(population))
        assert sorted(row.draw_no for row in sampled_rows) == list(range(1, size + 1))
        assert len({row.idbase for row in sampled_rows} & population) == size
        assert {(row.population, row.weight) for row in sampled_rows} == {
            (len(population), len(population) / size)
        }
        median = statistics.median(population)
        below_median += sum(row.idbase < median for row in sampled_rows)
    assert abs(below_median - len(rows) / 2) <= 2.5 * math.sqrt(len(rows))
    assert_rows(jobs.tree_audit_sample(spark, reordered), rows)


def test_height_imputation_covers_all_trees_and_beats_mean_baseline_on_holdout(
    spark, city, trees
):
    def build_expected_row(tree):
        height = tree["hauteurenm"] if 1 <= (tree["hauteurenm"] or 0) <= 60 else None
        return (
            tree["idbase"],
            "impute" if height is None else "train" if tree["idbase"] % 5 else "test",
            height,
        )

    rows = jobs.tree_height_imputation(spark, city.folder).collect()
    assert_rows([row[:3] for row in rows], map(build_expected_row, trees))
    assert all(1 <= row.predicted_height <= 60 for row in rows)
    splits = group_by(rows, "data_role")
    train_mean = statistics.fmean(
        [row.measured_height for row in splits["train"]] or [0]
    )
    total_abs_error = sum(
        abs(row.measured_height - row.predicted_height) for row in splits["test"]
    )
    assert total_abs_error <= 0.6 * sum(
        abs(row.measured_height - train_mean) for row in splits["test"]
    )


def test_holdout_heights_do_not_leak_into_predictions(spark, sample, tmp_path):
    altered = [
        tree | {"hauteurenm": 60} if tree["idbase"] % 5 == 0 else tree
        for tree in sample["raw_trees"][::-1]
    ]
    before, after = (
        sorted(
            collect_rows(
                jobs.tree_height_imputation(spark, folder).select(
                    "idbase", "predicted_height"
                )
            )
        )
        for folder in (sample.folder, append_tables(tmp_path, raw_trees=altered))
    )
    assert before == after


def test_planting_plan_reports_correct_cell_metrics_and_respects_budget(
    spark, city, trees
):
    rows = jobs.tree_planting_plan(spark, city.folder, budget=150).collect()
    assert sum(row.trees_to_plant for row in rows) == (150 if trees else 0)
    assert len({(row.cell_x, row.cell_y) for row in rows}) == len(rows)

    counts, (_, sites) = cell_counts(trees), geometry.project_valid_rows(
        heatwave_refuges(city["raw_cooling_spaces"])
    )
    outlines = geometry.outlines_by_key(
        latest_records(city["raw_green_spaces"], "nsq_espace_vert")
    )
    spaces = [(parts, geometry.box(parts)) for parts in outlines.values()]
    for row in rows:
        corner = np.array([row.cell_x, row.cell_y]) * 100.0
        cell_polygon = [[corner + [[0, 0], [100, 0], [100, 100], [0, 100], [0, 0]]]]
        candidates = [
            parts
            for parts, box in spaces
            if (box[:2] <= corner + 100).all() and (box[2:] >= corner).all()
        ]
        green_area = sum(
            geometry.overlay_area(np.all, [cell_polygon, parts]) for parts in candidates
        )
        assert row.arrondissement == districts_at(city, corner[None] + 50)[0]
        assert row.tree_count == counts[row.cell_x, row.cell_y]
        assert row.green_m2 == pytest.approx(min(green_area, 10_000), abs=0.51)
        assert row.distance_m == pytest.approx(
            np.linalg.norm(sites - corner - 50, axis=1).min()
        )
        assert 0 < row.trees_to_plant <= row.target_count - row.tree_count
