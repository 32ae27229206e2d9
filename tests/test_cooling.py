"""Test cooling access jobs against brute-force reference implementations."""

from itertools import product

import numpy as np
import pytest

from cityshade.jobs import cooling as jobs
from tests.brute.geometry import project_valid_rows
from tests.brute.keys import DISTRICT_CODES, distinct, from_label, heatwave_refuges
from tests.support import assert_rows


@pytest.fixture(scope="module")
def trees(city):
    return project_valid_rows(distinct(city["raw_trees"], "idbase"))


@pytest.fixture(scope="module")
def sites(city):
    return project_valid_rows(
        sorted(
            distinct(city["raw_cooling_spaces"], "recordid"),
            key=lambda row: row["recordid"],
        )
    )


@pytest.fixture(scope="module")
def nearest(trees, sites):
    """Map each grid cell containing a tree to the nearest cooling site's record ID and distance."""
    nearest_by_cell = {}
    for cell in set(map(tuple, (trees[1] // 100).astype(int).tolist())):
        distances = np.linalg.norm(sites[1] - (np.array(cell) * 100 + 50), axis=1)
        nearest_by_cell[cell] = (
            sites[0][distances.argmin()]["recordid"],
            distances.min(),
        )
    return nearest_by_cell


def test_counts_trees_within_radius(spark, city, trees, sites):
    heights = np.array([tree["hauteurenm"] or 0 for tree in trees[0]])

    def build_expected_row(site, position):
        nearby_heights = heights[np.linalg.norm(trees[1] - position, axis=1) <= 100]
        valid_heights = nearby_heights[(nearby_heights >= 1) & (nearby_heights <= 60)]
        return (
            site["recordid"],
            len(nearby_heights),
            valid_heights.mean() if len(valid_heights) else None,
        )

    assert_rows(
        jobs.trees_near_cooling_spaces(spark, city.folder),
        map(build_expected_row, *sites),
    )


def test_finds_nearest_site_at_any_distance(spark, city, nearest):
    assert_rows(
        jobs.nearest_cooling_space(spark, city.folder),
        [(*cell, *site) for cell, site in nearest.items()],
    )


def test_access_gaps_count_trees_outside_refuge_coverage(spark, city, trees):
    _, open_sites = project_valid_rows(heatwave_refuges(city["raw_cooling_spaces"]))
    tree_districts = np.array(
        [from_label(tree["arrondissement"]) for tree in trees[0]], dtype=object
    )

    def build_expected_row(code):
        points = trees[1][tree_districts == code]
        unserved = sum(
            not (np.linalg.norm(open_sites - point, axis=1) <= 300).any()
            for point in points
        )
        return (
            code,
            len(points),
            unserved,
            unserved / len(points) if len(points) else None,
        )

    assert_rows(
        jobs.cooling_access_gaps(spark, city.folder),
        map(build_expected_row, DISTRICT_CODES),
    )


@pytest.mark.parametrize("site_count", [2, 10])
def test_site_selection_matches_greedy_max_coverage(spark, city, nearest, site_count):
    unserved, expected = {
        cell for cell, (_, distance) in nearest.items() if distance > 300
    }, []

    def get_covered_cells(cell):
        offsets = (
            offset
            for offset in product(range(-3, 4), repeat=2)
            if offset[0] ** 2 + offset[1] ** 2 <= 9
        )
        return {(cell[0] + dx, cell[1] + dy) for dx, dy in offsets} & unserved

    while unserved and len(expected) < site_count:
        site = max(sorted(unserved), key=lambda cell: len(get_covered_cells(cell)))
        newly_covered = get_covered_cells(site)
        unserved -= newly_covered
        expected.append((len(expected) + 1, *site, len(newly_covered), len(unserved)))
    assert_rows(jobs.cooling_site_selection(spark, city.folder, site_count), expected)


def test_neighbourhood_cluster_inertia_is_close_to_best_of_ten_kmeans_runs(
    spark, city, nearest
):
    rows = jobs.neighbourhood_types(spark, city.folder).collect()
    assert_rows(
        [(*row[:2], row.distance_m) for row in rows],
        [(*cell, site[1]) for cell, site in nearest.items()],
    )
    if not rows:
        return
    values = np.array([row[2:5] for row in rows])
    cluster_ids = np.array([row.cell_type for row in rows])
    features = (np.log1p(values) - np.log1p(values).mean(axis=0)) / np.log1p(
        values
    ).std(axis=0)

    def compute_inertia(labels):
        return sum(
            ((features[labels == k] - features[labels == k].mean(axis=0)) ** 2).sum()
            for k in set(labels)
        )

    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(
            np.unique(features, axis=0), 5, replace=False
        )
        for _ in range(100):
            labels = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [features[labels == k].mean(axis=0) for k in set(labels)]
            )
        return labels

    assert set(cluster_ids) == {1, 2, 3, 4, 5}
    means = [values[cluster_ids == k, 0].mean() for k in range(1, 6)]
    assert means == sorted(means)
    assert compute_inertia(cluster_ids) <= 1.05 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(10)
    )
