"""Test green space jobs against brute-force reference implementations."""

import math

import numpy as np
import pytest

from cityshade.jobs import green_spaces as jobs
from cityshade.operators import overlay
from tests.brute import geometry
from tests.brute.keys import (
    DISTRICT_CODES,
    latest_records,
    distinct,
    from_any,
    from_postcode,
    group_by,
    heatwave_refuges,
)
from tests.sample_city import rectangle
from tests.support import assert_rows, append_tables

AREA_TOLERANCE = 1e-4


@pytest.fixture(scope="module")
def spaces(city):
    return city["raw_green_spaces"]


@pytest.fixture(scope="module")
def outlines(spaces):
    return geometry.outlines_by_key(distinct(spaces, "recordid"))


def group_by_district(rows):
    return group_by(rows, lambda row: from_postcode(row["adresse_codepostal"]))


def true_area(row):
    return geometry.net_area_from_json(row["geom_coordinates"])


def total(values):
    return sum((value for value in values if value is not None), 0.0)


def test_reconciliation_breaks_down_area_discrepancies(spark, city, spaces):
    all_records = group_by_district(spaces)
    latest = group_by_district(latest_records(spaces, "nsq_espace_vert"))
    expected = [
        (
            code,
            total(
                geometry.summed_area(row["geom_coordinates"])
                for row in all_records[code]
            ),
            total(map(true_area, all_records[code])),
            total(map(true_area, latest[code])),
            total(
                area
                for row in latest[code]
                if 0 < (area := row["surface_totale_reelle"] or 0) < math.inf
            ),
            len(latest[code]),
            sum(true_area(row) is None for row in latest[code]),
        )
        for code in DISTRICT_CODES
    ]
    assert_rows(jobs.green_area_reconciliation(spark, city.folder), expected)


def test_ranks_largest_spaces_using_latest_records(spark, city, spaces):
    latest = group_by_district(
        filter(true_area, latest_records(spaces, "nsq_espace_vert"))
    )
    expected = []
    for code in DISTRICT_CODES:
        ranked = sorted(
            latest[code],
            key=lambda row: (-round(true_area(row), 5), row["nsq_espace_vert"]),
        )
        total_area = total(map(true_area, ranked))
        for rank, row in enumerate(ranked[:10], 1):
            expected.append(
                (
                    code,
                    rank,
                    row["nsq_espace_vert"],
                    row["nom_ev"],
                    true_area(row),
                    true_area(row) / total_area,
                )
            )
    assert_rows(jobs.largest_green_spaces(spark, city.folder), expected, tolerance=1e-7)


def test_heatwave_area_counts_each_linked_space_once_per_district(spark, city, spaces):
    areas = {
        row["nsq_espace_vert"]: true_area(row)
        for row in latest_records(spaces, "nsq_espace_vert")
    }
    sites = group_by(
        heatwave_refuges(city["raw_cooling_spaces"]),
        lambda row: from_any(row["arrondissement"]),
    )
    expected = []
    for code in DISTRICT_CODES:
        space_ids = [site["nsq_espace_vert"] for site in sites[code]]
        matched_ids = set(space_ids) & set(areas)
        unmatched_count = sum(space_id not in areas for space_id in space_ids)
        expected.append(
            (
                code,
                len(space_ids),
                unmatched_count,
                len(matched_ids),
                total(map(areas.get, matched_ids)),
            )
        )
    assert_rows(jobs.heatwave_green_area(spark, city.folder), expected)


def test_approx_percentiles_are_within_one_percent_rank_error(spark, city, spaces):
    valid = group_by_district(
        row for row in spaces if geometry.valid_rings(row["geom_coordinates"])
    )
    groups = {
        code: [geometry.summed_area(row["geom_coordinates"]) for row in valid[code]]
        for code in DISTRICT_CODES
    }
    groups["ALL"] = [area for areas in groups.values() for area in areas]
    groups = {
        name: sorted(area for area in areas if area is not None)
        for name, areas in groups.items()
    }

    rows = jobs.approx_green_area_quantiles(spark, city.folder).collect()
    expected = [
        (name, pct, len(areas))
        for name, areas in groups.items()
        if areas
        for pct in (10, 50, 90, 99)
    ]
    assert_rows([row[:3] for row in rows], expected)
    for name, pct, count, area in rows:
        min_rank = max(count * (pct - 1) // 100, 1)
        max_rank = min(math.ceil(count * (pct + 1) / 100), count)
        assert (
            groups[name][min_rank - 1] * (1 - 1e-6)
            <= area
            <= groups[name][max_rank - 1] * (1 + 1e-6)
        )


@pytest.mark.with_giants
def test_overlaps_match_exact_intersection_areas(spark, city, spaces, outlines):
    space_ids = {row["recordid"]: row["nsq_espace_vert"] for row in spaces}
    expected = [
        (a, b, overlap_area, space_ids[a] is not None and space_ids[a] == space_ids[b])
        for a, b in geometry.nearby_pairs(outlines, 0)
        if (overlap_area := geometry.overlay_area(np.all, [outlines[a], outlines[b]]))
        >= 1
    ]
    assert_rows(
        jobs.green_space_overlaps(spark, city.folder),
        expected,
        tolerance=AREA_TOLERANCE,
    )


@pytest.mark.parametrize("block", [3, overlay.PIECES_PER_BLOCK])
def test_overlaps_are_unique_with_dense_large_duplicate_and_empty_shapes(
    spark, tmp_path, monkeypatch, large_lookups, block
):
    monkeypatch.setattr(overlay, "PIECES_PER_BLOCK", block)
    # These parks are synthetic test data.
    plot, shifted, large = (
        str([rectangle(xy, xy, side, side)])
        for xy, side in ((0, 100), (30, 100), (60, 20_000))
    )
    parks = [
        ("a", 1, plot),
        ("a", 1, plot),
        ("b", None, plot),
        ("c", 1, shifted),
        ("d", None, large),
    ]
    parks += [("e", 2, None), ("f", 2, None), ("g", 3, "[]"), ("h", 3, "")]
    rows = [
        dict(zip(("recordid", "nsq_espace_vert", "geom_coordinates"), park))
        for park in parks
    ]
    outlines = geometry.outlines_by_key(rows)
    expected = [
        (a, b, geometry.overlay_area(np.all, [outlines[a], outlines[b]]), a + b == "ac")
        for a, b in ("ab", "ac", "ad", "bc", "bd", "cd")
    ]
    overlaps_df = jobs.green_space_overlaps(
        spark, append_tables(tmp_path, raw_green_spaces=rows)
    )
    assert_rows(overlaps_df, expected, tolerance=AREA_TOLERANCE)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.with_giants
def test_dissolved_area_matches_union_area(spark, city, spaces, outlines):
    by_district = group_by_district(
        row for row in distinct(spaces, "recordid") if row["recordid"] in outlines
    )
    rows = jobs.dissolved_green_area(spark, city.folder).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(code, len(by_district[code])) for code in DISTRICT_CODES],
    )
    for code, count, area in rows:
        shapes = {
            row["recordid"]: outlines[row["recordid"]] for row in by_district[code]
        }
        components = set(
            map(
                frozenset,
                geometry.connected_components(
                    shapes, geometry.nearby_pairs(shapes, 0)
                ).values(),
            )
        )
        union_area = total(
            geometry.overlay_area(np.any, [shapes[key] for key in component])
            for component in components
        )
        assert area == pytest.approx(union_area, abs=1.0 if count else 0)


@pytest.mark.with_giants
def test_area_is_clipped_to_district_boundaries(spark, city, outlines):
    boundaries = geometry.outlines_by_key(city["raw_arrondissements"], "c_ar")
    expected = []
    for number, code in enumerate(DISTRICT_CODES, 1):
        clipped_areas = []
        if number in boundaries:
            district_bbox = geometry.box(boundaries[number])
            for parts in outlines.values():
                space_bbox = geometry.box(parts)
                if (space_bbox[:2] <= district_bbox[2:]).all() and (
                    space_bbox[2:] >= district_bbox[:2]
                ).all():
                    clipped_areas.append(
                        geometry.overlay_area(np.all, [parts, boundaries[number]])
                    )
        non_sliver_areas = [area for area in clipped_areas if area >= 0.01]
        expected.append((code, len(non_sliver_areas), total(non_sliver_areas)))
    assert_rows(
        jobs.green_area_by_boundary(spark, city.folder),
        expected,
        tolerance=AREA_TOLERANCE,
    )


@pytest.mark.with_giants
def test_corridors_are_connected_components_of_nearby_spaces(spark, city, outlines):
    edges = [
        (a, b)
        for a, b in geometry.nearby_pairs(outlines, 30)
        if geometry.gap(outlines[a], outlines[b]) <= 30
    ]
    areas = {key: geometry.net_area(parts) for key, parts in outlines.items()}
    components = geometry.connected_components(outlines, edges)
    expected = [
        (key, min(members), len(members), total(map(areas.get, members)))
        for key, members in components.items()
    ]
    assert_rows(
        jobs.green_corridors(spark, city.folder), expected, tolerance=AREA_TOLERANCE
    )
