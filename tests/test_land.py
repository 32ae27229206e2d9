"""Test green area per resident and the land-cover grid against brute-force reference implementations."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from cityshade.jobs import green_spaces as jobs
from cityshade.operators import containment, dissolve
from tests.brute import geometry
from tests.brute.keys import latest_records, distinct, from_postcode
from tests.sample_city import place, rectangle
from tests.support import assert_rows, append_tables


@pytest.fixture(scope="module")
def spaces(city):
    return list(
        geometry.outlines_by_key(
            latest_records(city["raw_green_spaces"], "nsq_espace_vert")
        ).values()
    )


def test_green_area_is_allocated_to_residents_within_radius(
    spark, city, spaces, monkeypatch
):
    monkeypatch.setattr(containment, "CROWDED_TILE_POINTS", 20)
    occupied_addresses = [
        row
        for row in distinct(city["raw_residents"], "address_id")
        if (row["habitants"] or 0) > 0
    ]
    addresses, points = geometry.project_valid_rows(occupied_addresses)
    residents = np.array([row["habitants"] for row in addresses], int)
    space_counts, area_shares = np.zeros_like(residents), np.zeros(len(residents))
    for parts in spaces:
        distances = geometry.distances_to_edges(points, geometry.edges(parts)).min(
            axis=1
        )
        within_radius = geometry.covers(parts, points) | (distances <= 300)
        space_counts += within_radius
        area_shares[within_radius] += geometry.net_area(parts) / max(
            residents[within_radius].sum(), 1
        )
    expected = [
        (
            row["address_id"],
            from_postcode(row["code_postal"]),
            row["habitants"],
            space_count,
            area_share,
        )
        for row, space_count, area_share in zip(addresses, space_counts, area_shares)
    ]
    assert_rows(jobs.green_area_per_resident(spark, city.folder), expected)


@pytest.mark.parametrize("has_spaces", [True, False])
def test_area_per_resident_ignores_duplicates_and_incomplete_rows(
    spark, tmp_path, large_lookups, has_spaces
):
    # These addresses and parks are synthetic test data.
    polygon = str([rectangle(0, 0, 100, 100)])
    addresses = [(1, 3, *place(50, 350))] * 2 + [
        (2, 1, *place(50, 350)),
        (3, 2, *place(50, 450)),
    ]
    addresses += [(4, None, *place(50, 50)), (5, 2, None, None)]
    parks = [("a", 1, polygon)] * 2 + [
        ("b", 2, polygon),
        ("c", None, polygon),
        ("d", 3, None),
        ("e", 4, "[]"),
        ("f", 5, ""),
    ]
    data_dir = append_tables(
        tmp_path,
        raw_residents=[
            dict(zip(("address_id", "habitants", "lon", "lat"), row))
            for row in addresses
        ],
        raw_green_spaces=[
            dict(zip(("recordid", "nsq_espace_vert", "geom_coordinates"), row))
            for row in parks
            if has_spaces
        ],
    )
    space_count = 2 if has_spaces else 0
    area_share = space_count * float(geometry.summed_area(polygon)) / 4
    expected = [
        (1, None, 3, space_count, area_share),
        (2, None, 1, space_count, area_share),
        (3, None, 2, 0, 0.0),
    ]
    assert_rows(jobs.green_area_per_resident(spark, data_dir), expected)


def test_overlapping_land_cover_is_assigned_to_highest_priority_class(
    spark, city, spaces
):
    ranked_shapes = [(3, parts) for parts in spaces]
    for row in distinct(city["raw_land_cover"], "cover_id"):
        if parts := geometry.outline(row["geom_coordinates"]):
            ranked_shapes.append(
                (
                    {"eau": 0, "bâtiment": 1}.get(
                        (row["nature"] or "").strip(" ").lower(), 2
                    ),
                    parts,
                )
            )
    shapes_by_cell, expected = defaultdict(list), []
    for rank, parts in ranked_shapes:
        west, south, east, north = (geometry.box(parts) // 100).astype(int).tolist()
        for cell in product(range(west, east + 1), range(south, north + 1)):
            shapes_by_cell[cell].append((rank, parts))

    def is_in_cell_and_any_shape(inside, axis=0):
        return inside[0] & np.any(inside[1:], axis=axis)

    for cell, shapes in shapes_by_cell.items():
        cell_polygon = [
            [100.0 * (np.array(cell) + [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)])]
        ]
        layers = (
            [parts for rank, parts in shapes if rank <= max_rank]
            for max_rank in range(4)
        )
        cumulative_areas = [
            (
                geometry.overlay_area(is_in_cell_and_any_shape, [cell_polygon, *layer])
                if layer
                else 0.0
            )
            for layer in layers
        ]
        if cumulative_areas[3] >= 1:
            areas = (
                *np.diff(cumulative_areas, prepend=0),
                10_000 - cumulative_areas[2],
            )
            expected.append(
                (*cell, *(float(area) if area >= 0.01 else 0.0 for area in areas))
            )
    assert_rows(jobs.land_cover_grid(spark, city.folder), expected, tolerance=1e-4)


def ranked_boxes(spark, num_tiles, shapes_per_tile, x_expr, y_expr, size):
    """Build ranked squares in each 100-metre tile, with south-west corners given as SQL expressions over `shape`."""
    boxes_df = spark.range(num_tiles * shapes_per_tile).selectExpr(
        f"id DIV {shapes_per_tile} AS tile_x", f"id % {shapes_per_tile} AS shape"
    )
    positioned_df = boxes_df.selectExpr(
        "*", f"tile_x * 100D + {x_expr} AS x", f"double({y_expr}) AS y"
    )
    piece_expr = f"struct(y AS y0, y + {size} AS y1, x AS left0, x AS left1, x + {size} AS right0, x + {size} AS right1)"
    return positioned_df.selectExpr(
        "tile_x",
        "0L AS tile_y",
        "shape",
        "int(shape % 2) AS rank",
        f"{piece_expr} AS piece",
    )


def test_disjoint_shapes_are_measured_in_one_pass_without_splitting(spark, monkeypatch):
    monkeypatch.setattr(
        dissolve, "materialize", lambda df: pytest.fail("merged pieces were stored")
    )
    areas_df = dissolve.compute_tile_areas(
        ranked_boxes(spark, 1, 12, "shape * 8", "shape", 6), [], 100.0, 25.0
    )
    assert_rows(areas_df, [(0, 0, shape_id % 2, 36.0) for shape_id in range(12)])


@pytest.mark.parametrize("shapes", [4, 60])
def test_tile_is_fully_dissolved_across_arrow_batches_and_iterations(
    spark, settings, large_lookups, shapes
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    areas_df = dissolve.compute_tile_areas(
        ranked_boxes(spark, 20, shapes, "shape", "1", 10), [], 100.0, 25.0
    )
    expected = [
        (tile, rank, area)
        for tile in range(20)
        for rank, area in enumerate([(shapes + 8) * 10.0, 10.0])
    ]
    assert_rows(areas_df.groupBy("tile_x", "rank").sum("covered_m2"), expected)
