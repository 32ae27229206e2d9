"""Cooling-space analysis: facet counts, nearby trees, access gaps and new site selection."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityshade.functions.text import facet
from cityshade.operators.districts import DISTRICT_COLUMN, aggregate_by_district
from cityshade.operators.lookup import LookupTable
from cityshade.operators.outlines import project_valid_points
from cityshade.operators.proximity import anti_join_within_radius, sum_within_radius
from cityshade.operators.relational import create_literal_df, union_batches
from cityshade.plans.grid import (
    CELL_COLUMNS,
    CELL_SIZE_M,
    explode_cell_offsets,
    get_tree_cells,
    with_cell_centre,
)
from cityshade.plans.indicators import (
    cooling_space_counts,
    clean_cooling_space_districts,
    clean_tree_districts,
)
from cityshade.plans.revisions import (
    distinct_records,
    distinct_trees,
    get_heatwave_refuges,
)
from cityshade.plans.trees import get_tree_positions
from cityshade.plans.vegetation import measured_height
from cityshade.workspace import materialize

SHADE_RADIUS_M = 100
WALKING_DISTANCE_M = 300
NEW_SITE_COUNT = 10

FACETS = (
    "type_ilot",
    "statut_ouverture",
    "ouvert_24h",
    "canicule_ouverture",
    "ouverture_estivale_nocturne",
    "horaires_periode",
)

_COVERAGE_RADIUS_CELLS = WALKING_DISTANCE_M // CELL_SIZE_M
_COVERAGE_OFFSETS = [
    (dx, dy)
    for dx, dy in product(
        range(-_COVERAGE_RADIUS_CELLS, _COVERAGE_RADIUS_CELLS + 1), repeat=2
    )
    if dx**2 + dy**2 <= _COVERAGE_RADIUS_CELLS**2
]
_MAX_AFFECTED_CELLS_PER_SITE = len(
    {(a + c, b + d) for (a, b), (c, d) in product(_COVERAGE_OFFSETS, repeat=2)}
)


def count_by_facet(cooling_spaces: DataFrame) -> DataFrame:
    """Count cooling-space records by district and facet value, and add their share of the district total."""
    normalized = clean_cooling_space_districts(cooling_spaces).withColumns(
        {name: facet(F.col(name)) for name in FACETS}
    )
    counts = (
        normalized.unpivot(DISTRICT_COLUMN, list(FACETS), "facet", "facet_value")
        .groupBy(DISTRICT_COLUMN, "facet", "facet_value")
        .agg(F.count("*").alias("space_count"))
    )
    # The totals have one row per district, so they are safe to broadcast.
    with_totals = counts.join(
        F.broadcast(cooling_space_counts(cooling_spaces)), DISTRICT_COLUMN
    )
    return with_totals.selectExpr(
        *counts.columns, "space_count / cooling_space_count AS space_share"
    )


def summarize_nearby_trees(
    trees: DataFrame, cooling_spaces: DataFrame, radius_m: float = SHADE_RADIUS_M
) -> DataFrame:
    """Return the count and mean height of trees within `radius_m` of each cooling-space record with valid coordinates.

    Both sides are reduced to distinct positions before the spatial join.
    """
    tree_stats = (
        distinct_trees(
            trees.withColumn("height", measured_height()), "height", "lon", "lat"
        )
        .groupBy("lon", "lat")
        .agg(
            F.count("*").alias("trees"),
            F.count("height").alias("measured"),
            F.sum("height").alias("heights"),
        )
    )
    sites = project_valid_points(distinct_records(cooling_spaces, "lon", "lat"))
    records = LookupTable(
        sum_within_radius(project_valid_points(tree_stats), sites, radius_m), "x", "y"
    ).attach(sites, ["recordid"], "left")
    mean_height = F.try_divide("heights", "measured")
    return records.select(
        "recordid",
        F.zeroifnull("trees").alias("tree_count"),
        mean_height.alias("mean_height_m"),
    )


def compute_access_gaps(
    trees: DataFrame, cooling_spaces: DataFrame, distance_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Compute the share of each district with no nearby heatwave refuge, using trees as a proxy for population."""
    points = get_tree_positions(clean_tree_districts(trees), DISTRICT_COLUMN)
    sites = project_valid_points(get_heatwave_refuges(cooling_spaces, "lon", "lat"))
    unserved = anti_join_within_radius(
        points, sites, distance_m, ["idbase"]
    ).withColumn("is_unserved", F.lit(True))
    counts = aggregate_by_district(
        union_batches([points, unserved]),
        point_count=F.count_if(F.isnull("is_unserved")),
        unserved_count=F.count("is_unserved"),
    )
    return counts.withColumn(
        "unserved_share", F.try_divide("unserved_count", "point_count")
    )


def propose_sites(
    trees: DataFrame, cooling_spaces: DataFrame, site_count: int = NEW_SITE_COUNT
) -> DataFrame:
    """Greedily select cells for new sites, each covering the most cells that are still unserved.

    A site reduces the marginal gain of at most 113 cells. So before the last selection, at least one of the top
    `113 * (site_count - 1) + 1` candidates is unaffected and outranks every cell outside that list. Spark therefore
    ranks all cells once, and selecting from those candidates is equivalent to recomputing all gains after each site.
    """
    sites = project_valid_points(cooling_spaces.select("lon", "lat"))
    unserved = materialize(
        anti_join_within_radius(
            with_cell_centre(get_tree_cells(trees)),
            sites,
            WALKING_DISTANCE_M,
            CELL_COLUMNS,
        ).select(*CELL_COLUMNS)
    )
    candidates = (
        explode_cell_offsets(unserved, _COVERAGE_OFFSETS)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.expr("bit_or(shiftleft(1L, step_no)) AS steps"),
            F.expr("some(is_own) AS is_unserved"),
        )
        .where("is_unserved")
        .orderBy(F.bit_count("steps").desc(), *CELL_COLUMNS)
        .limit(_MAX_AFFECTED_CELLS_PER_SITE * max(site_count - 1, 0) + 1)
        .select(
            *CELL_COLUMNS,
            "steps",
            unserved.agg(F.count("*")).scalar().alias("unserved_count")
        )
        .collect()
    )
    coverage = {
        (x, y): {
            (x - dx, y - dy)
            for bit, (dx, dy) in enumerate(_COVERAGE_OFFSETS)
            if offset_mask >> bit & 1
        }
        for x, y, offset_mask, _ in candidates
    }
    selected_sites = []
    unserved_count = candidates[0].unserved_count if candidates else 0
    while coverage and len(selected_sites) < site_count:
        best_site = min(coverage, key=lambda cell: (-len(coverage[cell]), cell))
        served = coverage[best_site]
        unserved_count -= len(served)
        selected_sites.append(
            (len(selected_sites) + 1, *best_site, len(served), unserved_count)
        )
        coverage = {
            cell: covered - served
            for cell, covered in coverage.items()
            if cell not in served
        }
    schema = {
        "pick_no": "int",
        "cell_x": "int",
        "cell_y": "int",
        "cells_gained": "bigint",
        "cells_left": "bigint",
    }
    return create_literal_df(trees.sparkSession, selected_sites, schema)
