"""Identify under-planted green spaces and allocate a tree planting budget across grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityshade.operators.containment import join_points_to_outlines
from cityshade.operators.districts import DISTRICT_COLUMN
from cityshade.operators.outlines import project_valid_points, parse_outlines
from cityshade.operators.relational import union_batches
from cityshade.operators.trapezoids import (
    explode_to_tiles,
    decompose_into_trapezoids,
    with_area_in_tile,
)
from cityshade.plans.cooling import WALKING_DISTANCE_M
from cityshade.plans.green_area import get_district_outlines
from cityshade.plans.grid import (
    CELL_COLUMNS,
    CELL_SIZE_M,
    count_trees_by_cell,
    with_grid_cell,
    with_cell_centre,
    with_nearest_cooling,
)
from cityshade.plans.revisions import (
    REVISION_ORDER,
    get_latest_records,
    get_heatwave_refuges,
)
from cityshade.plans.trees import DISTRICT_TILE_M, count_trees_in_spaces
from cityshade.workspace import materialize

MIN_MODELLED_AREA_M2 = 1.0
MIN_EXPECTED_TREES = 2

TREE_BUDGET = 5000

# Planting in each cell is capped at this percentile of the tree counts across built-up cells.
TARGET_PERCENTILE = 0.75

# A cell with at least this much green area has no green-space deficit.
TARGET_GREEN_AREA_M2 = 0.3 * CELL_SIZE_M**2


def estimate_planting_needs(trees: DataFrame, green_spaces: DataFrame) -> DataFrame:
    """Fit a log-log regression of tree count on area, and flag spaces with less than half the expected count."""
    counts = count_trees_in_spaces(trees, green_spaces).drop("trees_per_hectare")
    spaces = materialize(counts.where(F.col("area_m2") >= MIN_MODELLED_AREA_M2))
    log_area = F.log("area_m2")
    log_trees = F.log1p("tree_count")
    slope = F.when(
        F.min(log_area) < F.max(log_area), F.regr_slope(log_trees, log_area)
    ).otherwise(0.0)
    intercept = F.zeroifnull(F.avg(log_trees) - slope * F.avg(log_area))
    fit = spaces.agg(slope.alias("slope"), intercept.alias("intercept")).first()
    expected = F.greatest(F.expm1(fit.intercept + fit.slope * log_area), F.lit(0.0))
    needs_planting = (expected >= MIN_EXPECTED_TREES) & (
        F.col("tree_count") < expected / 2
    )
    return spaces.withColumns(
        {
            "slope": F.lit(fit.slope),
            "expected_trees": expected,
            "needs_planting": needs_planting,
        }
    )


def build_planting_plan(
    trees: DataFrame,
    green_spaces: DataFrame,
    cooling_spaces: DataFrame,
    districts: DataFrame,
    budget: int = TREE_BUDGET,
) -> DataFrame:
    """Allocate up to `budget` trees across the built-up grid cells, stopping once every cell reaches the target."""
    return allocate_trees(
        compute_cell_metrics(trees, green_spaces, cooling_spaces, districts), budget
    )


def compute_cell_metrics(
    trees: DataFrame,
    green_spaces: DataFrame,
    cooling_spaces: DataFrame,
    districts: DataFrame,
) -> DataFrame:
    """Compute each built-up cell's district, `tree_count`, `green_m2` and `distance_m` to the nearest heatwave refuge.

    A cell is built up if it contains a tree, part of a current green space or a cooling space. Each cell is assigned
    to the district that covers its centre. Cells outside all districts are dropped because the city cannot plant there.
    """
    revisions = green_spaces.select(
        "nsq_espace_vert", *REVISION_ORDER, "geom_coordinates"
    )
    outlines = parse_outlines(get_latest_records(revisions, "nsq_espace_vert")).select(
        "outline"
    )
    green_tiles = with_area_in_tile(
        explode_to_tiles(decompose_into_trapezoids(outlines), CELL_SIZE_M, CELL_SIZE_M),
        CELL_SIZE_M,
    )
    cell_sources = [
        count_trees_by_cell(trees),
        green_tiles.selectExpr(
            "int(tile_x) AS cell_x", "int(tile_y) AS cell_y", "shared_m2"
        ),
        with_grid_cell(project_valid_points(cooling_spaces)).select(*CELL_COLUMNS),
    ]
    green_m2 = F.least(
        F.round(F.zeroifnull(F.sum("shared_m2"))), F.lit(float(CELL_SIZE_M**2))
    )
    cells = union_batches(cell_sources).groupBy(*CELL_COLUMNS)
    cells = cells.agg(
        F.zeroifnull(F.sum("tree_count")).alias("tree_count"),
        green_m2.alias("green_m2"),
    )
    cells_with_district = (
        join_points_to_outlines(
            with_cell_centre(cells),
            get_district_outlines(districts),
            DISTRICT_TILE_M,
            CELL_COLUMNS,
        )
        .where("is_covered")
        .groupBy(*cells.columns)
        .agg(F.min(DISTRICT_COLUMN).alias(DISTRICT_COLUMN))
    )
    return with_nearest_cooling(
        cells_with_district, get_heatwave_refuges(cooling_spaces, "lon", "lat")
    ).drop("recordid")


def allocate_trees(cells: DataFrame, budget: int) -> DataFrame:
    """Greedily allocate each tree in the budget to the cell with the highest marginal benefit.

    A cell's `need` is 1, plus up to 1 each for its green-space deficit, its distance from a refuge and its district's
    shortfall against the target. A tree's marginal benefit is the cell's need times the unfilled fraction of the
    target. The benefit decreases with each added tree, so selecting the top `budget` candidate trees is globally
    optimal, and only the top `budget` cells by first-tree benefit need to be considered.
    """
    cells = materialize(cells)
    target = int(
        cells.agg(F.ceil(F.percentile("tree_count", TARGET_PERCENTILE))).first()[0] or 1
    )
    district_gap = F.greatest(1 - F.avg("tree_count") / target, F.lit(0.0))
    district_gaps = cells.groupBy(DISTRICT_COLUMN).agg(
        district_gap.alias("district_gap")
    )
    green_gap = F.greatest(1 - F.col("green_m2") / TARGET_GREEN_AREA_M2, F.lit(0.0))
    cooling_gap = F.least(F.col("distance_m") / WALKING_DISTANCE_M, F.lit(1.0))
    # `district_gaps` has one row per district, so it is safe to broadcast.
    below_target = (
        cells.where(F.col("tree_count") < target)
        .join(F.broadcast(district_gaps), DISTRICT_COLUMN)
        .withColumn("need", 1 + green_gap + cooling_gap + F.col("district_gap"))
        .select(
            *CELL_COLUMNS,
            DISTRICT_COLUMN,
            "tree_count",
            "green_m2",
            "distance_m",
            "need"
        )
    )

    def select_top_by_benefit(df: DataFrame, count_column: str) -> DataFrame:
        benefit = F.col("need") * (target - F.col(count_column))
        return df.orderBy(benefit.desc(), F.desc("distance_m"), *CELL_COLUMNS).limit(
            budget
        )

    max_prior_count = F.least(F.lit(target), F.col("tree_count") + budget) - 1
    candidates = select_top_by_benefit(below_target, "tree_count").withColumn(
        "standing", F.explode(F.sequence("tree_count", max_prior_count))
    )
    allocations = (
        select_top_by_benefit(candidates, "standing")
        .groupBy(*below_target.columns)
        .agg(F.count("*").alias("trees_to_plant"))
    )
    return allocations.withColumn("target_count", F.lit(target).cast("bigint"))
