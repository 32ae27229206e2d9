"""Spatial analysis and data quality checks for the tree register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityshade.functions.districts import explode_with_total, district_from_label
from cityshade.functions.numbers import density
from cityshade.functions.planar import net_area
from cityshade.operators.clusters import cluster_points
from cityshade.operators.containment import (
    join_points_to_outlines,
    find_points_near_outlines,
)
from cityshade.operators.districts import DISTRICT_COLUMN, build_district_codes
from cityshade.operators.lookup import LookupTable
from cityshade.operators.outlines import (
    project_valid_points,
    shape_id,
    parse_outlines,
    with_projected_position,
)
from cityshade.operators.relational import top_n_per_group, union_batches
from cityshade.plans.green_area import get_district_outlines
from cityshade.plans.indicators import clean_tree_districts
from cityshade.plans.revisions import distinct_records, distinct_trees
from cityshade.workspace import materialize

GROVE_GAP_M = 10.0
AUDIT_SAMPLE_SIZE = 50
M2_PER_HECTARE = 10_000

# A sketch of 2**14 hashes is exact below that cardinality, and has a standard error of 0.8 percent above it.
SKETCH_BITS = 14

# Tile sizes for the spatial joins of points to district boundaries and green spaces.
DISTRICT_TILE_M = 2048.0
SPACE_TILE_M = 64.0


def get_tree_positions(trees: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated trees with valid coordinates, projected to `x` and `y` in metres."""
    return project_valid_points(distinct_trees(trees, *columns, "lon", "lat"))


def compare_district_assignments(trees: DataFrame, districts: DataFrame) -> DataFrame:
    """Compare each tree's labelled district with the district that contains its coordinates."""
    labelled = trees.select(
        "idbase",
        district_from_label(F.col("arrondissement")).alias("labelled"),
        "lon",
        "lat",
    )
    # Deduplication partitions the trees by id, so the aggregation after the join avoids a second shuffle.
    points = with_projected_position(labelled.dropDuplicates(["idbase"]))
    matches = join_points_to_outlines(
        points, get_district_outlines(districts), DISTRICT_TILE_M, ["idbase"], "left"
    )
    status = """CASE
        WHEN NOT is_located THEN 'no_position'
        WHEN placed IS NULL THEN 'outside'
        WHEN labelled IS NULL THEN 'recovered'
        WHEN labelled = placed THEN 'agrees'
        ELSE 'conflicts'
    END AS status"""
    assignments = matches.groupBy("idbase").agg(
        F.first("labelled").alias("labelled"),
        F.some(F.isnotnull("x")).alias("is_located"),
        F.min(F.when(F.col("is_covered"), F.col(DISTRICT_COLUMN))).alias("placed"),
    )
    return assignments.selectExpr("idbase", "labelled", "placed", status)


def count_trees_in_spaces(trees: DataFrame, green_spaces: DataFrame) -> DataFrame:
    """Compute the tree count and trees per hectare for each green-space record.

    Each distinct shape and tree position is processed once. In dense areas, point-in-polygon tests run only near an
    outline's boundary, and interior trees are aggregated by tile.
    """
    spaces = green_spaces.withColumn("shape", shape_id())
    shapes = materialize(
        parse_outlines(
            spaces.select("shape", "geom_coordinates").dropDuplicates(["shape"])
        )
    )
    positions = get_tree_positions(trees).withColumn("amount", F.lit(1))
    contained_counts = find_points_near_outlines(
        shapes, positions, SPACE_TILE_M, may_repeat=True
    ).amounts
    areas = shapes.select("shape", net_area(F.col("outline")).alias("area_m2"))
    per_shape = union_batches([areas, contained_counts]).groupBy("shape")
    counts = per_shape.agg(
        F.max("area_m2").alias("area_m2"),
        F.zeroifnull(F.sum("amount")).alias("tree_count"),
    )
    per_hectare = density(F.col("tree_count") * M2_PER_HECTARE, F.col("area_m2"))
    records = LookupTable(counts, "shape").attach(
        distinct_records(spaces, "shape"), ["recordid"]
    )
    return records.select(
        "recordid", "area_m2", "tree_count", per_hectare.alias("trees_per_hectare")
    )


def find_groves(trees: DataFrame, gap_m: float = GROVE_GAP_M) -> DataFrame:
    """Cluster trees with valid coordinates into groves, each identified by its lowest tree id.

    A grove is a connected component of the graph that links trees at most `gap_m` apart.
    """
    clustered = cluster_points(get_tree_positions(trees), gap_m, "idbase").select(
        "idbase", "cluster"
    )
    sizes = clustered.groupBy("cluster").agg(
        F.min("idbase").alias("grove_id"), F.count("*").alias("grove_size")
    )
    return LookupTable(sizes, "cluster").attach(clustered, ["idbase"]).drop("cluster")


def estimate_distinct_counts(trees: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trees and addresses, per district and citywide, in a single scan.

    Theta sketches depend only on the set of values, so duplicates and row order do not affect the estimates.
    """
    # Hash the addresses because sketches ignore empty strings.
    address_hash = F.when(F.isnotnull("adresse"), F.xxhash64("adresse"))
    sketch_inputs = {
        "distinct_trees": F.col("idbase"),
        "distinct_addresses": address_hash,
    }
    sketches = (
        clean_tree_districts(trees)
        .groupBy(DISTRICT_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.theta_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
    )
    return (
        union_batches([sketches, build_district_codes(trees.sparkSession)])
        .withColumn(DISTRICT_COLUMN, explode_with_total(F.col(DISTRICT_COLUMN)))
        .groupBy(DISTRICT_COLUMN)
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            *(
                F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(
                    name
                )
                for name in sketch_inputs
            ),
        )
    )


def draw_audit_sample(
    trees: DataFrame, sample_size: int = AUDIT_SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a random sample of distinct trees, stratified by district, with each tree's sampling `weight`.

    Trees are ordered by a seeded hash of their id, so the sample does not depend on row order.
    """
    population = distinct_trees(clean_tree_districts(trees), DISTRICT_COLUMN)
    population_sizes = population.groupBy(DISTRICT_COLUMN).agg(
        F.count("*").alias("population")
    )
    sample = top_n_per_group(
        population,
        DISTRICT_COLUMN,
        [F.xxhash64(F.lit(seed), "idbase"), "idbase"],
        sample_size,
        "draw_no",
    )
    weight = F.col("population") / F.least("population", F.lit(sample_size))
    return sample.join(population_sizes, DISTRICT_COLUMN).select(
        DISTRICT_COLUMN, "draw_no", "idbase", "population", weight.alias("weight")
    )
