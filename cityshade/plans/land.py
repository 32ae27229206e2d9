"""Accessible green area per resident and land cover by grid cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.districts import district_from_postcode
from cityshade.functions.planar import net_area
from cityshade.functions.text import normalise_category
from cityshade.operators.containment import (
    ProximityMatches,
    find_points_near_outlines,
    sum_by_point,
)
from cityshade.operators.dissolve import compute_tile_areas
from cityshade.operators.districts import DISTRICT_COLUMN
from cityshade.operators.lookup import LookupTable
from cityshade.operators.outlines import project_valid_points, shape_id, parse_outlines
from cityshade.operators.relational import union_batches
from cityshade.operators.trapezoids import explode_to_tiles, decompose_into_trapezoids
from cityshade.plans.cooling import WALKING_DISTANCE_M
from cityshade.plans.grid import CELL_COLUMNS, CELL_SIZE_M
from cityshade.plans.revisions import REVISION_ORDER, get_latest_records
from cityshade.workspace import materialize

# In priority order: where classes overlap, the area is assigned to the first one.
COVER_CLASSES = ("water", "building", "paved", "green")
COVER_CLASS_BY_NATURE = {"eau": "water", "bâtiment": "building"}

MIN_COVER_AREA_M2 = 1.0
MIN_CLASS_AREA_M2 = 0.01

# Split cells into strips to reduce the number of shapes processed together.
STRIPS_PER_CELL = 4
ADDRESS_TILE_M = 256.0


def compute_area_per_resident(
    residents_df: DataFrame,
    green_spaces_df: DataFrame,
    distance_m: float = WALKING_DISTANCE_M,
) -> DataFrame:
    """Divide each current green space's area equally among residents within `distance_m`, and sum shares by address.

    Co-located addresses, identical shapes and groups of points fully in range of an outline are each processed once.
    """
    occupied_df = residents_df.where("habitants > 0").select(
        "address_id",
        district_from_postcode(F.col("code_postal")).alias(DISTRICT_COLUMN),
        F.col("habitants").cast("bigint").alias("residents"),
        "lon",
        "lat",
    )
    addresses_df = materialize(project_valid_points(occupied_df.distinct()))
    spaces_by_shape = _get_latest_coordinates(green_spaces_df).groupBy(
        shape_id().alias("shape")
    )
    shapes_df = spaces_by_shape.agg(
        F.first("geom_coordinates").alias("geom_coordinates"),
        F.count("*").alias("spaces"),
    )
    # Every link carries the shape key, so replace the long hash with a numeric ID. Materialize to keep the IDs stable.
    outlines_df = materialize(
        parse_outlines(shapes_df).withColumn("shape", F.monotonically_increasing_id())
    )
    positions_df = addresses_df.groupBy("x", "y").agg(
        F.sum("residents").alias("amount")
    )
    matches = find_points_near_outlines(
        outlines_df.select("shape", "outline"), positions_df, ADDRESS_TILE_M, distance_m
    )
    links_df = materialize(matches.links)

    areas_df = outlines_df.select(
        "shape",
        "spaces",
        (F.col("spaces") * net_area(F.col("outline"))).alias("area_m2"),
    )
    metrics_by_shape = union_batches(
        [areas_df, links_df.select("shape", "amount")]
    ).groupBy("shape")
    shares_df = metrics_by_shape.agg(
        F.sum("spaces").alias("spaces"),
        (F.sum("area_m2") / F.sum("amount")).alias("share_m2"),
    )
    matches_with_shares = ProximityMatches(
        LookupTable(shares_df, "shape").attach(links_df, ["spot"]),
        matches.members,
        matches.amounts,
    )
    position_totals_df = sum_by_point(matches_with_shares, "spaces", "share_m2")
    return (
        LookupTable(position_totals_df, "x", "y")
        .attach(addresses_df, ["address_id"], "left")
        .withColumns(
            {
                "space_count": F.zeroifnull("spaces"),
                "green_m2_per_resident": F.zeroifnull("share_m2"),
            }
        )
        .select(
            "address_id",
            DISTRICT_COLUMN,
            "residents",
            "space_count",
            "green_m2_per_resident",
        )
    )


def build_land_cover_grid(
    land_cover_df: DataFrame, green_spaces_df: DataFrame
) -> DataFrame:
    """Compute the area of each of the `COVER_CLASSES` and the plantable area per grid cell, in square metres."""
    class_ranks = {name: rank for rank, name in enumerate(COVER_CLASSES)}
    rank_exprs = (
        F.when(normalise_category(F.col("nature")) == nature, class_ranks[name])
        for nature, name in COVER_CLASS_BY_NATURE.items()
    )
    unplantable_df = land_cover_df.select(
        "geom_coordinates",
        F.coalesce(*rank_exprs, F.lit(class_ranks["paved"])).alias("rank"),
    )
    ranked_df = unplantable_df.union(
        _get_latest_coordinates(green_spaces_df).withColumn(
            "rank", F.lit(class_ranks["green"])
        )
    )
    shapes_df = (
        ranked_df.groupBy("geom_coordinates")
        .agg(F.min("rank").alias("rank"))
        .withColumn("shape", shape_id())
    )

    strip_size = float(CELL_SIZE_M), CELL_SIZE_M / STRIPS_PER_CELL
    areas_df = compute_tile_areas(
        explode_to_tiles(
            decompose_into_trapezoids(parse_outlines(shapes_df)), *strip_size
        ),
        [],
        *strip_size,
    )
    cell_keys = F.expr("int(tile_x) AS cell_x"), F.expr(
        f"int(floor(tile_y / {STRIPS_PER_CELL})) AS cell_y"
    )
    class_totals = (
        F.expr(f"sum(if(rank = {rank}, covered_m2, 0)) AS {name}_m2")
        for name, rank in class_ranks.items()
    )
    cells_df = areas_df.groupBy(*cell_keys).agg(
        *class_totals, F.sum("covered_m2").alias("covered_m2")
    )
    plantable_area = CELL_SIZE_M**2 - F.expr("water_m2 + building_m2 + paved_m2")
    covered_df = cells_df.where(F.col("covered_m2") >= MIN_COVER_AREA_M2).withColumn(
        "plantable_m2", plantable_area
    )
    return covered_df.select(
        *CELL_COLUMNS,
        *(_zero_out_slivers(f"{name}_m2") for name in (*COVER_CLASSES, "plantable")),
    )


def _get_latest_coordinates(green_spaces_df: DataFrame) -> DataFrame:
    revisions_df = green_spaces_df.select(
        "nsq_espace_vert", *REVISION_ORDER, "geom_coordinates"
    )
    return get_latest_records(revisions_df, "nsq_espace_vert").select(
        "geom_coordinates"
    )


def _zero_out_slivers(column_name: str) -> Column:
    return (
        F.when(F.col(column_name) < MIN_CLASS_AREA_M2, 0.0)
        .otherwise(F.col(column_name))
        .alias(column_name)
    )
