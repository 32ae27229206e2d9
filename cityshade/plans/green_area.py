"""Green area analysis: breakdowns of the published figure, and the area that it double-counts or omits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.binding import bind
from cityshade.functions.districts import (
    explode_with_total,
    district_from_number,
    is_district,
)
from cityshade.functions.numbers import is_finite
from cityshade.functions.planar import net_area, outline, summed_area
from cityshade.functions.rings import valid_rings
from cityshade.functions.text import facet
from cityshade.operators.dissolve import compute_covered_areas
from cityshade.operators.districts import DISTRICT_COLUMN, aggregate_by_district
from cityshade.operators.outlines import shape_id, parse_outlines
from cityshade.operators.overlay import compute_zone_intersection_areas, shared_areas
from cityshade.operators.relational import (
    top_n_per_group,
    union_batches,
    with_column_evaluated_once,
)
from cityshade.operators.tiles import with_neighbour_flag
from cityshade.plans.geometry import green_outlines
from cityshade.plans.indicators import clean_green_space_districts, measure_green_spaces
from cityshade.plans.revisions import (
    REVISION_ORDER,
    get_latest_records,
    distinct_records,
    get_heatwave_refuges,
)
from cityshade.workspace import materialize, setting, repartition_if_small

LARGEST_SPACE_COUNT = 10
PERCENTILES = (10, 50, 90, 99)

# Overlaps and intersections below these thresholds are slivers caused by coincident boundaries.
MIN_OVERLAP_M2 = 1.0
MIN_SHARE_M2 = 0.01


def get_district_outlines(districts_df: DataFrame) -> DataFrame:
    """Return the code and `outline` of each city district that has an outline."""
    coded_df = districts_df.select(
        district_from_number(F.col("c_ar")).alias(DISTRICT_COLUMN), "geom_coordinates"
    )
    return parse_outlines(coded_df.where(is_district(F.col(DISTRICT_COLUMN))))


def aggregate_area_by_type(green_spaces: DataFrame) -> DataFrame:
    """Aggregate the published green area by district and space type, with `ALL` rows for subtotals and the total."""
    detail_df = (
        measure_green_spaces(green_spaces)
        .groupBy(DISTRICT_COLUMN, facet(F.col("type_espace")).alias("space_type"))
        .agg(
            F.count("*").alias("space_count"),
            F.zeroifnull(F.sum("area_m2")).alias("area_m2"),
        )
    )
    return (
        detail_df.withColumn(
            DISTRICT_COLUMN, explode_with_total(F.col(DISTRICT_COLUMN))
        )
        .withColumn("space_type", explode_with_total(F.col("space_type")))
        .groupBy(DISTRICT_COLUMN, "space_type")
        .agg(
            F.sum("space_count").alias("space_count"), F.sum("area_m2").alias("area_m2")
        )
    )


def estimate_area_percentiles(green_spaces: DataFrame) -> DataFrame:
    """Compute approximate percentiles of green space area, per district and citywide."""
    approx_percentiles = F.percentile_approx(
        "area_m2", [percent / 100 for percent in PERCENTILES]
    )
    return (
        measure_green_spaces(green_spaces)
        .select(
            explode_with_total(F.col(DISTRICT_COLUMN)).alias(DISTRICT_COLUMN), "area_m2"
        )
        .groupBy(DISTRICT_COLUMN)
        .agg(
            F.count("area_m2").alias("space_count"),
            approx_percentiles.alias("estimates"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")).alias(
                "pct", "area_m2"
            ),
        )
        .select(DISTRICT_COLUMN, "pct", "space_count", "area_m2")
    )


def reconcile_areas(green_spaces: DataFrame) -> DataFrame:
    """Compare each district's published area with the net area of all its rows and of its latest revisions only."""
    declared_area = F.col("surface_totale_reelle")
    areas_df = materialize(
        repartition_if_small(green_spaces).select(
            "nsq_espace_vert",
            *REVISION_ORDER,
            "adresse_codepostal",
            summed_area(valid_rings(F.col("geom_coordinates"))).alias("reported_m2"),
            _geometry_area().alias("true_m2"),
            F.when((declared_area > 0) & is_finite(declared_area), declared_area).alias(
                "declared_m2"
            ),
        )
    )
    all_rows_df = areas_df.select("adresse_codepostal", "reported_m2", "true_m2")
    latest_df = get_latest_records(areas_df, "nsq_espace_vert").select(
        "adresse_codepostal",
        "nsq_espace_vert",
        F.col("true_m2").alias("current_m2"),
        "declared_m2",
    )
    return aggregate_by_district(
        clean_green_space_districts(union_batches([all_rows_df, latest_df])),
        reported_m2=F.sum("reported_m2"),
        all_rows_m2=F.sum("true_m2"),
        current_m2=F.sum("current_m2"),
        declared_m2=F.sum("declared_m2"),
        current_spaces=F.count("nsq_espace_vert"),
        unmeasured_spaces=F.count("nsq_espace_vert") - F.count("current_m2"),
    )


def compute_latest_areas(green_spaces: DataFrame, *columns: str) -> DataFrame:
    """Compute the net `area_m2` of each space's latest revision, or null if that revision has no outline.

    Areas are computed before deduplication to avoid shuffling the coordinates.
    """
    areas_df = with_column_evaluated_once(
        repartition_if_small(green_spaces.where(F.isnotnull("nsq_espace_vert"))),
        "area_m2",
        _geometry_area(),
    )
    return get_latest_records(
        areas_df.select("nsq_espace_vert", *REVISION_ORDER, *columns, "area_m2"),
        "nsq_espace_vert",
    )


def find_largest_spaces(
    green_spaces: DataFrame, top_n: int = LARGEST_SPACE_COUNT
) -> DataFrame:
    """Return the largest current spaces per district, each with its share of the district's green area."""
    latest_df = compute_latest_areas(
        green_spaces, "adresse_codepostal", "nom_ev"
    ).where("area_m2 > 0")
    spaces_df = materialize(
        clean_green_space_districts(latest_df).select(
            DISTRICT_COLUMN, "nsq_espace_vert", "nom_ev", "area_m2"
        )
    )
    totals_df = spaces_df.groupBy(DISTRICT_COLUMN).agg(
        F.sum("area_m2").alias("total_m2")
    )
    largest_df = top_n_per_group(
        spaces_df,
        DISTRICT_COLUMN,
        [F.desc("area_m2"), "nsq_espace_vert"],
        top_n,
        "area_rank",
    )
    return largest_df.join(totals_df, DISTRICT_COLUMN).selectExpr(
        DISTRICT_COLUMN,
        "area_rank",
        "nsq_espace_vert",
        "nom_ev",
        "area_m2",
        "area_m2 / total_m2 AS district_share",
    )


def compute_heatwave_refuge_area(
    cooling_spaces: DataFrame, green_spaces: DataFrame
) -> DataFrame:
    """Count heatwave refuges per district and sum the area of their linked green spaces."""
    # Pre-aggregate refuges to one row per district and space to avoid a skewed join key.
    refuge_counts_df = (
        get_heatwave_refuges(cooling_spaces, "nsq_espace_vert")
        .groupBy(DISTRICT_COLUMN, "nsq_espace_vert")
        .count()
    )
    spaces_df = compute_latest_areas(green_spaces).select(
        "nsq_espace_vert", "area_m2", F.lit(True).alias("is_linked")
    )
    return aggregate_by_district(
        refuge_counts_df.join(spaces_df, "nsq_espace_vert", "left"),
        refuge_count=F.sum("count"),
        unlinked_count=F.sum(F.when(F.isnull("is_linked"), F.col("count"))),
        green_space_count=F.count("is_linked"),
        open_area_m2=F.sum("area_m2"),
    )


def find_overlaps(green_spaces: DataFrame) -> DataFrame:
    """Return pairs of records whose geometries overlap, with their intersection area.

    Intersections are computed on deduplicated shapes and then joined back to the records.
    """
    keyed_df = green_spaces.withColumn("shape", shape_id())
    coordinates_df = keyed_df.groupBy("shape").agg(
        F.first("geom_coordinates").alias("geom_coordinates"),
        F.expr("min(recordid) != max(recordid) AS is_shared"),
    )
    # Checkpointing an adaptive plan loses the partitioning by shape, so adding the flags would need another shuffle.
    with setting(green_spaces.sparkSession, "spark.sql.adaptive.enabled", "false"):
        shapes_df = materialize(parse_outlines(coordinates_df))
    candidates_df = (
        with_neighbour_flag(shapes_df)
        .where("has_neighbour OR is_shared")
        .select("shape", "outline")
    )
    overlaps_df = shared_areas(candidates_df).where(
        F.col("overlap_m2") >= MIN_OVERLAP_M2
    )
    # Materialize the records and keep their column names so that both joins reuse one shuffle.
    records_df = materialize(distinct_records(keyed_df, "nsq_espace_vert", "shape"))
    return (
        overlaps_df.alias("pair")
        .join(records_df.alias("one"), F.expr("pair.shape = one.shape"))
        .join(records_df.alias("other"), F.expr("pair.other_shape = other.shape"))
        .where("pair.shape != pair.other_shape OR one.recordid < other.recordid")
        .selectExpr(
            "least(one.recordid, other.recordid) AS recordid_a",
            "greatest(one.recordid, other.recordid) AS recordid_b",
            "overlap_m2",
            "coalesce(one.nsq_espace_vert = other.nsq_espace_vert, false) AS same_space",
        )
    )


def compute_dissolved_area(green_spaces: DataFrame) -> DataFrame:
    """Compute each district's dissolved green area, counting overlapping regions once."""
    records_df = distinct_records(
        clean_green_space_districts(green_spaces), DISTRICT_COLUMN, "geom_coordinates"
    )
    shapes_df = records_df.groupBy(DISTRICT_COLUMN, "geom_coordinates").agg(
        F.count("*").alias("records")
    )
    outlines_df = materialize(parse_outlines(shapes_df.withColumn("shape", shape_id())))
    return aggregate_by_district(
        union_batches(
            [
                outlines_df.select(DISTRICT_COLUMN, "records"),
                compute_covered_areas(outlines_df.drop("records"), DISTRICT_COLUMN),
            ]
        ),
        record_count=F.sum("records"),
        dissolved_m2=F.sum("covered_m2"),
    )


def allocate_area_by_boundary(
    green_spaces: DataFrame, districts_df: DataFrame
) -> DataFrame:
    """Allocate green area to districts by spatial intersection, splitting spaces that cross a boundary."""
    intersections_df = compute_zone_intersection_areas(
        green_outlines(green_spaces),
        "recordid",
        get_district_outlines(districts_df),
        DISTRICT_COLUMN,
    )
    filtered_df = intersections_df.where(F.col("share_m2") >= MIN_SHARE_M2)
    return aggregate_by_district(
        filtered_df, space_count=F.count("*"), area_m2=F.sum("share_m2")
    )


def _geometry_area() -> Column:
    return bind(outline(F.col("geom_coordinates")), net_area)
