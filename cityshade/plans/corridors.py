"""Green corridors: clusters of green spaces close enough for people and wildlife to move between."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityshade.functions.planar import net_area
from cityshade.operators.clusters import cluster_outlines
from cityshade.operators.lookup import LookupTable
from cityshade.plans.geometry import green_outlines

CORRIDOR_GAP_M = 30.0


def find_corridors(green_spaces: DataFrame, gap_m: float = CORRIDOR_GAP_M) -> DataFrame:
    """Return each record's corridor, identified by its lowest `recordid`, with its record count and total area."""
    spaces = green_outlines(green_spaces).withColumn(
        "area_m2", net_area(F.col("outline"))
    )
    clustered = cluster_outlines(spaces, gap_m, "recordid")
    totals = clustered.groupBy("cluster").agg(
        F.min("recordid").alias("corridor_id"),
        F.count("*").alias("corridor_size"),
        F.sum("area_m2").alias("corridor_area_m2"),
    )
    return (
        LookupTable(totals, "cluster")
        .attach(clustered, ["recordid"])
        .drop("cluster", "area_m2")
    )
