"""Convert raw records into DataFrames of projected points, outlines, rings and edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.planar import outline, ring_edges
from cityshade.functions.projection import in_region, lambert93
from cityshade.operators.relational import (
    with_non_null_column,
    with_column_evaluated_once,
)
from cityshade.workspace import repartition_if_small


def project_valid_points(df: DataFrame) -> DataFrame:
    """Keep points within the projection's region and replace `lon` and `lat` with `x` and `y` in metres."""
    return with_projected_position(df.where(in_region(F.col("lon"), F.col("lat"))))


def with_projected_position(df: DataFrame) -> DataFrame:
    """Replace `lon` and `lat` with `x` and `y` in metres, which are null outside the projection's region."""
    lon, lat = F.col("lon"), F.col("lat")
    position = lambert93(lon, F.when(in_region(lon, lat), lat))
    return (
        with_column_evaluated_once(df, "position", position)
        .select("*", "position.*")
        .drop("lon", "lat", "position")
    )


def parse_outlines(df: DataFrame) -> DataFrame:
    """Replace `geom_coordinates` with the parsed `outline`, dropping rows that cannot be parsed."""
    return with_non_null_column(
        repartition_if_small(df), "outline", outline(F.col("geom_coordinates"))
    ).drop("geom_coordinates")


def shape_id() -> Column:
    """Hash the coordinates into a compact ID, so that duplicate geometries are processed only once."""
    return F.unhex(F.sha1("geom_coordinates"))


def explode_rings(outlines: DataFrame) -> DataFrame:
    """Return one row per `ring`, with its `part_no` and its `ring_no` within the part. Ring 0 is the shell."""
    parts = outlines.select("*", F.posexplode("outline").alias("part_no", "part")).drop(
        "outline"
    )
    return parts.select("*", F.posexplode("part").alias("ring_no", "ring")).drop("part")


def explode_edges(rings: DataFrame) -> DataFrame:
    """Return one row per ring `edge`, as `struct<x1, y1, x2, y2>`, with its `edge_no`."""
    return rings.select(
        "*", F.posexplode(ring_edges(F.col("ring"))).alias("edge_no", "edge")
    ).drop("ring")


def split_edges(edges: DataFrame, max_length: Column | float) -> DataFrame:
    """Split edges into equal segments of at most `max_length`, each from (x - dx, y - dy) to (x + dx, y + dy)."""
    length = F.expr("hypot(edge.x2 - edge.x1, edge.y2 - edge.y1)")
    return (
        edges.withColumn("pieces", F.floor(length / max_length) + 1)
        .withColumn("half_steps", F.expr("explode(sequence(1, 2 * pieces, 2))"))
        .selectExpr(
            "*",
            "(edge.x2 - edge.x1) / pieces / 2 AS dx",
            "(edge.y2 - edge.y1) / pieces / 2 AS dy",
        )
        .selectExpr(
            "*", "edge.x1 + half_steps * dx AS x", "edge.y1 + half_steps * dy AS y"
        )
        .drop("pieces", "half_steps")
    )
