"""Spatial predicates on segments (`struct<x1, y1, x2, y2>`) and bounding boxes (`struct<west, south, east, north>`)."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Segment(NamedTuple):
    """The endpoint coordinates of a segment column."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of(cls, column_name: str) -> "Segment":
        """Build a segment from the named struct column."""
        return cls(*(F.col(f"{column_name}.{field}") for field in cls._fields))

    def sides(self, other: "Segment") -> list[Column]:
        """Return the cross product for each endpoint of `other`: signed distance to the left times segment length."""
        dx, dy = self.x2 - self.x1, self.y2 - self.y1
        return [
            dx * (y - self.y1) - dy * (x - self.x1) for x, y in (other[:2], other[2:])
        ]

    def separates(self, other: "Segment", tolerance: float) -> Column:
        """Check whether `other` straddles this segment's line, with both endpoints more than `tolerance` from it."""
        cross_products = self.sides(other)
        threshold = (
            F.sqrt(squared_length(self.x2 - self.x1, self.y2 - self.y1)) * tolerance
        )
        return (F.least(*cross_products) < -threshold) & (
            F.greatest(*cross_products) > threshold
        )

    def has_box_near(self, other: "Segment", max_distance: float) -> Column:
        """Check whether the bounding boxes are within `max_distance` on both axes, as a cheap prefilter."""

        def is_near(coords: Sequence[Column], other_coords: Sequence[Column]) -> Column:
            return (
                F.greatest(
                    F.least(*coords) - F.greatest(*other_coords),
                    F.least(*other_coords) - F.greatest(*coords),
                )
                <= max_distance
            )

        return is_near(self[0::2], other[0::2]) & is_near(self[1::2], other[1::2])

    def squared_gap_to_ends(self, other: "Segment") -> Column:
        """Return the squared distance from this segment to the nearest endpoint of `other`."""
        dx, dy = self.x2 - self.x1, self.y2 - self.y1
        length_sq = squared_length(dx, dy)

        def squared_distance(offset_x: Column, offset_y: Column) -> Column:
            t = F.least(
                F.greatest(
                    F.try_divide(offset_x * dx + offset_y * dy, length_sq), F.lit(0.0)
                ),
                F.lit(1.0),
            )
            return squared_length(offset_x - t * dx, offset_y - t * dy)

        return F.least(
            *(
                squared_distance(x - self.x1, y - self.y1)
                for x, y in (other[:2], other[2:])
            )
        )


def squared_length(dx: Column, dy: Column) -> Column:
    """Return the squared length of a vector."""
    return dx * dx + dy * dy


def segments_cross(first: Segment, second: Segment, tolerance: float = 0.0) -> Column:
    """Check whether two segments properly intersect. Shared endpoints, touches and collinear overlaps do not count."""
    return first.separates(second, tolerance) & second.separates(first, tolerance)


def are_within_distance(first: Segment, second: Segment, max_distance: float) -> Column:
    """Check whether two segments, which may be single points, are within `max_distance` of each other."""
    endpoint_distance_sq = F.least(
        first.squared_gap_to_ends(second), second.squared_gap_to_ends(first)
    )
    return first.has_box_near(second, max_distance) & (
        (endpoint_distance_sq <= max_distance * max_distance)
        | segments_cross(first, second)
    )


def squared_box_distance(first: str, second: str) -> Column:
    """Return the squared minimum distance between two bounding box columns, or 0 if the boxes intersect."""
    return squared_length(
        F.expr(
            f"greatest({first}.west - {second}.east, {second}.west - {first}.east, 0D)"
        ),
        F.expr(
            f"greatest({first}.south - {second}.north, {second}.south - {first}.north, 0D)"
        ),
    )
