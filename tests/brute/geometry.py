"""Brute-force reference implementations of the geometry operations."""

import json
import math
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np


def project(lon, lat):
    if not -90 < lat < 90:
        return None, None
    e = 0.08181919104281579
    n = 0.7256077650532701
    phi = math.radians(lat)
    t = math.tan(math.pi / 4 - phi / 2) / (
        (1 - e * math.sin(phi)) / (1 + e * math.sin(phi))
    ) ** (e / 2)
    radius = 11754255.426096 * t**n
    angle = n * (math.radians(lon) - math.pi / 60)
    return 700000 + radius * math.sin(angle), 12655612.049876 - radius * math.cos(angle)


def in_region(lon, lat):
    return lon is not None and lat is not None and -10 <= lon <= 10 and 41 <= lat <= 52


def project_valid_rows(rows):
    """Return the rows located within the region and their projected coordinates in metres."""
    valid_rows = [row for row in rows if in_region(row["lon"], row["lat"])]
    return valid_rows, np.array(
        [project(row["lon"], row["lat"]) for row in valid_rows]
    ).reshape(-1, 2)


def load_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def is_point(value):
    match value:
        case [int() | float() as x, int() | float() as y] if bool not in (
            type(x),
            type(y),
        ):
            return math.isfinite(x) and math.isfinite(y)
    return False


def classify_ring(points):
    if not all(map(is_point, points)):
        return "bad_point"
    return (
        "valid" if len({complex(*point) for point in points}) > 2 else "too_few_points"
    )


def is_ring(value):
    return type(value) is list and classify_ring(value) == "valid"


def candidate_rings(text):
    value = load_json(text)
    if type(value) is not list or {type(element) for element in value} - {list}:
        return []
    return [value] if is_ring(value) else value


def valid_rings(text):
    return list(filter(is_ring, candidate_rings(text)))


def close_ring(ring):
    return ring if ring[0] == ring[-1] else [*ring, ring[0]]


def project_ring(ring):
    return np.array([project(*point) for point in close_ring(ring)], dtype=float)


def ring_area(ring):
    x, y = (ring - ring[0]).T
    area = abs(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2
    return 0.0 if area < 0.001 else float(area)


def summed_area(text):
    area = sum((ring_area(project_ring(ring)) for ring in valid_rings(text)), 0.0)
    return None if math.isnan(area) else area


def outline(text):
    value = load_json(text)
    for parts in ([[value]], [value], value):
        if (
            type(parts) is list
            and parts
            and all(type(part) is list and part for part in parts)
        ):
            rings = [ring for part in parts for ring in part]
            if all(
                is_ring(ring) and all(in_region(*point) for point in ring)
                for ring in rings
            ):
                return [[project_ring(ring) for ring in part] for part in parts]
    return None


def outlines_by_key(rows, key="recordid"):
    return {
        row[key]: parts for row in rows if (parts := outline(row["geom_coordinates"]))
    }


def net_area(parts):
    return max(
        sum(ring_area(part[0]) - sum(map(ring_area, part[1:])) for part in parts), 0.0
    )


def net_area_from_json(text):
    parts = outline(text)
    return parts and net_area(parts)


def edges(parts):
    return np.vstack(
        [np.hstack([ring[:-1], ring[1:]]) for part in parts for ring in part]
    )


def box(parts):
    vertices = edges(parts)[:, :2]
    return np.concatenate([vertices.min(axis=0), vertices.max(axis=0)])


def nearby_pairs(geometries, max_gap):
    """Yield the key pairs of geometries whose bounding boxes are within `max_gap` on both axes."""
    keys = sorted(geometries)
    bboxes = np.array([box(geometries[key]) for key in keys]).reshape(-1, 4)
    for i, bbox in enumerate(bboxes):
        is_near = (bboxes[:, :2] <= bbox[2:] + max_gap).all(axis=1) & (
            bboxes[:, 2:] >= bbox[:2] - max_gap
        ).all(axis=1)
        yield from ((keys[i], keys[j]) for j in np.flatnonzero(is_near) if i < j)


def distances_to_edges(points, segments):
    """Return a distance matrix with one row per point and one column per segment."""
    offsets = points[:, None] - segments[:, :2]
    vectors = segments[:, 2:] - segments[:, :2]
    projections = (
        (offsets * vectors).sum(axis=2) / np.maximum((vectors**2).sum(axis=1), 1e-300)
    ).clip(0, 1)
    return np.linalg.norm(offsets - projections[..., None] * vectors, axis=2)


def in_ring(points, ring):
    x, y, (x1, y1), (x2, y2) = points[:, :1], points[:, 1:], ring[:-1].T, ring[1:].T
    with np.errstate(all="ignore"):
        return (
            ((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) / (y2 - y1) * (x2 - x1))
        ).sum(axis=1) % 2 == 1


def is_inside(points, parts):
    ring_masks = [[in_ring(points, ring) for ring in part] for part in parts]
    return np.any(
        [masks[0] & (np.sum(masks, axis=0) == 1) for masks in ring_masks], axis=0
    )


def covers(parts, points):
    bbox = box(parts)
    covered = np.zeros(len(points), dtype=bool)
    in_bbox = ((points >= bbox[:2]) & (points <= bbox[2:])).all(axis=1)
    covered[in_bbox] = is_inside(points[in_bbox], parts) | (
        distances_to_edges(points[in_bbox], edges(parts)) < 1e-8
    ).any(axis=1)
    return covered


def _offsets_from_lines(lines, points):
    vectors = (lines[:, 2:] - lines[:, :2])[:, None]
    offsets = points - lines[:, None, :2]
    lengths = np.maximum(np.linalg.norm(vectors, axis=2), 1e-300)
    return (
        vectors[..., 0] * offsets[..., 1] - vectors[..., 1] * offsets[..., 0]
    ) / lengths


def edge_crossings(edges_a, edges_b, tolerance=0.0):
    """Return a boolean matrix indicating which edges in `edges_a` cross which edges in `edges_b`."""

    def separates_endpoints(lines, segments):
        start = _offsets_from_lines(lines, segments[:, :2])
        end = _offsets_from_lines(lines, segments[:, 2:])
        return (np.minimum(start, end) < -tolerance) & (
            np.maximum(start, end) > tolerance
        )

    return (
        separates_endpoints(edges_a, edges_b) & separates_endpoints(edges_b, edges_a).T
    )


def gap(geom_a, geom_b):
    """Return the minimum distance between two polygon geometries, or 0 if they intersect."""
    a, b = edges(geom_a), edges(geom_b)
    if (
        edge_crossings(a, b).any()
        or is_inside(a[:, :2], geom_b).any()
        or is_inside(b[:, :2], geom_a).any()
    ):
        return 0.0
    return min(
        distances_to_edges(a[:, :2], b).min(), distances_to_edges(b[:, :2], a).min()
    )


def overlay_area(reducer, geometries):
    """Compute the exact intersection (`np.all`) or union (`np.any`) area by trapezoidal decomposition."""
    segments = np.vstack([edges(parts) for parts in geometries])
    y_min, y_max = (
        (box(geometries[0])[1::2]) if reducer is np.all else (-np.inf, np.inf)
    )
    segments = segments[
        (segments[:, 1::2].max(axis=1) >= y_min)
        & (segments[:, 1::2].min(axis=1) <= y_max)
    ]
    x1, y1, x2, y2 = segments.T
    i, j = np.nonzero(edge_crossings(segments, segments))
    start, end = (
        _offsets_from_lines(segments, endpoints)[i, j]
        for endpoints in (segments[:, :2], segments[:, 2:])
    )
    y_levels = np.unique(
        np.concatenate([y1, y2, y1[j] + (y2[j] - y1[j]) * start / (start - end)]).clip(
            y_min, y_max
        )
    )
    centres, areas = [], []
    for bottom, top in pairwise(y_levels):
        y = (bottom + top) / 2
        active = (y1 > y) != (y2 > y)
        for left, right in pairwise(
            np.sort(
                x1[active]
                + (y - y1[active])
                / (y2[active] - y1[active])
                * (x2[active] - x1[active])
            )
        ):
            centres.append(((left + right) / 2, y))
            areas.append((right - left) * (top - bottom))
    centres = np.array(centres).reshape(-1, 2)
    return float(
        np.array(areas)
        @ reducer([is_inside(centres, parts) for parts in geometries], axis=0)
    )


def connected_components(nodes, edge_list):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edge_list:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def min_simplified_points(ring, tolerance):
    """Return the minimum point count of a closed ring simplified within `tolerance`, with at least three distinct."""
    frontier = {(0, frozenset([tuple(ring[0])]))}
    successors = []
    for i in range(len(ring)):
        shortcuts = np.hstack([np.broadcast_to(ring[i], ring[i:].shape), ring[i:]])
        errors = np.triu(distances_to_edges(ring[i:], shortcuts)).max(axis=0)
        successors.append(i + np.flatnonzero(errors <= tolerance)[1:])
    for count in range(1, len(ring) + 1):
        if (len(ring) - 1, None) in frontier:
            return count
        next_states = (
            (j, seen and seen | {tuple(ring[j])})
            for i, seen in frontier
            for j in successors[i]
        )
        frontier = {
            (j, seen if seen and len(seen) < 3 else None) for j, seen in next_states
        }


def find_validity_error(parts):
    """Return the reason polygons are invalid, or None if they are valid.

    `parts` holds nested lists of decimal coordinates. Intersection tests use exact arithmetic.
    """
    exact_parts = [
        [[tuple(Fraction(repr(v)) for v in point) for point in ring] for ring in part]
        for part in parts
    ]
    rings = [ring for part in exact_parts for ring in part]
    if any(
        ring[0] != ring[-1] or len(ring) < 4 or len(set(ring)) != len(ring) - 1
        for ring in rings
    ):
        return "a ring is open, short or visits a point twice"

    def orientation(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    segments = [
        (ring_id, *sorted(edge))
        for ring_id, ring in enumerate(rings)
        for edge in pairwise(ring)
    ]
    for i, j in nearby_pairs(
        {
            i: [[np.array([a, b, a], dtype=float)]]
            for i, (_, a, b) in enumerate(segments)
        },
        0,
    ):
        (ab_ring_id, a, b), (cd_ring_id, c, d) = segments[i], segments[j]
        ab_product = orientation(a, b, c) * orientation(a, b, d)
        cd_product = orientation(c, d, a) * orientation(c, d, b)
        if ab_product < 0 and cd_product < 0:
            return "edges cross"
        if orientation(a, b, c) == orientation(a, b, d) == 0 and max(a, c) < min(b, d):
            return "edges overlap"
        if (
            ab_ring_id == cd_ring_id
            and min(ab_product, cd_product) < 0
            and max(ab_product, cd_product) == 0
        ):
            return "a ring touches itself"

    origin = rings[0][0]
    shifted_parts = [
        [(np.array(ring) - origin).astype(float) for ring in part]
        for part in exact_parts
    ]
    for part, exact_part in zip(shifted_parts, exact_parts):
        if any(
            len(set(ring_a) & set(ring_b)) > 1
            for ring_a, ring_b in combinations(exact_part, 2)
        ):
            return "the interior is cut in two"
        for ring in part:
            other_parts = (
                [p for p in shifted_parts if p is not part]
                if ring is part[0]
                else [[r for r in part if r is not ring]]
            )
            sample_point = 0.637 * ring[:1] + 0.363 * ring[1:2]
            if other_parts and is_inside(sample_point, other_parts)[0] == (
                ring is part[0]
            ):
                return "rings are wrongly nested"
    return None
