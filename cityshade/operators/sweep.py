"""Sweep-line algorithm for `decompose_into_trapezoids`, vectorized with NumPy over Arrow record batches.

The sweep sorts the edges in every slab. Spark would interpret this element by element, as it does all array functions.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cityshade.workspace import portable

PIECE_FIELDS = ("y0", "y1", "left0", "left1", "right0", "right1")

# Approximate limit on the sides (edges clipped to a slab) processed per chunk, however many slabs the edges span.
SIDES_PER_STEP = 1 << 15

_RANKED_PIECE_COLUMNS = ["rank", "piece"]

Arrays = tuple[np.ndarray, ...]


@portable
def cut_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompose each row's `outline` into trapezoids, emitting one row per `piece`."""
    for batch in batches:
        parts, row_of_part = _flatten_with_parent_indices(batch["outline"])
        rings, part_of_ring = _flatten_with_parent_indices(parts)
        points, ring_of_point = _flatten_with_parent_indices(rings)
        x, y = _fields(points, "xy")
        start = np.flatnonzero(
            (ring_of_point[:-1] == ring_of_point[1:]) & (y[:-1] != y[1:])
        )
        is_upward = y[start] < y[start + 1]
        low_idx = start + ~is_upward
        high_idx = start + is_upward
        ring_of_edge = ring_of_point[start]
        # Shells have weight 1 and holes 2, so a point is inside a part when its enclosing rings' weights sum to 1.
        weight = np.where(np.diff(part_of_ring, prepend=-1) > 0, 1, 2)
        for edge, *sides in _split_into_slabs(
            row_of_part[part_of_ring[ring_of_edge]],
            y[low_idx],
            y[high_idx],
            x[low_idx],
            x[high_idx],
        ):
            ring = ring_of_edge[edge]
            delta = np.ones(len(edge), int)
            delta[np.argsort(ring, kind="stable")[1::2]] = -1
            part_order = np.argsort(part_of_ring[ring], kind="stable")
            delta[part_order] = np.diff(
                (delta * weight[ring])[part_order].cumsum() == 1, prepend=0
            )
            left, right = (
                np.flatnonzero(np.diff(delta.cumsum() > 0, prepend=0)).reshape(-1, 2).T
            )
            yield _build_output_batch(
                batch,
                ["outline"],
                row_of_part[part_of_ring[ring[left]]],
                piece=_build_piece_array(left, right, *sides),
            )


@portable
def merge_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve `piece` overlaps in favour of the lowest `rank`, grouping consecutive rows by all other columns."""
    for batch, group in _rebatch_by_group(batches):
        y0, y1, left0, left1, right0, right1 = _fields(batch["piece"], PIECE_FIELDS)
        corners = np.array([left0, left1, right0, right1])
        x_bounds = corners.min(axis=0), corners.max(axis=0)
        # Pieces separated by a gap do not need to be split at each other's y coordinates.
        cluster = _split_groups_at_gaps(
            _split_groups_at_gaps(_split_groups_at_gaps(group, *x_bounds), y0, y1),
            *x_bounds,
        )
        row_idx, cluster, rank, y0, y1 = (
            np.tile(column, 2)
            for column in (np.arange(len(batch)), cluster, batch["rank"], y0, y1)
        )
        unique_ranks = np.unique(rank)
        delta = np.repeat([1, -1], len(batch))
        for edge, *sides in _split_into_slabs(
            cluster, y0, y1, np.append(left0, right0), np.append(left1, right1)
        ):
            edge_rank = rank[edge]
            edge_delta = delta[edge]
            min_rank = np.full(len(edge), -1, np.int32)
            for candidate in unique_ranks[::-1]:
                min_rank[(edge_delta * (edge_rank == candidate)).cumsum() > 0] = (
                    candidate
                )
            boundaries = np.flatnonzero(np.diff(min_rank, prepend=-1))
            covered_idx = np.flatnonzero(min_rank[boundaries] >= 0)
            left = boundaries[covered_idx]
            right = boundaries[covered_idx + 1]
            yield _build_output_batch(
                batch,
                _RANKED_PIECE_COLUMNS,
                row_idx[edge[left]],
                rank=min_rank[left],
                piece=_build_piece_array(left, right, *sides),
            )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches with per-row group IDs, realigned so that no group of consecutive rows spans two batches."""
    pending = []
    for batch in filter(len, batches):
        (batch,) = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        )
        key_codes = [
            column.dictionary_encode("encode").indices
            for column in batch.drop_columns(_RANKED_PIECE_COLUMNS).columns
        ]
        group = np.diff(key_codes, prepend=0).any(axis=0).cumsum()
        last_group_start = np.searchsorted(group, group[-1])
        if last_group_start:
            yield batch[:last_group_start], group[:last_group_start]
        pending = [batch[last_group_start:]]
    for batch in pending:
        yield batch, np.zeros(len(batch), int)


def _split_groups_at_gaps(
    group: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Assign new group IDs, splitting each group into clusters of overlapping [`low`, `high`) intervals."""
    order = _argsort_by_group(group, low)
    running_max = np.maximum.accumulate((group + 1j * high)[order])
    cluster = np.zeros(len(group), int)
    cluster[order[1:]] = ((group + 1j * low)[order[1:]] >= running_max[:-1]).cumsum()
    return cluster


def _split_into_slabs(
    group: np.ndarray, y0: np.ndarray, y1: np.ndarray, x0: np.ndarray, x1: np.ndarray
) -> Iterator[Arrays]:
    """Split each group's upward edges into horizontal slabs at every endpoint and intersection.

    Yields the sides of complete slabs, sorted left to right, as (edge index, bottom y, top y, bottom x, top x).
    """

    def clip_edges(edge: np.ndarray, y_bottom: np.ndarray, y_top: np.ndarray) -> Arrays:
        x, y = x0[edge], y0[edge]
        dx, dy = x1[edge] - x, y1[edge] - y
        return (
            edge,
            y_bottom,
            y_top,
            x + dx * ((y_bottom - y) / dy),
            x + dx * ((y_top - y) / dy),
        )

    levels, (start_slab, stop_slab) = _index_y_levels((group, y0), (group, y1))
    for edge, slab in _expand_slab_ranges(start_slab, stop_slab):
        sides = clip_edges(edge, levels[slab], levels[slab + 1])
        order = _argsort_by_group(slab, sides[3] + sides[4])
        slab, edge, y_bottom, y_top, x_bottom, x_top = (
            column[order] for column in (slab, *sides)
        )
        is_inverted = (slab[:-1] == slab[1:]) & (
            (x_bottom[:-1] > x_bottom[1:]) | (x_top[:-1] > x_top[1:])
        )
        has_crossing = np.isin(slab, slab[1:][is_inverted])
        yield tuple(
            column[~has_crossing] for column in (edge, y_bottom, y_top, x_bottom, x_top)
        )

        slab, edge, y_bottom, y_top, x_bottom, x_top = (
            column[has_crossing]
            for column in (slab, edge, y_bottom, y_top, x_bottom, x_top)
        )
        sublevels, (start, stop, *_) = _index_y_levels(
            (slab, y_bottom),
            (slab, y_top),
            *_find_crossings(slab, y_bottom, y_top, x_bottom, x_top),
        )
        for side_idx, subslab in _expand_slab_ranges(start, stop):
            sides = clip_edges(
                edge[side_idx], sublevels[subslab], sublevels[subslab + 1]
            )
            order = _argsort_by_group(subslab, sides[3] + sides[4])
            yield tuple(column[order] for column in sides)


def _find_crossings(
    slab: np.ndarray,
    y_bottom: np.ndarray,
    y_top: np.ndarray,
    x_bottom: np.ndarray,
    x_top: np.ndarray,
) -> Iterator[Arrays]:
    """Yield the slab and y of each intersection between sides, comparing neighbours first, then increasing offsets."""
    idx = np.arange(len(slab))
    offset = 1
    padded = np.append(slab, -1)
    while len(idx := idx[padded[idx + offset] == slab[idx]]):
        bottom_gap = x_bottom[idx + offset] - x_bottom[idx]
        top_gap = x_top[idx] - x_top[idx + offset]
        is_crossing = bottom_gap * top_gap > 0
        cross_idx = idx[is_crossing]
        bottom_gap = bottom_gap[is_crossing]
        top_gap = top_gap[is_crossing]
        yield slab[cross_idx], np.minimum(
            y_top[cross_idx],
            y_bottom[cross_idx]
            + (y_top[cross_idx] - y_bottom[cross_idx])
            * bottom_gap
            / (bottom_gap + top_gap),
        )
        offset += 1


def _index_y_levels(*group_y_pairs: Arrays) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct y levels per group, and the inverse indices for each (group, y) input pair."""
    group, y = map(np.concatenate, zip(*group_y_pairs))
    order = _argsort_by_group(group, y)
    is_new = (np.diff(group[order], prepend=-1) != 0) | (
        np.diff(y[order], prepend=0) != 0
    )
    inverse = np.empty(len(order), int)
    inverse[order] = is_new.cumsum() - 1
    return y[order[is_new]], np.split(
        inverse, np.cumsum([len(group_ids) for group_ids, _ in group_y_pairs[:-1]])
    )


def _expand_slab_ranges(
    start_slab: np.ndarray, stop_slab: np.ndarray
) -> Iterator[Arrays]:
    """Expand each [`start_slab`, `stop_slab`) range into (item index, slab) pairs, in chunks of complete slabs."""
    if not len(start_slab):
        return
    cumulative_sides = (
        (
            np.bincount(start_slab, minlength=stop_slab.max() + 1)
            - np.bincount(stop_slab)
        )
        .cumsum()
        .cumsum()
    )
    for chunk_start, chunk_stop in pairwise(
        [
            *np.flatnonzero(np.diff(cumulative_sides // SIDES_PER_STEP, prepend=-1)),
            len(cumulative_sides),
        ]
    ):
        item_idx = np.flatnonzero((start_slab < chunk_stop) & (stop_slab > chunk_start))
        stop = np.minimum(stop_slab[item_idx], chunk_stop)
        counts = stop - np.maximum(start_slab[item_idx], chunk_start)
        yield np.repeat(item_idx, counts), np.repeat(
            stop - counts.cumsum(), counts
        ) + np.arange(counts.sum())


def _argsort_by_group(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    # Complex numbers sort by their real part first, and this is several times faster than a two-key sort.
    return np.argsort(group + 1j * value, kind="stable")


def _flatten_with_parent_indices(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def _fields(structs: pa.Array, names: Iterable[str]) -> list[np.ndarray]:
    return [structs.field(name).to_numpy(zero_copy_only=False) for name in names]


def _build_piece_array(
    left: np.ndarray, right: np.ndarray, *sides: np.ndarray
) -> pa.Array:
    y_bottom, y_top, x_bottom, x_top = sides
    corners = (
        y_bottom[left],
        y_top[left],
        x_bottom[left],
        x_top[left],
        x_bottom[right],
        x_top[right],
    )
    return pa.StructArray.from_arrays(corners, PIECE_FIELDS)


def _build_output_batch(
    batch: pa.RecordBatch,
    drop_cols: list[str],
    row_idx: np.ndarray,
    **new_cols: pa.Array | np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: batch[name].take(row_idx)
            for name in batch.schema.names
            if name not in drop_cols
        }
        | new_cols
    )
