"""Shingle sets and their parity sketches.

A parity sketch partitions a set's members into blocks and XORs each block. Members common to two sets cancel out, so
the number of blocks in which two sketches differ is a lower bound on the size of the sets' symmetric difference. This
holds both for 64-bit blocks, which serve as join keys, and for 1-bit blocks, which serve as a fast filter.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cityshade.llm.words import Fingerprints, Words, mix64, concat_ranges


class Sets(NamedTuple):
    """Sorted sets of 64-bit hashes, concatenated into one flat array."""

    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> "Sets":
        """Build each text's set of `width`-word shingles, with A-Z lowercased.

        A text with at least one word but fewer than `width` produces a single shingle.
        """
        words = Words.of(texts, bytes.lower)
        widths = np.minimum(words.counts, width)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        shingles = Fingerprints(words.hashes()).of(
            starts, starts + np.repeat(widths, counts)
        )
        bounds = np.cumulative_sum(counts, include_initial=True)
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[bounds[:-1][counts > 0]] = True
        return cls(
            shingles[is_first],
            np.diff(np.cumulative_sum(is_first, include_initial=True)[bounds]),
        )

    @classmethod
    def of_lists(cls, list_array: pa.Array) -> "Sets":
        """Load sets from an Arrow array of bigint lists."""
        return cls(
            list_array.flatten().to_numpy().view(np.uint64),
            list_array.value_lengths().to_numpy().astype(np.int64),
        )

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each set in `members`."""
        return np.cumsum(self.sizes) - self.sizes

    def digests(self) -> pa.Array:
        """Return a 128-bit hash of each set."""
        halves = np.column_stack(
            [
                _xor_by_group(self.members, self.sizes),
                _xor_by_group(mix64(self.members), self.sizes),
            ]
        )
        return pa.Array.from_buffers(
            pa.binary(16), len(halves), [None, pa.py_buffer(halves)]
        ).cast(pa.binary())


class Sketches(NamedTuple):
    """Block keys for a batch of sets, with one size band per set.

    Any `needed` of a set's keys are enough to match every similar set on at least one key.
    """

    owners: np.ndarray
    bands: np.ndarray
    needed: np.ndarray
    counts: np.ndarray
    keys: np.ndarray


def max_symmetric_difference(
    size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Return the largest symmetric difference that the similarity `threshold` allows for a set of this size."""
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def block_sketches(
    sets: Sets, threshold: Fraction, only_needed: bool
) -> Iterator[Sketches]:
    """Sketch each set for its own power-of-two size band and for each lower band that could contain a similar set.

    Similar sets differ in at most `max_symmetric_difference` blocks, so by the pigeonhole principle they share one of
    the first `needed` blocks in any ordering common to all sets. Blocks with the most members come first, since they
    are the least likely to match by chance. Unless `only_needed` is set, all remaining non-empty blocks follow. A set
    whose maximum symmetric difference is 0 can only match exact duplicates, so it is not sketched.
    """
    min_bands = _size_band(
        -(-sets.sizes * threshold.numerator // threshold.denominator)
    )
    set_idx = np.flatnonzero(max_symmetric_difference(sets.sizes, threshold))
    bands = _size_band(sets.sizes[set_idx])
    while len(set_idx):
        sizes = sets.sizes[set_idx]
        max_sizes = (2 << bands) - 1
        num_blocks = 3 * (max_symmetric_difference(max_sizes, threshold) + 1) // 2
        prefix_lengths = (
            max_symmetric_difference(np.minimum(sizes, max_sizes), threshold) + 1
        )
        members = sets.members[concat_ranges(sets.firsts[set_idx], sizes)]
        offsets = np.cumsum(num_blocks) - num_blocks
        # Partitioning by the high bits keeps each block's members contiguous.
        block_ids = np.repeat(offsets, sizes) + (
            (members >> 33).view(np.int64) * np.repeat(num_blocks, sizes) >> 31
        )
        block_sizes = np.bincount(block_ids, minlength=num_blocks.sum())
        keys = _xor_by_group(members, block_sizes) + mix64(
            concat_ranges(bands << 40, num_blocks).view(np.uint64)
        )
        block_order = np.argsort(
            np.repeat(offsets << 8, num_blocks) - np.minimum(block_sizes, 255),
            kind="stable",
        )
        counts = (
            prefix_lengths
            if only_needed
            else np.maximum(
                prefix_lengths,
                np.add.reduceat(block_sizes > 0, offsets, dtype=np.int64),
            )
        )
        yield Sketches(
            set_idx,
            bands,
            prefix_lengths,
            counts,
            keys[block_order[concat_ranges(offsets, counts)]].view(np.int64),
        )
        has_lower_band = bands > min_bands[set_idx]
        set_idx = set_idx[has_lower_band]
        bands = bands[has_lower_band] - 1


def bit_sketches(sets: Sets, num_words: int) -> np.ndarray:
    """Return one row of `num_words * 64` parity bits per set."""
    sketches = np.zeros(len(sets.sizes) * num_words, np.uint64)
    row_offsets = np.repeat(np.arange(0, len(sketches), num_words), sets.sizes)
    columns = (sets.members >> 33).view(np.int64) * num_words >> 31
    np.bitwise_xor.at(
        sketches, row_offsets + columns, np.uint64(1) << (sets.members & 63)
    )
    return sketches.reshape(-1, num_words)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def _xor_by_group(members: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the XOR of each group of consecutive members."""
    prefix_xor = np.bitwise_xor.accumulate(np.insert(members, 0, 0))[
        np.cumulative_sum(counts, include_initial=True)
    ]
    return prefix_xor[1:] ^ prefix_xor[:-1]
