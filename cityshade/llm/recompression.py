"""Recompression (Jeż, 2015): alternately compress runs of equal symbols and left-right symbol pairs.

A symbol's name is a hash of its content, and its left/right assignment is also hash-based. Names are therefore
consistent across tasks without a shared dictionary, and identical passages get identical symbols except near their
boundaries.

Each symbol tracks its context: the range of words that determined it. The same context always produces the same
symbol. A symbol is interior to a window of words if the window contains its context.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from cityshade.llm.words import mix64

# Sentinel anchor for a window with no interior symbol, e.g. inside a long run of the same word.
NO_ANCHOR = 0

# Number of windows processed at a time. An anchor depends only on its own window, so segmenting does not affect it.
WINDOWS_PER_SEGMENT = 1 << 17

# Window lengths must fit in 12 bits, leaving 20 bits each for a symbol's position and index in its packed priority.
MAX_WINDOW = 4095


class Symbols(NamedTuple):
    """Parallel arrays where symbol `i` covers words `[start[i], stop[i])` and has context `[low[i], high[i])`."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the name and start position of the interior symbol selected as the anchor of each sliding window.

    Identical windows get identical anchors. Selection prefers symbols long enough to be rare, then the one with the
    shortest context, since it can be shared by the most neighbouring windows.
    """
    names = np.full(len(words), NO_ANCHOR, np.uint64)
    starts = np.full(len(words), -1)
    for offset in range(0, len(words), WINDOWS_PER_SEGMENT):
        segment = words[offset : offset + WINDOWS_PER_SEGMENT + window - 1]
        symbols = Symbols(
            *map(np.concatenate, zip(*_interior_symbols(segment, window)))
        )
        rarity = np.minimum(symbols.stop - symbols.start, max(1, window // 4))
        coverage = window - (symbols.high - symbols.low) + 1
        priority = (
            rarity.astype(np.int64) << 12 | coverage
        ) << 40 | symbols.start.astype(np.int64) << 20
        best = _range_maxima(
            priority | np.arange(len(priority)),
            symbols.high - window,
            symbols.low,
            len(segment),
        )
        anchored = np.flatnonzero(best[:WINDOWS_PER_SEGMENT])
        best_idx = best[anchored] & 0xFFFFF
        names[offset + anchored], starts[offset + anchored] = (
            symbols.name[best_idx],
            offset + symbols.start[best_idx],
        )
    return names, starts


def _interior_symbols(words: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield each round's new symbols that are interior to some window and long enough to distinguish passages."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    for step in count():
        symbols, is_new = (
            _compress_pairs(symbols, step)
            if step % 2
            else _compress_runs(symbols, words)
        )
        is_interior = (
            (symbols.high - symbols.low <= window)
            & (symbols.low >= 0)
            & (symbols.high <= len(words))
        )
        candidate_idx = np.flatnonzero(
            is_new & is_interior & (symbols.stop - symbols.start >= window // 8)
        )
        yield Symbols(*(column[candidate_idx] for column in symbols))
        if not is_interior.any():
            return


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    heads, tails = _group_bounds(symbols.name[1:] == symbols.name[:-1])
    name = symbols.name[heads]
    start = symbols.start[heads]
    stop = symbols.stop[tails]
    is_new = tails > heads
    name[is_new] = mix64(mix64(name[is_new]) - (tails - heads)[is_new].view(np.uint64))
    # One mismatched word is enough to establish a run boundary. Otherwise, extend the context over the adjacent symbol.
    low = np.minimum(symbols.low[heads], start - 1)
    high = np.maximum(symbols.high[tails], stop + 1)
    ambiguous_idx = np.flatnonzero((words[start - 1] == words[stop - 1]) & (start > 0))
    low[ambiguous_idx] = symbols.low[heads[ambiguous_idx] - 1]
    ambiguous_idx = np.flatnonzero(
        (words.take(stop, mode="clip") == words[start]) & (stop < len(words))
    )
    high[ambiguous_idx] = symbols.high[tails[ambiguous_idx] + 1]
    return Symbols(name, start, stop, low, high), is_new


def _compress_pairs(symbols: Symbols, seed: int) -> tuple[Symbols, np.ndarray]:
    hashes = mix64(symbols.name + np.uint64(seed))
    is_left = hashes.view(np.int64) < 0
    heads, tails = _group_bounds(is_left[:-1] & ~is_left[1:])
    is_new = tails > heads
    name = symbols.name[tails] + hashes[heads] * is_new
    # An unpaired symbol depends on the neighbour it would have paired with, so include that neighbour's context.
    low = symbols.low.take(heads - ~is_left[heads], mode="clip")
    high = symbols.high.take(tails + is_left[tails], mode="clip")
    return Symbols(name, symbols.start[heads], symbols.stop[tails], low, high), is_new


def _group_bounds(merges_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each group of merged adjacent elements."""
    boundaries = np.flatnonzero(np.concatenate([[True], ~merges_with_next, [True]]))
    return boundaries[:-1], boundaries[1:] - 1


def _range_maxima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value whose inclusive range covers each position, or 0 if there is none.

    Each range is decomposed into two power-of-two blocks, as in a sparse table.
    """
    starts = np.maximum(starts, 0)
    levels = np.frexp(ends - starts + 1)[1] - 1
    maxima = np.zeros(size, np.int64)
    for level in range(levels.max(initial=0), -1, -1):
        width = 1 << level
        range_idx = np.flatnonzero(levels == level)
        maxima[width:] = np.maximum(maxima[width:], maxima[:-width])
        np.maximum.at(maxima, starts[range_idx], values[range_idx])
        np.maximum.at(maxima, ends[range_idx] - width + 1, values[range_idx])
    return maxima
