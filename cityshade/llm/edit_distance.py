"""Approximate substring matching over word sequences, allowing insertions, deletions and substitutions."""

from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A matching span `text[start:stop]` and its edit `distance` from the pattern."""

    distance: int
    start: int
    stop: int


def find_closest_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> Match | None:
    """Return the span closest to a non-empty pattern, if within `max_edits`. Ties go to the first, then shortest."""
    distance, stop = _find_best_match_end(pattern, text)
    if distance > max_edits:
        return None
    _, length = _find_best_match_end(
        pattern[::-1], text[:stop][::-1][: len(pattern) + distance]
    )
    return Match(distance, stop - length, stop)


def _find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the best match's edit distance and end offset, using Myers's bit-parallel algorithm (1999).

    Each column of the edit distance matrix is encoded as bit vectors of its positive and negative vertical deltas.
    """
    word_masks: dict[Hashable, int] = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best_distance, best_stop = distance, 0
    for stop, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best_distance:
            best_distance, best_stop = distance, stop
            if not best_distance:
                break
    return best_distance, best_stop
