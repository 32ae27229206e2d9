"""Tokenise and hash batches of text with NumPy. A word is a run of bytes containing no ASCII whitespace."""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate chunk size, which limits the size of intermediate arrays. A text is never split across chunks.
CHUNK_BYTES = 1 << 19

_LONG_WORD_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Words(NamedTuple):
    """Tokenised texts. Word `i` is `data[starts[i]:stops[i]]`; text `t` starts at word `bounds[t]`, byte `offsets[t]`."""

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, normalise: Callable[[bytes], bytes] = bytes
    ) -> "Words":
        """Tokenise texts after applying `normalise`, which must preserve byte offsets. Null text has no words."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
        data = normalise(terminated.buffers()[2][: offsets[-1]].to_pybytes())
        codes = np.frombuffer(data, np.uint8)
        is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        starts, stops = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
        )
        return cls(data, offsets, starts, stops, np.searchsorted(starts, offsets))

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Lowercase and tokenise valid UTF-8 texts, treating ASCII punctuation as whitespace."""
        return cls.of(
            pc.utf8_lower(texts), lambda data: data.translate(_PUNCTUATION_TO_SPACE)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def spelled(self, start: int, stop: int) -> list[bytes]:
        """Return the words in `[start, stop)` as byte strings."""
        return (
            self.data[self.starts[start] : self.stops[stop - 1]].split()
            if start < stop
            else []
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks and vectorised across words."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.stops - self.starts
        state = mix64(
            blocks[self.starts] & _BYTE_MASKS.take(lengths, mode="clip")
        ) + lengths.view(np.uint64)
        pending_idx = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_idx] - offset
            next_blocks = blocks[self.starts[pending_idx] + offset] & _BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            state[pending_idx] = mix64(mix64(state[pending_idx]) ^ next_blocks)
            pending_idx = pending_idx[remaining_bytes > 8]
        for word_idx in pending_idx:
            state[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.stops[word_idx]]
            )
        return state


class Fingerprints:
    """Polynomial rolling hash that fingerprints any range of a sequence of hashes in constant time."""

    def __init__(self, hashes: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.full(len(hashes), base, np.uint64).cumprod()

        self._sums = np.cumulative_sum(
            hashes * compute_powers(_HASH_BASE), include_initial=True
        )
        self._inverse_powers = compute_powers(pow(_HASH_BASE, -1, 1 << 64))

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a position-independent content hash for each non-empty range `[start, stop)`."""
        return mix64(
            (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.cumulative_sum(lengths, dtype=np.int32, include_initial=True), values
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with roughly `CHUNK_BYTES` of `text` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _chunk_slices(batch["text"])
    )


def map_chunks(
    func: Callable[..., pa.Array], texts: pa.Array, *other_cols: pa.Array
) -> pa.Array:
    """Apply `func(texts, *other_cols)` to each chunk and concatenate the results."""
    results = [
        func(*(column[row_slice] for column in (texts, *other_cols)))
        for row_slice in _chunk_slices(texts)
    ]
    return pa.concat_arrays(results)


def _chunk_slices(texts: pa.Array) -> list[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = (np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1).tolist()
    return [
        slice(start, stop) for start, stop in pairwise([0, *split_points, len(texts)])
    ]
