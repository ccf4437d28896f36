"""NumPy and Arrow array helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def find_true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values in a boolean mask."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is true inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return deltas[:length].cumsum() > 0


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one row per input array. Requires at least one array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def slices_by_size(texts: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    """Split an array into consecutive slices of whole texts, each at most ``n_bytes`` plus one text in size."""
    starts, counts = find_runs(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // n_bytes
    )
    return map(texts.slice, starts, counts)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the offsets of the texts in it, in ``lengths_to_offsets`` format."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    if len(empty_indices):
        words = words.filter(pc.not_equal(words, ""))
    return words, offsets - np.searchsorted(empty_indices, offsets)
