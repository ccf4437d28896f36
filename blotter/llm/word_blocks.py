"""Concatenate passages into a sequence of word ids and hash its fixed-size blocks and rolling windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from blotter.llm.arrays import split_words

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class WordSequence:
    """Dictionary-encoded words of ``(doc, start, text)`` passages, indexed in corpus order.

    Identical words share an id. A unique sentinel is inserted before each passage and after the last one.
    """

    def __init__(self, passages: pa.Table):
        self.passages = passages.sort_by([("doc", "ascending"), ("start", "ascending")])
        words, offsets = split_words(self.passages["text"].combine_chunks())
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        self._numbers = np.insert(word_ids, offsets, -1 - np.arange(len(offsets)))
        self._hashes = np.insert(
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[word_ids],
            offsets,
            0,
        )

        sentinel_indices = offsets + np.arange(len(offsets))
        indices = np.arange(sentinel_indices[-1])
        # For each index: its row in ``passages``, the words remaining in that passage, and its document position.
        self.passage = np.repeat(np.arange(len(passages)), np.diff(sentinel_indices))
        self.room = sentinel_indices[1:][self.passage] - indices
        self.room[sentinel_indices[:-1]] = 0
        self.position = (
            indices
            + (self.passages["start"].to_numpy() - sentinel_indices[:-1] - 1)[
                self.passage
            ]
        )

    def docs(self, indices: np.ndarray) -> np.ndarray:
        return self.passages["doc"].to_numpy()[self.passage[indices]]

    def rolling_keys(self, n_words: int, n_keys: int) -> np.ndarray:
        """Hash the window of ``n_words`` starting at each index to a key in ``[0, n_keys)``."""
        padded = np.pad(self._hashes, (0, n_words))
        keys = np.zeros(len(self.room), np.uint64)
        for offset in range(n_words):
            keys += padded[offset : offset + len(keys)]
            keys *= _HASH_BASE
        return ((keys ^ keys >> np.uint64(32)) % np.uint64(n_keys)).view(np.int64)

    def first_blocks(
        self, keys: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys of blocks aligned to ``n_words``, and the first index of each key."""
        block_starts = np.flatnonzero(
            (self.room >= n_words) & (self.position % n_words == 0)
        )
        unique_keys, first_indices = np.unique(keys[block_starts], return_index=True)
        return unique_keys, block_starts[first_indices]

    def agreement(
        self, left: np.ndarray, right: np.ndarray, step: int, limit: int
    ) -> np.ndarray:
        """Count consecutive matching words from each pair of indices, advancing by ``step``, up to ``limit``."""
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        for offset in range(0, step * limit, step):
            active = active[
                self._numbers[left[active] + offset]
                == self._numbers[right[active] + offset]
            ]
            lengths[active] += 1
        return lengths

    def digests(self, indices: np.ndarray, n_words: int) -> list[bytes]:
        """Return a 128-bit hash of the window of ``n_words`` starting at each index."""
        return [
            xxhash.xxh3_128_digest(self._hashes[start : start + n_words])
            for start in indices.tolist()
        ]
