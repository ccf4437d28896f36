"""Segment normalized text into SentencePiece ids, caching each word's ids across batches."""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from functools import reduce
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from blotter.llm.arrays import lengths_to_offsets
from blotter.llm.piece_normalizer import SPACE_MARK

MAX_CACHE_BYTES = 32 << 20
# SentencePiece is fastest on inputs of a few hundred bytes: call overhead is low and the merge queue stays short.
_WORDS_PER_CALL = 32
_ID = np.dtype(np.int32)
_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1


class Segmenter:
    """SentencePiece segmenter with an optional word-level cache.

    ``processor`` must have normalization disabled, and ``widths`` gives the number of text bytes each id covers.

    ``by_word`` is only valid for models that tokenize each word independently of its neighbors. In that mode,
    words are also split at the byte pairs flagged in the vocabulary's ``split_table``. Words enter the cache
    roughly in frequency order, so the newer half is evicted when the words, their ids and the index together
    exceed ``max_cache_bytes``.
    """

    def __init__(
        self,
        processor: SentencePieceProcessor,
        widths: np.ndarray,
        split_table: np.ndarray,
        by_word: bool,
        max_cache_bytes: int = MAX_CACHE_BYTES,
    ):
        self.library = processor
        self.widths = widths
        self.seams = split_table
        self.by_word = by_word
        self.remembered_bytes = max_cache_bytes
        self._words = _BinaryArrayBuilder()
        self._word_ids = _BinaryArrayBuilder()
        self._index = np.empty(
            0, np.int64
        )  # Sorted; word checksum in the high bits, cache row in the low bits.

    def segment(self, texts: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the token ids and their byte widths for each text."""
        if self.by_word and any(texts):
            return [
                (ids, self.widths.take(ids)) for ids in self._segment_by_word(texts)
            ]
        return list(map(self._segment_whole, texts))

    def _segment_whole(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self.library.encode(text), np.int32)
        if (
            ids == self.library.unk_id()
        ).any():  # An unknown piece's width depends on the text it covers.
            return ids, np.array(
                [
                    len(piece.encode())
                    for piece in self.library.encode(text.decode(), out_type=str)
                ]
            )
        return ids, self.widths[ids]

    def _segment_by_word(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        is_boundary = self._gaps(joined)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _build_binary_array(word_offsets, joined).dictionary_encode()
        id_offsets, ids = _get_offsets_and_data(
            self._recall_words(words.dictionary).take(words.indices)
        )
        return np.split(
            np.frombuffer(ids, _ID),
            id_offsets[np.searchsorted(word_offsets, text_offsets[1:-1])]
            // _ID.itemsize,
        )

    def _recall_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the token ids for each of the distinct ``words``, encoding only the cache misses."""
        limit = self.remembered_bytes
        while (
            len(self._words)
            and self._words.nbytes + self._word_ids.nbytes + self._index.nbytes > limit
        ):
            n_retained = len(self._words) // 2
            self._words.keep_first(n_retained)
            self._word_ids.keep_first(n_retained)
            self._index = self._index[(self._index & _ROW_MASK) < n_retained]
        keys = (
            np.fromiter(
                map(crc32, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
            )
            << _ROW_BITS
        )
        rows = self._rows_of(words, keys)
        if len(cache_misses := np.flatnonzero(rows < 0)):
            rows[cache_misses] = len(self._words) + np.arange(len(cache_misses))
            new_words = words.take(cache_misses)
            self._word_ids.extend(self._segment_words(new_words))
            self._words.extend(new_words)
            entries = np.sort(keys[cache_misses] | rows[cache_misses])
            self._index = np.insert(
                self._index, self._index.searchsorted(entries), entries
            )
        return self._word_ids.take(rows)

    def _rows_of(self, words: pa.LargeBinaryArray, keys: np.ndarray) -> np.ndarray:
        """Return each word's cache row, or -1 on a miss. Keys can collide, so the cached word is also compared."""
        rows = np.full(len(words), -1)
        if len(self._index):
            order = (
                keys.argsort()
            )  # Searching with sorted keys is several times faster.
            entries = self._index.take(
                self._index.searchsorted(keys[order]), mode="clip"
            )
            has_key = (entries & ~_ROW_MASK) == keys[order]
            word_indices = order[has_key]
            candidate_rows = entries[has_key] & _ROW_MASK
            is_match = pc.equal(
                self._words.take(candidate_rows), words.take(word_indices)
            ).to_numpy(zero_copy_only=False)
            rows[word_indices[is_match]] = candidate_rows[is_match]
        return rows

    def _segment_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return each word's token ids as a binary value, which Arrow copies much faster than a list.

        Adjacent words are batched into one encode call only if concatenation preserves the boundary between them.
        """
        offsets, data = _get_offsets_and_data(words)
        joined = data.to_pybytes()
        is_split = ~self._gaps(joined)[offsets]
        is_split[::_WORDS_PER_CALL] = True
        id_batches = (
            self.library.encode(joined[start:end])
            for start, end in pairwise(offsets[is_split].tolist())
        )
        ids = np.fromiter(chain.from_iterable(id_batches), _ID)
        return _build_binary_array(
            np.searchsorted(lengths_to_offsets(self.widths[ids]), offsets)
            * _ID.itemsize,
            ids,
        )

    def _gaps(self, text: bytes) -> np.ndarray:
        """Return a mask of length ``len(text) + 1`` marking the boundaries between words."""
        is_boundary = find_word_boundaries(text)
        is_boundary[1:-1] |= self.seams[_byte_pairs(text)]
        return is_boundary


class _BinaryArrayBuilder:
    """A binary array that grows in place. Arrow concatenation copies all data, and the allocator retains old copies."""

    def __init__(self):
        self._bounds = array("q", [0])
        self._content = bytearray()

    def __len__(self) -> int:
        return len(self._bounds) - 1

    @property
    def nbytes(self) -> int:
        return len(self._content) + len(self) * self._bounds.itemsize

    def take(self, rows: np.ndarray) -> pa.LargeBinaryArray:
        return _build_binary_array(self._bounds, self._content).take(rows)

    def extend(self, values: pa.LargeBinaryArray) -> None:
        offsets, data = _get_offsets_and_data(values)
        self._bounds.frombytes((offsets[1:] + len(self._content)).tobytes())
        self._content += data

    def keep_first(self, n_values: int) -> None:
        del self._content[self._bounds[n_values] :], self._bounds[n_values + 1 :]


def _build_binary_array(
    offsets: np.ndarray | array, data: bytes | bytearray | np.ndarray
) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _get_offsets_and_data(values: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.Buffer]:
    """Return an array's offsets and data buffer. The array must not be a slice."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return offsets, data[: offsets[-1]]


def build_split_table(pieces: Sequence[bytes]) -> np.ndarray:
    """Flag the byte pairs that are safe to split: the second byte starts a character and no piece contains the pair."""
    split_table = (np.arange(1 << 16) >> 8 & 0xC0) != 0x80
    ends = lengths_to_offsets(list(map(len, pieces)))[1:-1]
    split_table[np.delete(_byte_pairs(b"".join(pieces)), ends - 1)] = False
    return split_table


def _byte_pairs(text: bytes) -> np.ndarray:
    """Return each overlapping pair of bytes as a little-endian uint16."""
    return np.ndarray(max(len(text) - 1, 0), "<u2", text, strides=1)


def find_word_boundaries(text: bytes) -> np.ndarray:
    """Return a mask of length ``len(text) + 1`` that is true where a space marker follows a non-marker character."""
    values = np.frombuffer(text + bytes(len(SPACE_MARK)), np.uint8)
    is_marker = reduce(
        np.logical_and,
        (values[i : i + len(text) + 1] == byte for i, byte in enumerate(SPACE_MARK)),
    )
    is_marker[len(SPACE_MARK) :] &= ~is_marker[: -len(SPACE_MARK)]
    is_marker[0] = False
    return is_marker
