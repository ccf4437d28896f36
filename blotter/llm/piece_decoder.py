"""Decode batches of SentencePiece ids to text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from blotter.llm.arrays import lengths_to_offsets


class Decoder:
    """Batch decoder that matches ``SentencePieceProcessor.decode`` at a fraction of the per-token cost.

    Each id is decoded up front, both at the start of a text and after another piece, and rows are decoded by
    concatenating lookups. A row falls back to the processor if its first piece decodes to an empty string or its
    byte pieces are invalid UTF-8. All rows fall back if the model ``rewrites`` (denormalizes) decoded text.
    """

    def __init__(self, processor: SentencePieceProcessor, rewrites: bool):
        self._library = processor
        self._n_ids = processor.get_piece_size()
        initial_forms = self._spellings_behind([])
        self._shows = np.array(list(map(bool, initial_forms)))
        prefix_id = next(
            (
                id_
                for id_, text in enumerate(initial_forms)
                if text and not processor.is_byte(id_)
            ),
            None,
        )
        self._spellings = None
        if prefix_id is not None and not rewrites:
            self._spellings = pa.array(
                self._spellings_behind([prefix_id]) + initial_forms, pa.binary()
            )

    def decode(self, rows: pa.ListArray) -> pa.StringArray:
        """Decode each row of ids. Null rows are treated as empty, and null ids are skipped."""
        ids, row_offsets = _flatten_ids(rows)
        if (
            self._spellings is None
            or not len(ids)
            or ids.min() < 0
            or ids.max() >= self._n_ids
        ):
            texts = [None] * len(rows)
        else:
            texts = self._spell_out(ids, row_offsets)
        for row, text in enumerate(texts):
            if text is None:
                texts[row] = self._decode_whole(
                    ids[row_offsets[row] : row_offsets[row + 1]].tolist()
                )
        return pa.array(texts, pa.string())

    def _spell_out(self, ids: np.ndarray, row_offsets: np.ndarray) -> list[str | None]:
        """Decode rows using the lookup table, returning None for those that need the processor fallback."""
        is_nonempty = row_offsets[:-1] < row_offsets[1:]
        starts = row_offsets[:-1][is_nonempty]
        lookup_indices = ids.astype(np.int32)
        lookup_indices[starts] += self._n_ids
        _, offsets, data = self._spellings.take(lookup_indices).buffers()
        byte_offsets = np.frombuffer(offsets, np.int32, len(ids) + 1)[
            row_offsets
        ].tolist()
        joined = memoryview(data)
        is_eligible = ~is_nonempty
        is_eligible[is_nonempty] = self._shows[ids[starts]]
        return [
            _try_decode_utf8(joined[start:end]) if eligible else None
            for start, end, eligible in zip(byte_offsets, byte_offsets[1:], is_eligible)
        ]

    def _spellings_behind(self, prefix_ids: list[int]) -> list[bytes]:
        """Return the bytes each id adds after ``prefix_ids``. Byte pieces are parsed from names like ``<0x0A>``."""
        processor = self._library
        prefix_length = len(self._decode_whole(prefix_ids))
        texts = processor.decode(
            [[*prefix_ids, id_] for id_ in range(self._n_ids)], num_threads=1
        )
        return [
            (
                bytes.fromhex(processor.id_to_piece(id_)[3:5])
                if processor.is_byte(id_)
                else text[prefix_length:].encode()
            )
            for id_, text in enumerate(texts)
        ]

    def _decode_whole(self, ids: list[int]) -> str:
        return self._library.decode(ids) if ids else ""


def _flatten_ids(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened non-null ids and their row offsets. The last offset is the total id count."""
    flat_ids = rows.flatten()
    offsets = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
    if flat_ids.null_count:
        flat_ids, offsets = (
            flat_ids.drop_null(),
            lengths_to_offsets(flat_ids.is_valid().to_numpy(zero_copy_only=False))[
                offsets
            ],
        )
    return flat_ids.to_numpy(zero_copy_only=False), offsets


def _try_decode_utf8(data: memoryview) -> str | None:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return None
