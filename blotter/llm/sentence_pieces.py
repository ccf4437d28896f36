"""SentencePiece encoding with byte offsets into the source text, and decoding.

Texts are normalised here using the model's precompiled character map, recording the source offset of every
byte. The ``sentencepiece`` library tokenises the normalised text, and the token boundaries are mapped back
through those offsets. Token ids match the library's exactly. No shuffle is required.

Encoding and decoding each use one Python worker per task. On executors with little memory overhead,
write the result inside ``blotter.session.small_python_batches``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, size, struct
from sentencepiece import SentencePieceProcessor

from blotter.llm.arrays import to_list_array, lengths_to_offsets, find_runs
from blotter.llm.frames import map_text_batches, with_struct_fields
from blotter.llm.piece_decoder import Decoder
from blotter.llm.piece_normalizer import CharacterMap, Normalizer
from blotter.llm.piece_segmenter import (
    Segmenter,
    build_split_table,
    find_word_boundaries,
)
from blotter.llm.tokenizer_files import broadcast_file
from blotter.session import ship_package
from blotter.workspace import unique_name

_IDS_PER_BATCH = 1 << 18
# Source offsets, word boundaries, ids and spans use many times more memory than the input text.
_TEXT_BYTES_PER_BATCH = 1 << 20

# Field numbers and enum values (piece types, model type) from the model's protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_SPACES = 4
_ESCAPE_SPACES = 5
_USER_DEFINED, _UNUSED, _BYTE = 4, 5, 6
_BPE = 2
# Normaliser spec that, appended to a model, disables its character map, dummy prefix and whitespace collapsing.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Tokenise each text, adding ``ids`` (without BOS or EOS), ``byte_starts`` and ``byte_ends``.

    The offsets form contiguous half-open spans of the original UTF-8 text. A piece with no corresponding
    source bytes, such as a standalone dummy prefix, has an empty span.

    Null and empty texts produce empty arrays. No truncation or subword sampling is applied. Rows are encoded
    independently, so duplicates are preserved and empty input returns no rows. Other columns, including
    their nulls, pass through unless an output column has the same name.
    """
    model = broadcast_file(docs.sparkSession, model_path)
    bounds_col = unique_name(
        "bounds"
    )  # Adjacent spans share a boundary, so serialise it from Python only once.
    result_type = pa.struct(
        [(name, pa.list_(pa.int32())) for name in ("ids", bounds_col)]
    )

    def encode(texts: pa.StringArray) -> pa.Array:
        encoded = load_model(model.value).encode(texts.cast(pa.binary()).to_pylist())
        rows = (
            (ids, np.concatenate([starts[:1], ends])) for ids, starts, ends in encoded
        )
        return pa.StructArray.from_arrays(
            [to_list_array(column) for column in zip(*rows)], fields=result_type
        )

    spans = (
        F.slice(bounds_col, i, size("ids")).alias(name)
        for i, name in ((1, "byte_starts"), (2, "byte_ends"))
    )
    encoded_df = with_struct_fields(
        docs,
        map_text_batches(encode, col(text_col), result_type, _TEXT_BYTES_PER_BATCH),
    )
    return with_struct_fields(encoded_df, struct(*spans)).drop(bounds_col)


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode token ids to text, adding or replacing the ``decoded`` column. Null id arrays are treated as empty."""
    ship_package(df.sparkSession)
    model = broadcast_file(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = load_model(model.value).decoder
        for batch in batches:
            slices = find_runs(batch.offsets.to_numpy()[:-1] // _IDS_PER_BATCH)
            yield from map(decoder.decode, map(batch.slice, *slices))

    return df.withColumn("decoded", decode(coalesce(ids_col, array())))


class PieceModel:
    """A parsed SentencePiece model for encoding and decoding."""

    def __init__(self, model: bytes):
        fields = list(_iter_protobuf_fields(model))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        trainer_spec, normalizer_spec, denormalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "Models that put the space mark after a word are not supported"
            )
        user_symbols = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        flags = (
            bool(normalizer_spec.get(number, True))
            for number in (_DUMMY_PREFIX, _REMOVE_SPACES, _ESCAPE_SPACES)
        )
        self._normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b""), user_symbols), *flags
        )
        self._segmenter = Segmenter(
            SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION),
            np.array(
                [
                    1 if piece.get(_PIECE_TYPE) == _BYTE else len(piece[_PIECE_TEXT])
                    for piece in pieces
                ],
                np.int32,
            ),
            build_split_table(
                [
                    piece[_PIECE_TEXT]
                    for piece in pieces
                    if piece.get(_PIECE_TYPE) != _BYTE
                ]
            ),
            by_word=trainer_spec.get(_MODEL_TYPE) == _BPE
            and _merges_stay_in_words(pieces),
        )
        self._model = model
        self._denormalizes = bool(denormalizer_spec.get(_CHARACTER_MAP))

    def encode(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the token ids and their start and end byte offsets for each UTF-8 text."""
        normalized = list(map(self._normalizer.normalize, texts))
        for (_, offsets), (ids, lengths) in zip(
            normalized, self._segmenter.segment([text for text, _ in normalized])
        ):
            bounds = offsets.take(lengths_to_offsets(lengths))
            yield ids, bounds[:-1], bounds[1:]

    @cached_property
    def decoder(self) -> Decoder:
        return Decoder(
            SentencePieceProcessor(model_proto=self._model), rewrites=self._denormalizes
        )


@lru_cache(maxsize=2)
def load_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def _merges_stay_in_words(pieces: Sequence[dict]) -> bool:
    """Return whether a BPE vocabulary tokenises each word independently of its context.

    No piece may cross a word boundary. The vocabulary must also have byte fallback, since adjacent unknown tokens
    are otherwise merged, and no unused pieces, since their resegmentation depends on the rest of the text.
    """
    piece_types = {piece.get(_PIECE_TYPE) for piece in pieces}
    tokens = [piece[_PIECE_TEXT] for piece in pieces]
    internal_boundaries = np.delete(
        find_word_boundaries(b"".join(tokens)),
        lengths_to_offsets(list(map(len, tokens))),
    )
    return (
        _BYTE in piece_types
        and _UNUSED not in piece_types
        and not internal_boundaries.any()
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
