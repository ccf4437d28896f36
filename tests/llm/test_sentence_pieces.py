from functools import cache
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from blotter.llm import frames
from blotter.llm.arrays import slices_by_size
from blotter.llm.queries import sentencepiece_round_trip
from blotter.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from blotter.llm.tokenizer_files import tokenizer_path
from tests.helpers import physical_plan, table_to_rows
from tests.llm import brute_force
from tests.llm.samples import (
    make_dataframe,
    make_prose,
    with_clashing_columns,
    write_corpus,
)

MODEL = tokenizer_path("piece_bpe_32k.model")
EDGE_CASE_FRAGMENTS = [
    "the",
    "a",
    "b",
    " ",
    "  ",
    "\n",
    "\x00",
    "\x01",
    "▁",
    "ﬁ",
    "e\u0301",
    "ｶﾞ",
    "㍿",
    "\u3000",
    "´",
    "①",
    "\u0378",
    "😀",
]


def field(field_number: int, content: bytes) -> bytes:
    """Encode a length-delimited protocol buffer field."""
    length = [len(content) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)]
    return bytes([field_number << 3 | 2, *length, 0]) + content


def piece(text: str, kind: int = 1) -> bytes:
    return field(1, field(1, text.encode()) + bytes([0x18, kind]))


@cache
def models(variant: str) -> tuple[PieceModel, SentencePieceProcessor]:
    """Return the model under test and the reference SentencePiece processor for a variant.

    Variants are the installed model, copies of it with different normalisation or extra pieces (such as a
    two-word piece), and a synthetic model without byte pieces.
    """
    installed = Path(MODEL).read_bytes()
    nfkc = SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True
    )
    preserve_spaces, collapse_spaces = (
        field(3, nfkc.serialized_normalizer_spec() + bytes([0x20, flag]))
        for flag in (0, 1)
    )
    model_proto = {
        "installed": installed,
        "nfkc": installed + preserve_spaces,
        "squashing": installed + collapse_spaces,
        "two_words": installed + piece("▁a▁b"),
        "no_leading_space": installed + field(3, b"\x18\x00"),
        "across_scripts": installed + piece("a\n") + piece("b①a", 4),
        "denormalizing": installed + field(5, nfkc.serialized_normalizer_spec()),
        "tiny": piece("<unk>", 2)
        + piece("ﬁa", 4)
        + b"".join(map(piece, ["▁", "a", "b", "▁a", "f"]))
        + collapse_spaces,
    }[variant]
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.mark.parametrize(
    "variant",
    ["installed", "nfkc", "squashing", "two_words", "no_leading_space", "tiny"],
)
@settings(max_examples=300, deadline=None)
@example(texts=["a b a b", "", "a  ", " ", "b", "a" * 5000, make_prose(0, 3000), "a b"])
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_token_ids_match_reference_and_spans_are_contiguous(variant, texts):
    model, reference = models(variant)
    for text, (ids, starts, ends) in zip(
        texts, model.encode(list(map(str.encode, texts))), strict=True
    ):
        assert ids.tolist() == reference.encode(text)
        assert (
            (starts[1:] == ends[:-1]).all()
            and (starts <= ends).all()
            and (ends <= len(text.encode())).all()
        )


@pytest.mark.parametrize("variant", ["installed", "nfkc", "squashing"])
def test_spans_match_reference_offsets(variant):
    model, reference = models(variant)
    text = "  The ﬁnal  café™, ½ of Straße² … "
    [(_, starts, ends)] = model.encode([text.encode()])
    actual = [text.encode()[start:end].decode() for start, end in zip(starts, ends)]
    assert actual == [
        text[start:end]
        for start, end in reference.encode_as_offset_mapping(text)["offsets"]
    ]


def test_byte_piece_spans_its_source_byte():
    [(_, starts, ends)] = models("installed")[0].encode(["\u0378".encode()])
    assert list(zip(starts, ends)) == [(0, 0), (0, 1), (1, 2)]


def test_rows_with_null_or_duplicate_ids_round_trip_independently(spark):
    docs = with_clashing_columns(
        make_dataframe(spark, [(None, "Hé  you"), (1, " x\n"), (1, " x\n"), (2, None)])
    )
    decoded_df = decode_pieces(encode_pieces(docs, MODEL), MODEL).select(
        "doc_id", "decoded", "byte_ends", "start"
    )
    assert table_to_rows(decoded_df) == [
        (None, "Hé  you", [1, 3, 4, 8], "mine"),
        (1, " x\n", [0, 2, 3], "mine"),
        (1, " x\n", [0, 2, 3], "mine"),
        (2, "", [], "mine"),
    ]


@pytest.fixture
def library_calls(monkeypatch):
    """Return a function that spies on a SentencePieceProcessor method and records its inputs."""

    def spy_on(method_name: str) -> list:
        calls = []
        original_method = getattr(SentencePieceProcessor, method_name)

        def spy(processor, value, **kwargs):
            calls.append(value)
            return original_method(processor, value, **kwargs)

        monkeypatch.setattr(SentencePieceProcessor, method_name, spy)
        return calls

    return spy_on


def test_word_cache_is_reused_across_batches(library_calls):
    model, reference = models("installed")
    expected = reference.encode("green, blue.\n red")
    list(model.encode([b"red, green.\n blue"]))
    calls = library_calls("encode")
    [(ids, _, _)] = model.encode([b"green, blue.\n red"])
    assert ids.tolist() == expected and calls == []


@pytest.mark.parametrize("limit", [0, 2000])
def test_cache_eviction_bounds_memory_without_changing_token_ids(limit):
    model = PieceModel(Path(MODEL).read_bytes())
    reference = models("installed")[1]
    model._segmenter.remembered_bytes = limit
    digits_to_letters = str.maketrans("0123456789", "aeioustrnl")
    for start in range(0, 2000, 40):
        text = " ".join(map(str, range(start, start + 50))).translate(digits_to_letters)
        [(ids, _, _)] = model.encode([text.encode()])
        assert (
            ids.tolist() == reference.encode(text)
            and len(model._segmenter._words) < 200
        )


@settings(max_examples=300, deadline=None)
@given(text=st.lists(st.sampled_from(["a", "b", "①", "\n", " ", "."])).map("".join))
def test_word_boundaries_do_not_split_mixed_script_pieces(text):
    model, reference = models("across_scripts")
    [(ids, _, _)] = model.encode([text.encode()])
    assert ids.tolist() == reference.encode(text)


@pytest.mark.parametrize(
    "variant", ["installed", "squashing", "no_leading_space", "denormalizing", "tiny"]
)
@settings(max_examples=300, deadline=None)
@given(data=st.data())
def test_decoding_arbitrary_token_ids_matches_reference(variant, data):
    model, reference = models(variant)
    max_id = reference.get_piece_size() - 1
    arbitrary_ids = st.lists(
        st.integers(0, 2) | st.integers(0, min(max_id, 300)) | st.integers(0, max_id),
        max_size=3,
    )
    encoded = (st.text(max_size=4) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
        reference.encode
    )
    parts = (
        arbitrary_ids
        | encoded
        | encoded.map(lambda ids: ids[1:])
        | encoded.map(lambda ids: ids[:-1])
    )
    rows = data.draw(
        st.lists(
            st.lists(parts, max_size=4).map(lambda id_lists: sum(id_lists, [])),
            max_size=4,
        )
    )
    decoded = model.decoder.decode(
        pa.array([[1], *rows], pa.list_(pa.int32())).slice(1)
    )
    assert decoded.to_pylist() == [reference.decode(ids) if ids else "" for ids in rows]


def test_typical_rows_decode_without_per_row_library_calls(library_calls):
    model, reference = models("installed")
    texts = [make_prose(0, 300), "a\n\u0378 😀", ""]
    decoder = model.decoder
    calls = library_calls("decode")
    assert (
        decoder.decode(pa.array(reference.encode(texts))).to_pylist() == texts
        and calls == []
    )


@pytest.mark.parametrize("unknown", [-1, 40_000])
def test_decoding_out_of_vocabulary_id_raises(unknown):
    with pytest.raises(IndexError):
        models("installed")[0].decoder.decode(pa.array([[500, unknown]]))


def test_decoding_skips_null_token_ids_and_does_not_truncate_long_rows(spark):
    reference = models("installed")[1]
    a, b = reference.encode("a b")
    rows = [
        (1, [None, a, None, b]),
        (2, None),
        (3, [a, b] * 150_000),
        (4, [None]),
        (5, [b]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "n int, ids array<bigint>").coalesce(1), MODEL
    )
    expected = [
        (1, "a b"),
        (2, ""),
        (3, " ".join(["a b"] * 150_000)),
        (4, ""),
        (5, "b"),
    ]
    assert table_to_rows(decoded_df.select("n", "decoded")) == expected


def test_encoding_adds_start_and_end_offsets_for_each_token(spark):
    docs = make_dataframe(spark, [(1, "Hé  you"), (2, None), (3, " x\n")])
    encoded_df = encode_pieces(docs, MODEL)
    assert encoded_df.columns == [*docs.columns, "ids", "byte_starts", "byte_ends"]
    spans = [(1, [0, 1, 3, 4], [1, 3, 4, 8]), (2, [], []), (3, [0, 0, 2], [0, 2, 3])]
    assert (
        table_to_rows(encoded_df.select("doc_id", "byte_starts", "byte_ends")) == spans
    )


def test_worker_batch_size_is_bounded_for_long_documents(spark, tmp_path, monkeypatch):
    text = make_prose(0, 3000)
    log_path = tmp_path / "sizes"

    def slice_and_log_sizes(batch, n_bytes):
        for batch_slice in slices_by_size(batch, n_bytes):
            with log_path.open("a") as log_file:
                print(batch.nbytes, batch_slice.nbytes, file=log_file)
            yield batch_slice

    monkeypatch.setattr(frames, "slices_by_size", slice_and_log_sizes)
    corpus_dir = write_corpus(
        tmp_path, [(doc_id, text) for doc_id in range(500)], [], []
    )
    [(_, *digests)] = brute_force.sentencepiece_round_trip([(0, text)])
    assert sorted(table_to_rows(sentencepiece_round_trip(spark, corpus_dir))) == [
        (doc_id, *digests) for doc_id in range(500)
    ]
    batch_sizes, slice_sizes = zip(
        *(map(int, line.split()) for line in log_path.read_text().splitlines())
    )
    assert max(batch_sizes) < 4_300_000 and max(slice_sizes) < 1_100_000


def test_crc32_collisions_do_not_affect_token_ids():
    model = PieceModel(Path(MODEL).read_bytes())
    reference = models("installed")[1]
    assert crc32("▁plumless".encode()) == crc32("▁buckeroo".encode())
    for text in ("plumless", "buckeroo", "buckeroo plumless"):
        [(ids, _, _)] = model.encode([text.encode()])
        assert ids.tolist() == reference.encode(text)


def test_encoding_and_decoding_each_use_one_arrow_udf(spark):
    plan = physical_plan(
        decode_pieces(encode_pieces(make_dataframe(spark, [(1, "a b")]), MODEL), MODEL)
    )
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 2


def test_long_word_is_not_copied_for_each_subsequent_word():
    model = PieceModel(Path(MODEL).read_bytes())
    pool = pa.default_memory_pool()
    text = make_prose(0, 3000)
    list(model.encode([b"a" * 50_000]))
    bytes_before = pool.total_bytes_allocated()
    [(ids, _, _)] = model.encode([text.encode()])
    assert (
        ids.tolist() == models("installed")[1].encode(text)
        and pool.total_bytes_allocated() - bytes_before < 5_000_000
    )
