from pathlib import Path
from random import Random

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm.packing import (
    OpenSequences,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from blotter.llm.token_ids import TextEncoder
from blotter.llm.tokenizer_files import tokenizer_path
from tests.helpers import assert_same_rows, table_to_rows
from tests.llm import brute_force
from tests.llm.samples import make_dataframe, make_prose, with_clashing_columns

EDGE_CASE_FRAGMENTS = [
    "it",
    "'s",
    "A",
    "Σ",
    "\u030c",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    ".",
    "12",
    "<|endoftext|>",
    "😀",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    encoder = TextEncoder(
        Path(tokenizer_path(request.param)).read_bytes(), remembered_words=20
    )
    return encoder, brute_force.load_tokenizer(request.param)


@hypothesis.settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_word_caching_and_eviction_preserve_token_ids(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
    ] == expected


@given(
    st.sampled_from([1, 7, 16, 33]).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_tree_based_best_fit_matches_linear_scan(case):
    capacity, lengths = case
    sequences = OpenSequences(capacity)
    placements = [
        (*sequences.place(length), length) for length in sorted(lengths, reverse=True)
    ]
    assert brute_force.sequence_loads(placements) == brute_force.best_fit_loads(
        lengths, capacity
    )


def test_sharded_packing_has_disjoint_sequences_and_high_utilization(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 700})
    rng = Random(0)
    lengths = [min(int(rng.lognormvariate(4, 1)) + 1, 512) for _ in range(20_000)]
    pieces_df = spark.createDataFrame(
        pa.table({"doc_id": range(20_000), "piece": [0] * 20_000, "length": lengths})
    )
    packed_df = pack_pieces(pieces_df, n_shards=7, capacity=512)
    loads = brute_force.sequence_loads(
        table_to_rows(packed_df.select("sequence_id", "offset", "length"))
    )
    assert sum(loads) == sum(lengths) and max(loads) == 512
    assert len(loads) <= 1.005 * sum(lengths) / 512


def test_packs_and_assembles_documents_with_null_or_duplicate_ids(spark):
    docs = [
        (None, make_prose(0, 30)),
        (1, "same"),
        (1, "same"),
        (2, None),
        (3, "a " * 15),
        (4, "a " * 16),
    ]
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(make_dataframe(spark, docs)),
        tokenizer_path("word_bpe_49k.json"),
        1,
        16,
    )
    packed_df = pack_pieces(pieces_df, n_shards=1, capacity=16)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), brute_force.token_pieces(docs, 16)
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert piece.doc_id in sequence.doc_ids and len(sequence.ids) == 4 * sum(
            sequence.lengths
        )


def test_pieces_with_null_or_zero_length_are_unassigned(spark):
    rows = [
        (1, 0, None, None),
        (2, None, 0, b""),
        (None, None, 1, b"four"),
        (3, 0, 16, None),
    ]
    packed_df = pack_pieces(
        spark.createDataFrame(rows, "doc_id long, piece int, length long, ids binary"),
        1,
        capacity=16,
    )
    placements_df = packed_df.select("doc_id", "sequence_id", "offset")
    assert_same_rows(
        placements_df, [(1, None, None), (2, None, None), (3, 0, 0), (None, 1, 0)]
    )
    assert_same_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"),
        [(0, None), (1, b"four")],
    )


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        OpenSequences(16).place(length)
