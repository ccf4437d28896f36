import numpy as np
import pytest

from blotter.llm.block_index import FAN_OUT, BlockIndex
from blotter.llm.substring_dedup import SHARD_BYTES, remove_repeated_passages
from tests.helpers import assert_same_rows, table_to_rows
from tests.llm import brute_force
from tests.llm.samples import (
    make_dataframe,
    make_overlapping_documents,
    make_prose,
    with_clashing_columns,
)


def assert_matches_brute_force(spark, docs, window, shelf_bytes, fan_out=FAN_OUT):
    result = remove_repeated_passages(
        make_dataframe(spark, docs), window, shelf_bytes=shelf_bytes, fan_out=fan_out
    ).collect()
    expected = {
        doc_id: brute_force.positions_to_spans(positions)
        for doc_id, positions in brute_force.repeated_words(docs, window).items()
    }
    assert {
        row.doc_id: list(map(tuple, row.removed_spans)) for row in result
    } == expected


@pytest.mark.parametrize(
    ("window", "n_words", "shelf_bytes"),
    [(1, 900, 90), (4, 12, 300), (7, 4, 1 << 20), (20, 2, 900)],
)
def test_finds_overlapping_duplicates_at_any_shard_size(
    spark, window, n_words, shelf_bytes
):
    docs = make_overlapping_documents(
        window, 150, [f"w{i}" for i in range(n_words)], 4 * window, " "
    )
    assert_matches_brute_force(spark, docs, window, shelf_bytes)


@pytest.mark.parametrize(("fan_out", "n_relays"), [(8, 1), (2, 4)])
def test_relay_stages_preserve_all_blocks_and_probes(spark, fan_out, n_relays):
    docs = make_overlapping_documents(
        fan_out, 200, [f"w{i}" for i in range(30)], 24, " "
    )
    shard_bytes = sum(len(text) for _, text in docs) // 200
    assert BlockIndex(200, fan_out).n_relays == n_relays
    assert_matches_brute_force(spark, docs, 6, shard_bytes, fan_out)


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**12, 10**14])
def test_packet_count_and_bytes_per_shard_are_bounded_at_any_corpus_size(corpus_bytes):
    index = BlockIndex(corpus_bytes // SHARD_BYTES)
    keys = np.sort(np.random.default_rng(0).integers(index.n_keys, size=600_000))
    positions = np.arange(0, len(keys), 10)
    packets = index.packets(
        7, np.stack([keys[positions], *np.divmod(positions, 1000)]), keys
    )
    assert len(packets) <= FAN_OUT
    assert packets.nbytes < 7 * len(keys)


def test_finds_duplicate_of_exact_window_length_at_every_alignment(spark):
    docs = []
    for offset in range(11):
        for length in (19, 20):
            passage = " ".join(f"p{offset}.{length}.{i}" for i in range(length))
            docs += [
                f"{make_prose(len(docs), offset)} {passage} left",
                f"{make_prose(-len(docs) - 7, 3)} {passage}",
            ]
    assert_matches_brute_force(spark, list(enumerate(docs)), 20, shelf_bytes=200)


def test_finds_duplicate_whose_blocks_all_first_occur_in_other_contexts(spark):
    words = [f"w{i}" for i in range(20)]
    partial_matches = [" ".join(words[start : start + 10]) for start in range(11)]
    docs = make_dataframe(
        spark,
        enumerate([*partial_matches, " ".join(words), " ".join(["x", *words, "y"])]),
    )
    texts = dict(
        table_to_rows(
            remove_repeated_passages(docs, shelf_bytes=50).drop("removed_spans")
        )
    )
    assert [texts[doc_id] for doc_id in range(13)] == [
        *partial_matches,
        " ".join(words),
        "x y",
    ]


def test_preserves_whitespace_of_retained_words(spark):
    docs = make_dataframe(
        spark, [(1, " a b\tc "), (2, "x\n\ny a  b\nc z\r\n!"), (3, None), (4, "")]
    )
    deduped_df = remove_repeated_passages(docs, window_words=3).drop("removed_spans")
    assert_same_rows(
        deduped_df, [(1, " a b\tc "), (2, "x\n\ny z\r\n!"), (3, None), (4, "")]
    )


def test_null_and_duplicate_ids(spark):
    docs = with_clashing_columns(
        make_dataframe(
            spark,
            [(None, "a b"), (1, "a b"), (1, "a b"), (2, "x y"), (2, "q"), (3, "x y z")],
        )
    )
    deduped_df = remove_repeated_passages(docs, window_words=2).select(
        "doc_id", "text", "doc"
    )
    assert_same_rows(
        deduped_df,
        [
            (None, "a b", "mine"),
            (1, "a b", "mine"),
            (2, "x y", "mine"),
            (3, "z", "mine"),
        ],
    )
