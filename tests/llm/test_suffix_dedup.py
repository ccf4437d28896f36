import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import suffix_dedup
from blotter.llm.suffix_array import build_suffix_array
from blotter.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    make_dataframe,
    make_overlapping_documents,
    make_prose,
    with_clashing_columns,
)


def assert_sorts_suffixes(text: bytes):
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def assert_matches_brute_force(spark, docs, min_bytes, **options):
    result = remove_repeated_bytes(
        make_dataframe(spark, docs), min_bytes, **options
    ).collect()
    expected = {
        doc_id: brute_force.positions_to_spans(positions)
        for doc_id, positions in brute_force.repeated_bytes(docs, min_bytes).items()
    }
    assert {
        row.doc_id: list(map(tuple, row.removed_spans)) for row in result
    } == expected


@settings(max_examples=300, deadline=None)
@given(
    st.binary()
    | st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff"]), max_size=200
    ).map(b"".join)
)
def test_suffixes_are_sorted(text):
    assert_sorts_suffixes(text)


def test_suffixes_of_repetitive_and_natural_texts_are_sorted():
    fibonacci = [b"b", b"a"]
    while len(fibonacci[-1]) < 4000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    numbered_lines = "\n".join(f"{number:04}" for number in range(900))
    for text in (
        fibonacci[-1],
        b"a" * 3000,
        b"abc" * 900 + b"b",
        numbered_lines.encode(),
        make_prose(0, 600).encode() * 2,
    ):
        assert_sorts_suffixes(text)


@pytest.mark.parametrize(
    ("min_bytes", "array_bytes"), [(2, 1 << 20), (12, 200), (40, 1 << 20), (200, 4000)]
)
def test_finds_overlapping_duplicates_at_any_shard_size(spark, min_bytes, array_bytes):
    docs = make_overlapping_documents(
        min_bytes,
        80,
        list("abé" if min_bytes > 2 else "abcdefghijklmnopqrstuvwxyz"),
        4 * min_bytes,
        "",
    )
    assert_matches_brute_force(spark, docs, min_bytes, array_bytes=array_bytes)


def test_passage_shared_by_all_documents_does_not_cause_shard_skew(spark, monkeypatch):
    original_search = suffix_dedup._search_shards
    shard_sizes = []

    def search_and_record_sizes(passages, *args):
        shard_sizes.extend(
            row[1] for row in passages.groupBy("shard").sum("length").collect()
        )
        return original_search(passages, *args)

    monkeypatch.setattr(suffix_dedup, "_search_shards", search_and_record_sizes)
    docs = [
        (
            n,
            f"{make_prose(n, 20)} {make_prose(-1, 50)} {make_prose(n + 999, 20)} {'=' * (200 + n)}",
        )
        for n in range(2, 300)
    ]
    assert_matches_brute_force(spark, docs, 200, array_bytes=8000)
    assert 0 < max(shard_sizes) < 16_000


def test_null_and_duplicate_ids(spark):
    docs = with_clashing_columns(
        make_dataframe(
            spark,
            [
                (None, "abcd"),
                (1, "abcd"),
                (1, "abcd"),
                (2, "xyz"),
                (2, "a"),
                (3, "xyz!"),
            ],
        )
    )
    deduped_df = remove_repeated_bytes(docs, min_bytes=3).select(
        "doc_id", "kept_bytes", "start"
    )
    assert_same_rows(
        deduped_df,
        [
            (None, b"abcd", "mine"),
            (1, b"abcd", "mine"),
            (2, b"", "mine"),
            (3, b"!", "mine"),
        ],
    )
