"""Tests for license notice detection, using synthetic notices with deliberate misspellings."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.licenses import NOTICES, Notice, NoticeScanner, scan_licenses
from tests.helpers import table_to_rows
from tests.llm.samples import make_dataframe, make_prose, with_clashing_columns


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 30),
            st.integers(0, 1),
            st.sampled_from(["", "x", "l", " ", "é"]),
        ),
        max_size=4,
    )
)
def test_notice_matches_iff_word_span_is_within_edit_distance(edits):
    notice = Notice("reserved", "all rights reserved", 2)
    text = f"so {notice.phrase} it is"
    for pos, n_deleted, inserted in edits:
        text = text[:pos] + inserted + text[pos + n_deleted :]
    words = text.split()
    distances = {
        (start, end): edit_distance(" ".join(words[start:end]), notice.phrase)
        for end in range(len(words) + 1)
        for start in range(end)
    }
    _, matches = NoticeScanner([notice]).scan(text.encode())
    assert [match[2] for match in matches] == [
        min_distance for min_distance in [min(distances.values())] if min_distance <= 2
    ]
    assert all(distances[match[3:5]] == match[2] for match in matches)


def test_match_offsets_refer_to_original_text(spark):
    text = "Über 😀: the GNU Genera1  Pub-\nlic License, and ALL RIGHTS RESERVED."
    [row] = scan_licenses(make_dataframe(spark, [(1, text)])).collect()
    assert [
        (hit.label, hit.edits, hit.word_start, text[hit.char_start : hit.char_end])
        for hit in row.notices
    ] == [
        ("gpl", 2, 3, "GNU Genera1  Pub-\nlic License"),
        ("all-rights-reserved", 0, 9, "ALL RIGHTS RESERVED"),
    ]
    assert (row.labels, row.score) == (["all-rights-reserved", "gpl"], 1.0)


@pytest.mark.parametrize(
    "text",
    [
        make_prose(0, 2000),
        "Submit licenses to the permit license desk",
        "a general public library",
    ],
)
def test_text_without_notices_has_no_matches(text):
    assert NoticeScanner(NOTICES).scan(text.encode())[1] == []


@pytest.mark.parametrize(
    ("phrase", "edits"), [("MIT", 0), ("cc-by", 0), ("", 0), ("mit", 3)]
)
def test_rejects_phrases_that_never_or_always_match(phrase, edits):
    with pytest.raises(ValueError):
        Notice("label", phrase, edits)


def test_scans_rows_with_null_or_duplicate_ids_independently(spark):
    docs_df = with_clashing_columns(
        make_dataframe(
            spark,
            [(None, "the MIT licence"), (1, "CC BY-NC"), (1, "CC BY-NC"), (2, None)],
        )
    )
    assert table_to_rows(
        scan_licenses(docs_df).select("doc_id", "labels", "score", "id")
    ) == [
        (None, ["mit"], 1 - 1 / 15, "mine"),
        (1, ["cc-by-nc"], 1.0, "mine"),
        (1, ["cc-by-nc"], 1.0, "mine"),
        (2, [], 0.0, "mine"),
    ]
