"""Tests for the text cleaning rules. All messages are synthetic."""

import sys
import time

import pytest

from blotter.functions import cleaning
from blotter.queries import expected_sql
from tests.helpers import apply_column_function

CASES = {
    None: "",
    "Agreed.\n--- Original Message ---\nFrom: a\nCc: b\nold text here": "Agreed. Cc: b old text here",
    "use mailto:a@example.com now\nnext line": "use mail next line",
    "To: a\rb c\nkept": "kept",
    "Deal done. PRIVILEGED AND CONFIDENTIAL x\ny": "Deal done.",
    "It is privileged and\nconfidential too": "It is privileged and confidential too",
    "See you at noon\n\nSam\n": "See you at noon",
    "See you at noon\n--\nSam Lee": "See you at noon -- Sam Lee",
    "open file__name": "open file",
    "smile 😀--😀": "smile 😀",
    "Closed for Thanksgiving week": "Closed for",
    "Thanks for the report": "",
    "Yours ſincerely": "Yours",
}


def test_clean_body_matches_expected_output(spark):
    assert (
        dict(zip(CASES, apply_column_function(spark, cleaning.clean_body, CASES)))
        == CASES
    )


def test_whitespace_normalization_matches_python_split(spark):
    all_characters = "x".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    [normalized] = apply_column_function(
        spark, cleaning.squash_white_space, [all_characters]
    )
    assert normalized.split(" ") == all_characters.split()


def test_custom_signoffs_are_matched_literally(spark):
    def strip_custom_signoff(text):
        return cleaning.cut_signoff(text, ["p.s. (1)", "grüße"])

    assert apply_column_function(
        spark, strip_custom_signoff, ["a P.S. (1) b", "a pxsx 1 b", "viele GRÜßE"]
    ) == ["a ", "a pxsx 1 b", "viele "]


def test_long_runs_of_delimiters_take_linear_time(spark):
    texts = [
        f"start {delimiter * 300_000} two words"
        for delimiter in ("-", "\n", "\n\t", "_", "- ", "to")
    ]
    start_time = time.monotonic()
    assert all(
        text.endswith("two words")
        for text in apply_column_function(spark, cleaning.clean_body, texts)
    )
    assert time.monotonic() - start_time < 60
