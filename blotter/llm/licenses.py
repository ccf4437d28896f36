"""Detect license notices in free text, using fuzzy matching to tolerate typos and OCR errors.

A phrase that allows k edits is split into k + 1 seeds, so every match contains at least one exact seed. A single
Aho-Corasick pass finds the seeds of all phrases, and only the text around each seed is verified with the
fuzzy matching of the ``regex`` library. Texts are processed independently, so no shuffle is needed.

In this module, words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Edit distance
is measured in characters over the words joined by single spaces, and matches must align with word boundaries.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    length,
    lit,
    sort_array,
    transform,
)

from blotter.llm.frames import map_text_batches, with_struct_fields

_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()
_WORD = re.compile("[^ ]+")
_MATCH_TYPE = pa.struct(
    [("label", pa.string()), ("phrase", pa.string())]
    + [
        (name, pa.int64())
        for name in ("edits", "word_start", "word_end", "char_start", "char_end")
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("notices", pa.list_(_MATCH_TYPE))]
)


@dataclass(frozen=True)
class Notice:
    """A ``phrase`` that identifies the license ``label``, written as lowercase words separated by single spaces."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if (
            b" ".join(self.phrase.encode().translate(_NORMALIZATION_TABLE).split())
            != self.phrase.encode()
        ):
            raise ValueError(
                f"{self.phrase!r} must be lower-case words with single spaces and no punctuation"
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} can't have {self.max_edits} edits")


BASE_NOTICES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
NOTICES = (
    *BASE_NOTICES,
    Notice("mit", "the mit license", 1),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy",
        5,
    ),
    Notice("mit", "spdx license identifier mit"),
    Notice("apache", "under the apache license", 2),
    Notice("apache", "apache license version 2 0", 2),
    Notice("apache", "spdx license identifier apache", 1),
    Notice("gpl", "gnu general public license", 2),
    Notice("gpl", "spdx license identifier gpl"),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("gfdl", "gnu free documentation license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 4
    ),
    Notice("cc0", "cc0 1 0"),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "attribution noderivatives", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


def scan_licenses(
    docs_df: DataFrame, notices: Sequence[Notice] = NOTICES, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, the matched ``notices``, their sorted ``labels`` and a ``score`` from 0 to 1.

    Each match has a ``label``, ``phrase``, number of ``edits``, and half-open word and character spans in
    the original text. When fuzzy matches of a phrase overlap, the one with the fewest edits is kept, with ties
    going to the earliest. The score is the highest similarity (1 - edits / phrase length), or 0 with no matches.

    Null and empty texts have no words, and long texts are not truncated. Rows are processed independently, so
    duplicates are preserved and empty input gives empty output. Other columns pass through unchanged, including
    nulls, unless replaced by an output column of the same name.
    """
    notices = tuple(notices)
    if not notices:
        raise ValueError("There are no notices to look for")

    def scan_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            map(_load_scanner(notices).scan, texts.cast(pa.binary()).to_pylist()),
            _SCAN_RESULT_TYPE,
        )

    similarities = transform(
        "notices", lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    return with_struct_fields(
        docs_df, map_text_batches(scan_batch, col(text_col), _SCAN_RESULT_TYPE)
    ).withColumns(
        {
            "labels": get_license_labels(col("notices")),
            "score": coalesce(array_max(similarities), lit(0.0)),
        }
    )


def get_license_labels(notices: Column) -> Column:
    return sort_array(array_distinct(notices["label"]))


class NoticeScanner:
    def __init__(self, notices: Sequence[Notice]):
        seeds = defaultdict(list)
        for notice in notices:
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seeds[notice.phrase[start:end]].append((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seeds.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, source: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of a UTF-8 text and its matched notices, ordered by position."""
        normalized_bytes = source.translate(_NORMALIZATION_TABLE)
        words = normalized_bytes.split()
        search_text = b" ".join([b"", *words, b""]).decode()
        candidates = defaultdict(set)
        for last_index, postings in self._seeds.iter(search_text):
            for notice, seed_end in postings:
                candidates[notice].add(last_index + 1 - seed_end)
        matches = [
            (*match, notice.label, notice.phrase)
            for notice, starts in candidates.items()
            for match in _verify_candidates(notice, search_text, sorted(starts))
        ]
        if not matches:
            return len(words), []

        word_spans = [word.span() for word in _WORD.finditer(normalized_bytes.decode())]
        word_offsets = list(
            accumulate((end - start + 1 for start, end in word_spans), initial=1)
        )
        results = []
        for start, end, edits, label, phrase in sorted(matches):
            word_start = bisect_left(word_offsets, start)
            word_end = bisect_left(word_offsets, end)
            results.append(
                (
                    label,
                    phrase,
                    edits,
                    word_start,
                    word_end,
                    word_spans[word_start][0],
                    word_spans[word_end - 1][1],
                )
            )
        return len(words), results


@lru_cache(maxsize=4)
def _load_scanner(notices: tuple[Notice, ...]) -> NoticeScanner:
    return NoticeScanner(notices)


def _verify_candidates(
    notice: Notice, search_text: str, starts: Sequence[int]
) -> list[tuple[int, int, int]]:
    """Return ``(start, end, edits)`` for the matches near the candidate start offsets derived from seed hits."""
    matches: list[tuple[int, int, int]] = []
    for start, end, edits in sorted(
        {
            match
            for start in starts
            for match in _find_closest_matches(notice, search_text, start)
        }
    ):
        if not matches or start >= matches[-1][1] or edits == matches[-1][2] == 0:
            matches.append((start, end, edits))
        elif edits < matches[-1][2]:
            matches[-1] = (start, end, edits)
    return matches


def _find_closest_matches(
    notice: Notice, search_text: str, start: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the matches with the fewest edits near ``start``. Incrementing the edit limit makes that count exact."""
    margin = notice.max_edits + 1
    window_start = max(start - margin, 0)
    window = search_text[window_start : start + len(notice.phrase) + margin]
    for edits in range(notice.max_edits + 1):
        if matches := list(
            _compile_fuzzy_pattern(notice.phrase, edits).finditer(
                window, overlapped=True
            )
        ):
            yield from (
                (window_start + match.start(1), window_start + match.end(1), edits)
                for match in matches
            )
            return


@lru_cache(maxsize=1024)
def _compile_fuzzy_pattern(phrase: str, edits: int) -> regex.Pattern:
    return regex.compile(f" ((?:{regex.escape(phrase)}){{e<={edits}}}) ")
