"""Boilerplate removal for mail bodies, using JVM regular expressions that run in linear time.

Phrases match as case-insensitive substrings, so the rules are aggressive: ``Thanksgiving`` counts as
a sign-off. ``blotter.plans.mail_text.cleaner_step_losses`` measures how much each rule removes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    regexp_extract,
    regexp_replace,
    reverse,
    trim,
    when,
)

from blotter.functions.values import WHITE_SPACE, text_or_empty

# The title of the separator above a quoted message, and the headers quoted below it.
QUOTE_SEPARATOR = "Original Message"
QUOTED_HEADERS = ("From", "To", "Sent", "Subject")

# Phrases that start a legal disclaimer, in the order they are applied.
DISCLAIMERS = (
    "This message is intended only for the use of the Addressee",
    "privileged and confidential",
    "If you are not the intended recipient",
    "Any review, retransmission, dissemination",
    "Information contained in this email may be confidential",
)

# Phrases that start a sign-off.
SIGNOFFS = ("Best regards", "Regards", "Thanks", "Sincerely", "Thank you")

# Non-ASCII letters that match an ASCII letter case-insensitively: dotted and dotless I, long s, Kelvin sign.
_UNICODE_CASE_VARIANTS = {"i": "\u0130\u0131", "s": "\u017f", "k": "\u212a"}


def _expand_case_variants(letters: Sequence[str]) -> str:
    return "".join(
        letter + letter.upper() + _UNICODE_CASE_VARIANTS.get(letter, "")
        for letter in sorted(set(letters))
    )


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    """Build a case-insensitive regex that matches any of the phrases.

    Unicode case folding is slow, so plain character classes first prefilter positions on the
    phrases' two-letter prefixes, and a lookbehind then selects which suffix to match.
    """
    if not phrases:
        return "(?!)"
    prefixes = [phrase[:2].lower() for phrase in phrases]
    if not all(
        len(prefix) == 2 and prefix.isascii() and prefix.isalpha()
        for prefix in prefixes
    ):
        return f"(?iu:{'|'.join(map(re.escape, phrases))})"
    first_chars, second_chars = map(_expand_case_variants, zip(*prefixes))
    suffix_pattern = "|".join(
        f"(?<={phrase[:2]}){re.escape(phrase[2:])}" for phrase in phrases
    )
    return f"[{first_chars}][{second_chars}](?iu:{suffix_pattern})"


def cut_at(text: Column, *phrases: str) -> Column:
    """Truncate the text at the earliest occurrence of any of the phrases."""
    return regexp_replace(text, f"{_build_phrase_pattern(phrases)}(?s:.*)", "")


def strip_quoted_headers(text: Column) -> Column:
    """Remove quote separators, and quoted headers up to the end of their line. Quoted text is preserved."""
    # The lookbehind ensures a run of hyphens is tried once rather than from every position in it.
    separator = f"-(?<!--)-*+{WHITE_SPACE}*+{_build_phrase_pattern([QUOTE_SEPARATOR])}{WHITE_SPACE}*+-++"
    return regexp_replace(
        text, rf"{separator}|{_build_phrase_pattern(QUOTED_HEADERS)}:[^\n]*", ""
    )


def cut_disclaimer(text: Column, phrases: Sequence[str] = DISCLAIMERS) -> Column:
    """Truncate at each disclaimer phrase in order. Phrases that span a line break are not matched."""
    # Most texts have no disclaimer, so check with one combined search before searching per phrase.
    return when(
        text.rlike(_build_phrase_pattern(phrases)), reduce(cut_at, phrases, text)
    ).otherwise(text)


def cut_signature_tail(text: Column) -> Column:
    """Truncate at the first ``--``, ``__`` or blank line that is followed by at most one word.

    The pattern is anchored at the start of the reversed text. Searching forwards would look ahead
    from every delimiter, which takes minutes on long runs of hyphens or blank lines.
    """
    tail_pattern = rf"\A\n?[^ \n]*(?:--|__|\n{WHITE_SPACE}*\n)"
    return reverse(regexp_replace(reverse(text), tail_pattern, ""))


def cut_signoff(text: Column, phrases: Sequence[str] = SIGNOFFS) -> Column:
    """Truncate at the earliest sign-off. Text that starts with a sign-off becomes empty."""
    return cut_at(text, *phrases)


def first_signoff(text: Column, phrases: Sequence[str] = SIGNOFFS) -> Column:
    """Return the phrase at which ``cut_signoff`` truncates, as written in ``phrases``, or null."""
    matched_text = regexp_extract(text, _build_phrase_pattern(phrases), 0)
    canonical_phrases = array(
        *(
            when(matched_text.rlike(rf"\A{_build_phrase_pattern([phrase])}\z"), phrase)
            for phrase in phrases
        )
    )
    return array_max(canonical_phrases)


def squash_white_space(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    # Single spaces are by far the most common case and need no replacement, so the pattern skips them.
    return trim(regexp_replace(text, f"{WHITE_SPACE}(?:{WHITE_SPACE}++|(?<! ))", " "))


def is_blank(text: Column) -> Column:
    return text.rlike(rf"\A{WHITE_SPACE}*+\z")


CLEANING_STEPS: dict[str, Callable[[Column], Column]] = {
    "quoted_headers": strip_quoted_headers,
    "disclaimer": cut_disclaimer,
    "signature_tail": cut_signature_tail,
    "signoff": cut_signoff,
    "white_space": squash_white_space,
}


def clean_body(body: Column) -> Column:
    """Apply all cleaning steps in order. A null body returns an empty string."""
    text = text_or_empty(body)
    for step in CLEANING_STEPS.values():
        text = step(text)
    return text
