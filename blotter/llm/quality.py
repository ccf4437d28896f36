"""Threshold-based document quality rules, compiled into a single projection of built-in functions.

The default rules follow Rae et al., "Scaling Language Models" (2021), appendix A. No shuffle is
needed and no Python runs on executors. A text of n words takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    ltrim,
    regexp_count,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from blotter.functions.values import text_or_empty
from blotter.llm.frames import let, with_struct_fields, words


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a metric, or on its ratio to the ``per`` metric. A ratio of 0/0 passes.

    Failing a ``base`` rule means the text is too short or repetitive for the other rules to be meaningful.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    base: bool = False

    def is_broken(self, metrics: Column) -> Column:
        value = metrics[self.measure]
        denominator = metrics[self.per] if self.per else lit(1)
        too_low = (
            lit(False) if self.at_least is None else value < denominator * self.at_least
        )
        too_high = (
            lit(False) if self.at_most is None else value > denominator * self.at_most
        )
        return too_low | too_high


RULES = (
    Rule("word_count", "n_words", at_least=50, base=True),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5, base=True),
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("letterless_words", "n_letterless_words", per="n_words", at_most=0.2),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was with be have
    der die und in den von zu das mit sich ist nicht
    de la le et les en des un du une que est pour
    de la que el en y los las se del un por con
    """.split())


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics, the failed rule names (``broken_rules``), and the ``base_failed`` and ``kept`` flags.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_repeat_words`` (words in a repeated trigram), ``n_stop_words`` (lower or title case),
    ``n_letterless_words``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an
    earlier one), ``n_bullet_lines`` and ``n_ellipsis_lines``.

    Each row is evaluated independently on its full text, so duplicates are preserved and empty input yields
    empty output. All metrics are zero for null and empty texts. Thresholds are inclusive. Other columns pass
    through, including nulls, unless an added column has the same name.
    """
    return with_struct_fields(docs, _build_assessment(col(text_col), rules, stop_words))


def keep_good_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Filter to the rows that pass ``assess_quality``, leaving their columns unchanged."""
    return docs.filter(_build_assessment(col(text_col), rules, stop_words)["kept"])


def _build_assessment(
    text: Column, rules: Sequence[Rule], stop_words: Collection[str]
) -> Column:
    def evaluate_rules(metrics: Column) -> Column:
        def get_failed_rules(selected_rules: Sequence[Rule]) -> Column:
            names = array(
                *(when(rule.is_broken(metrics), rule.name) for rule in selected_rules)
            )
            return array_compact(names.cast("array<string>"))

        return (
            metrics.withField("broken_rules", get_failed_rules(rules))
            .withField(
                "base_failed",
                size(get_failed_rules([rule for rule in rules if rule.base])) > 0,
            )
            .withField("kept", size(get_failed_rules(rules)) == 0)
        )

    text = text_or_empty(text)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = let(
        words(text),
        lambda tokens: let(
            nonblank_lines,
            lambda lines: _compute_metrics(text, tokens, lines, stop_words),
        ),
    )
    return let(metrics, evaluate_rules)


def _compute_metrics(
    text: Column, tokens: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = sorted({*stop_words, *map(str.title, stop_words)})
    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_repeat_words": _count_repeat_words(tokens),
        "n_stop_words": size(
            F.filter(tokens, lambda word: word.isin(stop_word_variants))
        ),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: ltrim(line).substr(1, 1).isin(*"-*•‣◦"))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: rtrim(line).substr(-3, 3).rlike(r"\.{3}|…$"))
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeat_words(tokens: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting "word word word start" strings makes equal trigrams adjacent and is much faster than sorting structs.
    """
    first_words = F.slice(tokens, 1, greatest(size(tokens) - 2, lit(0)))
    entries = transform(
        first_words,
        lambda word, i: concat_ws(" ", word, tokens[i + 1], tokens[i + 2], i),
    )

    def find_duplicates(entries: Column) -> Column:
        def keep_adjacent_matches(trigrams: Column) -> Column:
            return F.filter(
                entries,
                lambda _, i: trigrams[i].isin(
                    get(trigrams, i - 1), get(trigrams, i + 1)
                ),
            )

        return let(
            transform(entries, lambda entry: substring_index(entry, " ", 3)),
            keep_adjacent_matches,
        )

    starts = transform(
        let(sort_array(entries), find_duplicates),
        lambda entry: substring_index(entry, " ", -1),
    )
    positions = transform(
        starts.cast("array<int>"), lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(positions)))
