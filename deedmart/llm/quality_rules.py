"""Text quality rules: declarative thresholds compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from deedmart.llm.expressions import WORD_PATTERN, bind_once, text_or_empty, words

REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"

# The most common stop words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by are this at from have".split(),
    *"der die und den von zu das sich mit des auf für ist im nicht dem ein eine als".split(),
    *"de la le et les en un du une que est pour par dans avec qui pas sur au".split(),
    *"el y los las se del por con no una su para es al lo".split(),
)


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a metric or on the ratio of two metrics. A ratio with a zero denominator passes."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken(self, metrics: Column) -> Column:
        """Return whether the ``metrics`` struct violates this rule."""
        value = (
            try_divide(metrics[self.measure], metrics[self.per])
            if self.per
            else metrics[self.measure]
        )
        return coalesce(
            (value < lit(self.at_least)) | (value > lit(self.at_most)), lit(False)
        )


BASE_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("cut_off_lines", "n_cut_off_lines", per="n_lines", at_most=0.3),
    Rule("upper_case_lines", "n_upper_lines", per="n_lines", at_most=0.5),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate ``text`` and add ``measures`` (metrics struct), ``failed_rules`` (rule names) and the ``kept`` flag.

    Each document is evaluated independently, in full and without a shuffle, so duplicate rows are preserved and other
    columns may be null. Null text is treated as empty, with all metrics 0. Existing output columns are overwritten.
    """
    metrics = col("measures")
    failed_rules = array(
        *[when(rule.broken(metrics), rule.name) for rule in rules]
    ).cast("array<string>")
    return (
        docs.withColumn("measures", compute_text_metrics(text_or_empty(), stop_words))
        .withColumn("failed_rules", array_compact(failed_rules))
        .withColumn("kept", size("failed_rules") == 0)
    )


def compute_text_metrics(
    text: Column, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of the metrics that rules can reference. Line metrics ignore lines with no words."""

    def build_metrics(tokens: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                _has_duplicate_window_hash(tokens), _count_repeated_words(tokens)
            ).otherwise(0),
            "n_stop_words": size(
                F.filter(
                    tokens,
                    lambda word: word.isin(*stop_words, *map(str.title, stop_words)),
                )
            ),
            "n_lines": size(lines),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•]\s"),
            "n_cut_off_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
            "n_upper_lines": count_matching_lines(r"^[^\p{Ll}\p{Lu}]*+\p{Lu}\P{Ll}*+$"),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    content_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        words(text),
        lambda tokens: bind_once(
            content_lines, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _window_starts(tokens: Column) -> Column:
    return sequence(lit(1), size(tokens) - (REPEAT_WINDOW - 1))


def _has_duplicate_window_hash(tokens: Column) -> Column:
    """Return whether any two token windows share a hash. This pre-check lets most texts skip sorting their windows."""

    def hash_windows(hashes: Column) -> Column:
        return transform(
            _window_starts(hashes),
            lambda start: xxhash64(F.slice(hashes, start, REPEAT_WINDOW)),
        )

    windows = bind_once(transform(tokens, lambda word: xxhash64(word)), hash_windows)
    return when(
        size(tokens) > REPEAT_WINDOW,
        size(array_distinct(windows)) <= size(tokens) - REPEAT_WINDOW,
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(tokens, start, REPEAT_WINDOW)).alias("phrase"),
            start.alias("at"),
        )

    def find_repeat_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["phrase"].isin(
                get(windows, i - 1)["phrase"], get(windows, i + 1)["phrase"]
            )

        return sort_array(F.filter(windows, is_duplicate)["at"])

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    return bind_once(
        bind_once(
            sort_array(transform(_window_starts(tokens), build_window)),
            find_repeat_starts,
        ),
        count_covered,
    )
