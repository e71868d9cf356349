"""Rule-based text quality filtering, with threshold rules compiled into one projection of built-in functions.

Requires no shuffle and runs no Python on executors. Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.frames import evaluate_once, null_to_empty, unpack_row, pack_row

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 8

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    *"a an and are as at be by for from have in is it not of on or that the this to was with".split(),
    *"au avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une".split(),
    *"auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    *"al como con de del el en es la las los no para por que se su un una y".split(),
)


def _ratio_measure(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: F.try_divide(counts[numerator], counts[denominator])


# Measures available to rules, computed from a text's counts. A zero denominator gives null, which violates no rule.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "words": lambda counts: counts["n_words"],
    "mean_word_length": _ratio_measure("word_chars", "n_words"),
    "symbols_per_word": _ratio_measure("n_symbols", "n_words"),
    "capital_share": _ratio_measure("n_capitals", "word_chars"),
    "stop_word_share": _ratio_measure("n_stop_words", "n_words"),
    "repeat_word_share": _ratio_measure("n_repeat_words", "n_words"),
    "stutter_share": _ratio_measure("n_stutters", "n_words"),
    "duplicate_line_share": _ratio_measure("n_dup_lines", "n_lines"),
    "words_per_line": _ratio_measure("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """A threshold rule. A text passes if its ``measure`` is between ``least`` and ``most``, inclusive."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join(MEASURES)}"
            )

    def is_broken(self, counts: Column) -> Column:
        return F.coalesce(
            ~MEASURES[self.measure](counts).between(self.least, self.most), F.lit(False)
        )


# Baseline rules for any corpus: reject texts that are too short or highly repetitive.
BASE_RULES = (Rule("words", least=20), Rule("repeat_word_share", most=0.3))
PROSE_RULES = (
    *BASE_RULES,
    Rule("mean_word_length", least=2.5, most=12),
    Rule("symbols_per_word", most=0.2),
    Rule("capital_share", most=0.4),
    Rule("stop_word_share", least=0.04),
    Rule("stutter_share", most=0.3),
    Rule("duplicate_line_share", most=0.5),
    Rule("words_per_line", least=3),
)


def _count_duplicate_window_words(hashes: Column) -> Column:
    """Count the words covered by windows whose hash occurs more than once."""

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(windows, i - 1)["hash"], F.get(windows, i + 1)["hash"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    sorted_windows = F.sort_array(
        F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    return evaluate_once(
        evaluate_once(sorted_windows, find_duplicate_starts), count_covered_words
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words that fall in a duplicated window. The sort is skipped for texts without duplicates."""
    starts = F.sequence(F.lit(1), F.size(words) - (_WINDOW_WORDS - 1))
    repeated_count = evaluate_once(
        F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, _WINDOW_WORDS))
        ),
        lambda hashes: F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            _count_duplicate_window_words(hashes),
        ),
    )
    return F.coalesce(F.when(F.size(words) > _WINDOW_WORDS, repeated_count), F.lit(0))


def compute_text_counts(
    text: Column | str, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of the counts that the measures are computed from. All counts are zero for a null text.

    ``word_chars`` is the number of code points in words. Lines are split on ``\\n`` and blank lines are ignored.
    ``n_dup_lines`` counts lines equal to an earlier line, ``n_repeat_words`` counts words in an eight-word window
    that occurs more than once, and ``n_stutters`` counts words equal to the previous word.
    """
    text = null_to_empty(text)

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return evaluate_once(
        all_words,
        lambda words: evaluate_once(
            all_lines, lambda lines: build_counts(words, lines)
        ),
    )


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add ``counts``, ``broken_rules`` (the measures of violated rules) and ``kept`` (true if none is violated).

    A null or blank text has no words, so the only default rule it violates is the minimum word count.
    """
    counts = F.col("counts")
    rule_results = F.array(
        *[F.when(rule.is_broken(counts), rule.measure) for rule in rules]
    ).cast("array<string>")
    violations = F.array_compact(rule_results)
    counts_df = documents.select(
        pack_row(), compute_text_counts("text", stop_words).alias("counts")
    )
    return unpack_row(
        counts_df, counts=counts, broken_rules=violations, kept=F.size(violations) == 0
    )
