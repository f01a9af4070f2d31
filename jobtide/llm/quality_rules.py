"""Heuristic quality rules: a table of thresholds compiled into a single projection.

All metrics are computed per row with built-in Spark functions, so the rules need no shuffle and
also work on streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.binding import let
from jobtide.llm.documents import SPACE, WORD, text_or_empty, with_struct_fields, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each ratio name to (numerator, denominator). The ratio is 0 when the denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and a to in is that it for with as was on be by this are have from".split(),
    *"der die das und den dem zu mit von ist ein eine nicht auf für sich".split(),
    *"le la les de des du et un une est que qui pour dans sur pas".split(),
    *"el los las del y en por con para se no es al su lo".split(),
)

_SYMBOL = "[#*$%&|<>]"
_BULLET = f"^[{SPACE}]*[-*•‣◦▪]"
_ELLIPSIS = rf"(?:\.\.\.|…)[{SPACE}]*\z"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one metric, applied to documents with at least ``from_words`` words."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")
    from_words: int = 0

    def __post_init__(self):
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(f"there is no measure {self.measure!r}")

    def is_broken(self, metrics: Column) -> Column:
        """Return whether a document with these metrics violates the rule."""
        in_bounds = metrics[self.measure].between(self.at_least, self.at_most)
        return (metrics["n_words"] >= self.from_words) & ~in_bounds


DEFAULT_RULES = (
    Rule("n_words", at_least=10),
    Rule("repeat_word_ratio", at_most=0.2),
    Rule("mean_word_length", at_least=3, at_most=10),
    Rule("symbol_ratio", at_most=0.1),
    Rule("stop_word_ratio", at_least=0.02, from_words=50),
    Rule("dup_line_ratio", at_most=0.4),
    Rule("bullet_line_ratio", at_most=0.9),
    Rule("ellipsis_line_ratio", at_most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add all metrics, ``failed_rules`` (by metric name) and ``kept`` (true if no rule fails).

    Each row is evaluated on its text alone, so IDs are ignored and duplicate rows get the same
    result. All metrics are 0 for null or empty text, which the default rules reject.

    Long texts are not truncated, other columns are preserved unless an output column has the same
    name, and empty input returns no rows.
    """

    def evaluate_rules(metrics: Column) -> Column:
        violations = [F.when(rule.is_broken(metrics), rule.measure) for rule in rules]
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        return metrics.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return with_struct_fields(
        docs, let(measure(F.col("text"), stop_words), evaluate_rules)
    )


def measure(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the ``COUNTS`` and ``RATIOS`` metrics for a text.

    Lines without words are ignored. A line is a duplicate if it equals an earlier line. A word
    counts as repeated if it is in a five-word window that occurs more than once in the text.
    """
    text = text_or_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    tokenized = F.struct(words(text).alias("words"), lines.alias("lines"))
    counts = let(
        tokenized,
        lambda parts: _counts(text, parts["words"], parts["lines"], stop_words),
    )
    return let(counts, _add_ratios)


def _counts(
    text: Column, all_words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    case_variants = sorted(
        {form for w in stop_words for form in (w, w.capitalize(), w.upper())}
    )
    counts = {
        "n_words": F.size(all_words),
        "word_chars": F.length(F.array_join(all_words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_stop_words": F.size(
            F.filter(all_words, lambda word: word.isin(case_variants))
        ),
        "n_repeat_words": F.when(
            _may_have_repeats(all_words), _count_repeated_words(all_words)
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(_BULLET))),
        "n_ellipsis_lines": F.size(F.filter(lines, lambda line: line.rlike(_ELLIPSIS))),
    }
    return F.struct(*[expr.cast("long").alias(name) for name, expr in counts.items()])


def _add_ratios(counts: Column) -> Column:
    ratios = [
        F.zeroifnull(F.try_divide(counts[numerator], counts[denominator])).alias(name)
        for name, (numerator, denominator) in RATIOS.items()
    ]
    return F.struct(*[counts[name].alias(name) for name in COUNTS], *ratios)


def _may_have_repeats(all_words: Column) -> Column:
    """Check for duplicate word 4-gram hashes, so only the few texts that have any need sorting."""

    def hash_pairs(items: Column, offset: int) -> Column:
        shifted = F.slice(items, offset + 1, F.size(items))
        return F.zip_with(items, shifted, lambda left, right: F.xxhash64(left, right))

    four_gram_hashes = let(
        hash_pairs(all_words, 1), lambda bigram_hashes: hash_pairs(bigram_hashes, 2)
    )
    return F.size(F.array_distinct(four_gram_hashes)) < F.size(all_words)


def _count_repeated_words(all_words: Column) -> Column:
    def build_window(_: Column, start: Column) -> Column:
        window_text = F.array_join(F.slice(all_words, start + 1, _REPEAT_WINDOW), " ")
        return F.struct(window_text.alias("words"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                *(F.get(sorted_windows, i + offset)["words"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    num_windows = F.greatest(F.size(all_words) - (_REPEAT_WINDOW - 1), F.lit(0))
    windows = F.transform(F.slice(all_words, 1, num_windows), build_window)
    return let(let(F.sort_array(windows), find_duplicate_starts), count_covered_words)
