"""Detect benchmark questions in documents, including variants with other numbers, names or units.

Both sides are normalized to templates: lowercase words without punctuation, with numbers, names,
units and pronouns replaced by typed placeholders. Sliding windows over the templates are joined by
hash. Windows that align with a benchmark item are then checked for consistent slots: a
reparameterised question maps its original names and units one-to-one to their replacements.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.binding import let
from jobtide.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    text_or_empty,
    join_results,
)
from jobtide.llm.quality_rules import STOP_WORDS
from jobtide.operators.frames import null_safe_join
from jobtide.sources.storage import materialize, scratch_tables

# English words that stand for a number, a unit or a person.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNITS = """
    % $ € £ ¥ ° mm cm km mg kg ml lb oz ft mph percent cent dollar euro pound yen millimeter
    centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet yard mile
    gram kilogram ounce ton liter litre gallon second minute hour day week month year degree
""".split()
PRONOUNS = "he she him her his hers".split()

# Words that often start a sentence, so capitalization does not indicate a name.
SENTENCE_STARTERS = """
    how what which who whom whose why when where if then each every an at after before there they we
    you find calculate compute solve given suppose let assume do does did can will
""".split()

_TOKEN = r"[\p{L}\p{M}]+|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]"

# Placeholder codes are even; literal word codes are odd.
_NUMBER, _NAME, _UNIT, _PRONOUN = 0, 2, 4, 6

_ITEM_COLUMNS = ("item_id", "item_hash", "item_words")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_coverage: float = 0.8,
    max_broadcast_windows: int = 200_000,
) -> DataFrame:
    """Add ``contaminated``, the matched ``item_ids``, ``matched_words`` and ``reparameterised``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item matches when matching windows
    cover at least ``min_words`` of its words, or a ``min_coverage`` fraction of them.
    ``matched_words`` is the maximum over the matched items, and ``reparameterised`` is true if any
    of them has different slot values. A benchmark with more than ``max_broadcast_windows`` windows
    uses shuffle joins instead of a broadcast, with the same result.

    An item shorter than one window matches only if all its words appear consecutively with the
    same slot values. Texts that are null or have no words never match, on either side. Each row is
    evaluated on its own text, even if its id is null or duplicated. An item with a null id still
    flags the document but is omitted from ``item_ids``.

    Long texts are not truncated. Other columns are preserved unless an output column has the same
    name. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = select_keyed_texts(docs)
    sizes = benchmark.select(_count_item_words()).filter(
        F.col("item_words").between(1, window - 1)
    )
    short_sizes = sorted(size for (size,) in sizes.distinct().collect())
    with scratch_tables(docs.sparkSession) as store:

        def compute_coverage(window_size: int, exact_match: bool) -> DataFrame:
            item_windows = store(_item_windows(benchmark, window_size, exact_match))
            candidates = texts
            if item_windows.count() <= max_broadcast_windows:
                item_windows = F.broadcast(item_windows)
            else:
                matches = _windows(texts, window_size, exact_match).join(
                    item_windows, "template", "semi"
                )
                candidates = null_safe_join(
                    texts, store(matches.select(*DOC_KEY).distinct()), DOC_KEY, "semi"
                )
            return _compute_item_coverage(
                _windows(candidates, window_size, exact_match).join(
                    item_windows, "template"
                ),
                window_size,
            )

        coverage_dfs = [
            compute_coverage(window, False),
            *(compute_coverage(size, True) for size in short_sizes),
        ]
        threshold = F.least(F.lit(min_words), min_coverage * F.col("item_words"))
        matched_items = reduce(DataFrame.unionByName, coverage_dfs).filter(
            F.col("matched_words") >= threshold
        )
        matches_by_doc = matched_items.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched_words").alias("matched_words"),
            F.max("reparameterised").alias("reparameterised"),
        )
        flagged = join_results(docs, materialize(matches_by_doc))
    return flagged.withColumns(
        {
            "contaminated": F.col("item_ids").isNotNull(),
            "item_ids": F.coalesce("item_ids", F.array()),
            "matched_words": F.zeroifnull("matched_words"),
            "reparameterised": F.coalesce("reparameterised", F.lit(False)),
        }
    )


def _template_code(token: Column, word: Column) -> Column:
    """Return the template code for ``token``, given its lowercase form ``word``."""
    units = [*UNITS, *(f"{unit}s" for unit in UNITS)]
    placeholder_code = (
        F.when(word.isin(NUMBER_WORDS), _NUMBER)
        .when(word.isin(units), _UNIT)
        .otherwise(_PRONOUN)
    )
    is_name = (
        (token != word)
        & (token != F.upper(token))
        & ~word.isin(*STOP_WORDS, *SENTENCE_STARTERS)
    )
    return (
        F.when(word.isin(*NUMBER_WORDS, *units, *PRONOUNS), placeholder_code)
        .when(F.ascii(word) <= ord("9"), _NUMBER)
        .when(is_name, _NAME)
        .otherwise(F.xxhash64(word).bitwiseOR(1))
    )


def _windows(texts: DataFrame, window: int, verbatim: bool) -> DataFrame:
    """Explode ``text`` into windows with ``start``, ``template`` hash, ``codes`` and ``words``."""
    other_columns = [name for name in texts.columns if name != "text"]
    tokenized = (
        texts.withColumn("tokens", F.regexp_extract_all("text", F.lit(_TOKEN), 0))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("codes", F.zip_with("tokens", "words", _template_code))
    )
    last_start = F.size("words") - window
    # Use an outer generator, or Spark duplicates the tokenization in an inferred filter.
    start = F.explode_outer(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    codes = [F.col("codes")[F.col("start") + i] for i in range(window)]
    words = [F.col("words")[F.col("start") + i] for i in range(window)]
    # A window of mostly placeholders, like a list of numbers, is too generic unless it is verbatim.
    num_literal_words = reduce(operator.add, [code.bitwiseAND(1) for code in codes])
    template = F.when(3 * num_literal_words > window, F.xxhash64(*codes)).otherwise(
        F.xxhash64(*words)
    )
    template = F.xxhash64(*words) if verbatim else template
    windows = tokenized.withColumn("start", start).filter(F.col("start").isNotNull())
    slices = [
        F.slice(name, F.col("start") + 1, window).alias(name)
        for name in ("codes", "words")
    ]
    return windows.select(*other_columns, "start", template.alias("template"), *slices)


def _count_item_words() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(_TOKEN)).alias("item_words")


def _item_windows(benchmark: DataFrame, window: int, exact_match: bool) -> DataFrame:
    """Return the windows of each benchmark item and its case variants as fixed-size rows.

    ``exact_match`` keeps only items exactly one window long and hashes their literal words.
    """
    text = text_or_empty()
    if exact_match:
        benchmark = benchmark.filter(_count_item_words() == window)
    case_variants = benchmark.select(
        F.col("item_id").cast("long"),
        F.xxhash64(text).alias("item_hash"),
        _count_item_words(),
        F.explode(F.array(text, F.lower(text), F.upper(text), F.initcap(text))).alias(
            "text"
        ),
    )
    windows = _windows(case_variants, window, exact_match).withColumnRenamed(
        "start", "item_start"
    )
    word_hashes = _window_word_hashes().alias("item_values")
    return windows.select(
        *_ITEM_COLUMNS, "item_start", "template", word_hashes
    ).distinct()


def _window_word_hashes() -> Column:
    """Hash each word in a window, giving a unit and its plural the same hash."""
    return F.zip_with(
        "words",
        "codes",
        lambda word, code: F.xxhash64(
            F.when(code == _UNIT, F.rtrim(word, F.lit("s"))).otherwise(word)
        ),
    )


def _compute_item_coverage(matches: DataFrame, window: int) -> DataFrame:
    """Count, per document and item, the item words covered by windows with consistent slots.

    Numbers are exempt from the check, since equal numbers in a question are often coincidental.
    """
    slots = F.arrays_zip("codes", "item_values", "values")
    compared = matches.withColumn("values", _window_word_hashes()).select(
        *DOC_KEY,
        *_ITEM_COLUMNS,
        "item_start",
        (F.col("start") - F.col("item_start")).alias("shift"),
        (F.col("values") == F.col("item_values")).alias("verbatim"),
        F.filter(slots, lambda slot: slot["codes"].isin(_NAME, _UNIT)).alias("slots"),
    )
    alignments = compared.groupBy(*DOC_KEY, *_ITEM_COLUMNS, "shift").agg(
        F.collect_set("item_start").alias("starts"),
        F.collect_set(F.when(F.col("verbatim"), F.col("item_start"))).alias(
            "verbatim_starts"
        ),
        let(F.array_distinct(F.flatten(F.collect_set("slots"))), _is_one_to_one).alias(
            "agree"
        ),
    )
    valid_starts = F.when(F.col("agree"), F.col("starts")).otherwise(
        F.col("verbatim_starts")
    )
    positions = F.flatten(
        F.transform(valid_starts, lambda start: F.sequence(start, start + window - 1))
    )
    coverage_df = alignments.select(
        *DOC_KEY,
        *_ITEM_COLUMNS,
        F.array_distinct(positions).alias("places"),
        (F.size(valid_starts) > F.size("verbatim_starts")).alias("reparameterised"),
    )
    all_positions = F.array_distinct(F.flatten(F.collect_list("places")))
    return coverage_df.groupBy(*DOC_KEY, *_ITEM_COLUMNS).agg(
        F.size(all_positions).cast("long").alias("matched_words"),
        F.max("reparameterised").alias("reparameterised"),
    )


def _is_one_to_one(slots: Column) -> Column:
    num_item_values, num_doc_values = (
        F.size(F.array_distinct(slots[field])) for field in ("item_values", "values")
    )
    return (num_item_values == F.size(slots)) & (num_doc_values == F.size(slots))
