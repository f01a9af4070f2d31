"""Text normalization and matching that ignores case, accents, Unicode form and punctuation."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.binding import let

# Every character that decomposes to an ASCII letter lies below this code point.
_END_OF_LATIN_LETTERS = 0x2200


def fold(text: Column) -> Column:
    """Normalize text to lowercase, unaccented words separated by single spaces.

    Words are the remaining runs of a-z and 0-9, so ``"Kế-toán  (ĐÊM)"`` becomes ``"ke toan dem"``.
    """

    def clean_text(value: Column) -> Column:
        # Translation fully normalizes most texts, and the two regexes cost twice as much.
        is_clean = (F.octet_length(value) == F.length(value)) & ~value.contains("  ")
        cleaned = F.regexp_replace(
            F.regexp_replace(value, r"\p{M}", ""), "[^a-z0-9]+", " "
        )
        return F.when(is_clean, value).otherwise(cleaned)

    translated = F.translate(text, *_build_translation_table())
    return F.trim(let(F.replace(translated, F.lit("  "), F.lit(" ")), clean_text))


def ngrams(normalized_text: Column, n: int) -> Column:
    """Extract the word n-grams of normalized text, in order and including duplicates."""
    ngram_pattern = " ".join(["[^ ]++"] * n)
    return F.regexp_extract_all(
        normalized_text, F.lit(rf"\G(?=({ngram_pattern}))[^ ]++ ?"), 1
    )


def contains_phrase(normalized_text: Column, phrase: Column) -> Column:
    """Check whether normalized text contains a normalized phrase, matching whole words only."""
    space = F.lit(" ")
    return F.concat(space, normalized_text, space).contains(
        F.concat(space, phrase, space)
    )


@cache
def _build_translation_table() -> tuple[str, str]:
    """Build the ``translate`` arguments that emulate Unicode decomposition, which Spark lacks."""
    replacements = {"Đ": "d", "đ": "d"}
    for character in map(chr, range(_END_OF_LATIN_LETTERS)):
        base = unicodedata.normalize("NFD", character)[0].lower()
        if base.isascii():
            replacements[character] = base if base.isalnum() else " "
    return "".join(replacements), "".join(replacements.values())
