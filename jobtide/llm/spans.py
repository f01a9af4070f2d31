"""Utilities for merging half-open word spans ``[start, end)`` and removing them from texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.binding import let
from jobtide.llm.documents import (
    DOC_KEY,
    SPACE,
    WORD,
    hint_shuffle_join,
    text_or_empty,
    with_struct_fields,
    join_results,
)


def find_cross_document_duplicates(
    df: DataFrame, *content_cols: str, how: str = "inner"
) -> DataFrame:
    """Return rows whose ``content_cols`` values occur under more than one ``doc_id``.

    Adds the lowest of those IDs as ``first_doc_id``. Partial aggregation reduces a hot key to one
    row per task, and adaptive query execution can split the skewed join. Pass ``how="left"`` to
    keep the other rows too.
    """
    doc_id_ranges = df.groupBy(*content_cols).agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id")
    )
    duplicates = doc_id_ranges.filter("first_doc_id < last_doc_id").drop("last_doc_id")
    return join_results(
        df, duplicates, {name: F.col(name) for name in content_cols}, how
    )


def merge_spans(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per document."""
    # Pack each span into a long: collect_set is several times faster on numbers than on structs.
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")

    def unpack_sorted(shift: int) -> Column:
        bounds = F.transform(
            "packed", lambda span: F.shiftright(span, shift).bitwiseAND(2**31 - 1)
        )
        return F.sort_array(bounds.cast("array<int>"))

    grouped = df.groupBy(*DOC_KEY).agg(F.collect_set(packed).alias("packed"))
    bounds = grouped.select(
        *DOC_KEY, unpack_sorted(32).alias("starts"), unpack_sorted(0).alias("ends")
    )
    merged_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("ends", i - 1))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: F.nvl(F.get("starts", i + 1) > end, F.lit(True))
    )
    spans = F.zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: F.struct(a.alias("start"), b.alias("end")),
    )
    return bounds.select(*DOC_KEY, spans.alias("spans"))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``removed_spans``, ``n_words``, ``n_removed`` and ``kept_text`` to every document.

    Each word in a span is removed with its trailing whitespace; the remaining text is unchanged.
    """
    with_spans = join_results(
        docs, hint_shuffle_join(spans).withColumnRenamed("spans", "removed_spans")
    )
    with_spans = with_spans.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )
    words_with_whitespace = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{WORD}[{SPACE}]*"), 0
    )
    return with_struct_fields(
        with_spans, let(words_with_whitespace, _without_removed_spans)
    )


def _without_removed_spans(words: Column) -> Column:
    spans = F.col("removed_spans")
    retained_segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.size(words)),
        lambda start, end: F.array_join(F.slice(words, start + 1, end - start), ""),
    )
    leading_whitespace = F.regexp_extract(text_or_empty(), f"^[{SPACE}]*", 0)
    num_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        num_removed.cast("long").alias("n_removed"),
        F.concat(leading_whitespace, F.array_join(retained_segments, "")).alias(
            "kept_text"
        ),
    )
