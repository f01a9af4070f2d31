"""Helpers for tokenizing text, building document keys and joining results back to documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.frames import with_expensive_column

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"

# Ids may be null or duplicated, so the document key combines the id with a hash of the text.
DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id long, text_hash long"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str = "text") -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD), 0)


def key_columns() -> dict[str, Column]:
    """Return the expression that computes each ``DOC_KEY`` column from a document row."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "text_hash": F.xxhash64(text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text``, replacing null text with the empty string."""
    key_exprs = [expr.alias(name) for name, expr in key_columns().items()]
    return docs.select(*key_exprs, text_or_empty().alias("text"))


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the corpus, whatever its current size."""
    return df.hint("merge")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row regardless of later filters."""
    name = unique_column_name(df, "fields")
    return flatten_struct(with_expensive_column(df, name, struct), name)


def join_results(
    docs: DataFrame,
    results: DataFrame,
    join_key: Mapping[str, Column] | None = None,
    how: str = "left",
) -> DataFrame:
    """Add the non-key columns of ``results`` to ``docs`` using a null-safe join.

    ``join_key`` maps each key column of ``results`` to the expression computing it from ``docs``.
    """
    join_key = join_key or key_columns()
    left_key, right_key, result_col = (
        unique_column_name(docs, name) for name in ("own_key", "other_key", "found")
    )
    keyed_docs = docs.withColumn(
        left_key, F.struct(*[expr.alias(name) for name, expr in join_key.items()])
    )
    values = F.struct(*[name for name in results.columns if name not in join_key])
    keyed_results = results.select(
        F.struct(*join_key).alias(right_key), values.alias(result_col)
    )
    return flatten_struct(
        keyed_docs.join(keyed_results, F.col(left_key) == F.col(right_key), how).drop(
            left_key, right_key
        ),
        result_col,
    )


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its fields as top-level columns."""
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)
