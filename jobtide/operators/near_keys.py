"""Group strings within an edit distance of one, without comparing all pairs.

Each key generates one *pattern* per character replaced by a wildcard, and one per position where
a wildcard can be inserted. Two keys share a pattern if and only if they differ by one insertion,
deletion or substitution. A pattern matches at most one key per alphabet character, plus one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.components import connected_components
from jobtide.operators.frames import repartition_for_fan_out, null_safe_join

_WILDCARD = "?"
_PIECE_LENGTH = 128


def with_typo_group(df: DataFrame, key: str) -> DataFrame:
    """Add ``typo_group``, an ID shared by normalized keys connected by single-character edits."""
    patterns = _wildcard_pattern_hashes(
        repartition_for_fan_out(df.select(F.col(key).alias("text")).distinct())
    )
    edges = patterns.withColumn(
        "other", F.min("one").over(Window.partitionBy("pattern"))
    )
    nodes = df.withColumn("node", _digest(F.col(key)))
    labelled = null_safe_join(nodes, connected_components(edges), ["node"], "left")
    return labelled.select(
        *df.columns, F.coalesce("component", "node").alias("typo_group")
    )


def _wildcard_pattern_hashes(keys_df: DataFrame) -> DataFrame:
    """Return the key hash (``one``) and pattern hash (``pattern``) for each wildcard pattern.

    Patterns are split into chunks, and the text outside the wildcard's chunk is hashed once per
    chunk. This avoids copying and hashing a long key once per character.
    """
    text, chunk, start, offset = map(F.col, ("text", "piece", "start", "place"))
    # 1 for an insertion, which makes the pattern longer than the key; 0 for a substitution.
    inserted = F.col("inserted")
    starts = F.sequence(F.lit(0), F.length(text) + inserted - 1, F.lit(_PIECE_LENGTH))
    chunks = (
        keys_df.withColumn("inserted", F.explode(F.lit([0, 1])))
        .filter(F.length(text) + inserted > 0)
        .withColumn("start", F.explode(starts))
        .select(
            _digest(text).alias("one"),
            inserted,
            F.substr(text, start + 1, _PIECE_LENGTH - inserted).alias("piece"),
            F.md5(_with_wildcard(text, start, _PIECE_LENGTH - inserted)).alias(
                "surroundings"
            ),
        )
    )
    offsets = F.sequence(F.lit(0), F.length(chunk) + inserted - 1)
    pattern_hash = _digest(
        F.concat("surroundings", _with_wildcard(chunk, offset, 1 - inserted))
    )
    return chunks.withColumn("place", F.explode(offsets)).select(
        "one", pattern_hash.alias("pattern")
    )


def _with_wildcard(text: Column, offset: Column, replace_length: Column) -> Column:
    return F.overlay(text, F.lit(_WILDCARD), offset + 1, replace_length)


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))
