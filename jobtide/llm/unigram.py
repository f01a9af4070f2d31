"""A word unigram language model, used as a baseline for other models.

Tokens are ASCII-lowercased words plus one end-of-text token per text, counted by their 64-bit
hashes. Counts of frequent words are broadcast, and the rest are looked up with a join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.bit_contexts import ByteStream, is_word_end
from jobtide.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    join_results,
)
from jobtide.llm.flat_arrays import (
    sizes_to_offsets,
    hash_byte_ranges,
    find_in_sorted,
    batch_by_bytes,
    factorize,
    stable_sort_with_indices,
    unique_with_counts,
)
from jobtide.llm.word_arrays import build_keyed_batch, split_batches
from jobtide.operators.frames import null_safe_join
from jobtide.sources.storage import materialize, scratch_tables

_PRIOR = 0.5
_PIECE_BYTES = 4 * 2**20
# Size in bytes of each batch of hashes that a task counts.
_COUNT_BATCH_BYTES = 2**25


def score_unigrams(
    docs: DataFrame, training: DataFrame, max_frequent: int = 2**22
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``unigram_score``.

    The score is the sum over tokens of log10((c + 0.5) / (N + 0.5 * (V + 1))), where c is the
    token's count, N the total token count and V the vocabulary size in ``training``. Words with a
    relative frequency above 1 / ``max_frequent`` are broadcast, which limits the broadcast to
    ``max_frequent`` words.

    A null or blank text has only the end-of-text token. Duplicate rows each count in training and
    receive the same score. With no training data, every score is 0.

    Long texts are not truncated. Other columns are preserved unless an output column has the same
    name. Empty input returns no rows.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as store:
        partial_counts = (
            select_keyed_texts(training)
            .select("text")
            .mapInArrow(_count_words, "word long, n long")
        )
        counts = store(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        n_words, n_distinct = counts.agg(F.zeroifnull(F.sum("n")), F.count("*")).first()
        n_end_tokens = training.count()
        total_tokens = n_words + n_end_tokens
        vocab_size = n_distinct + bool(n_end_tokens)

        is_frequent = F.col("n") > total_tokens / max_frequent
        table = counts.filter(is_frequent).toArrow().sort_by("word")
        frequent = spark.sparkContext.broadcast(
            (table["word"].to_numpy(), table["n"].to_numpy())
        )
        partial_scores = select_keyed_texts(docs).mapInArrow(
            lambda batches: _score_frequent_words(batches, *frequent.value),
            f"{DOC_KEY_SCHEMA}, n_tokens long, gain double, others array<long>",
        )
        partial_scores = store(partial_scores.dropDuplicates(list(DOC_KEY)))
        gain = F.sum(F.log10(1 + F.col("n") / _PRIOR))
        rare_scores = (
            partial_scores.select(*DOC_KEY, F.explode("others").alias("word"))
            .join(counts.filter(~is_frequent), "word")
            .groupBy(*DOC_KEY)
            .agg(F.count("*").alias("n_rare"), gain.alias("rare_gain"))
        )

        n_unknown = (
            F.size("others") - F.zeroifnull("n_rare") + (0 if n_end_tokens else 1)
        )
        unseen_score = math.log10(_PRIOR / (total_tokens + _PRIOR * (vocab_size + 1)))
        total_gain = (
            F.col("gain")
            + F.zeroifnull("rare_gain")
            + math.log10(1 + n_end_tokens / _PRIOR)
        )
        scores = null_safe_join(partial_scores, rare_scores, DOC_KEY, "left").select(
            *DOC_KEY,
            "n_tokens",
            (F.col("n_tokens") - n_unknown).alias("n_known"),
            F.lit(total_tokens).cast("long").alias("train_tokens"),
            (F.col("n_tokens") * unseen_score + total_gain).alias("unigram_score"),
        )
        return join_results(docs, materialize(scores))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text."""
    stream = ByteStream.of_words(texts)
    stream.bytes[stream.starts + stream.sizes - 1] = ord(" ")
    bounds = np.flatnonzero(np.append(True, is_word_end(stream.bytes)))
    offsets = np.searchsorted(bounds, stream.starts)
    is_blank = stream.sizes == 1
    hashes = np.delete(hash_byte_ranges(stream.bytes, bounds), offsets[is_blank])
    return hashes, np.diff(offsets, append=len(bounds) - 1) - is_blank


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = (
        _words(chunk["text"])[0]
        for chunk in split_batches(batches, piece_bytes=_PIECE_BYTES)
    )
    for hash_batch in batch_by_bytes(hashes, _COUNT_BATCH_BYTES):
        word, n = unique_with_counts(np.concatenate(hash_batch))
        yield pa.record_batch({"word": word.view(np.int64), "n": n})


def _score_frequent_words(
    batches: Iterator[pa.RecordBatch], frequent_hashes: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each text's score gain from frequent words and the hashes of its remaining words.

    The gain is relative to unseen words. ``frequent_hashes`` must be sorted in ascending order.
    """
    frequent_gains = np.log10(1 + counts / _PRIOR)
    for chunk in split_batches(batches, piece_bytes=_PIECE_BYTES):
        hashes, sizes = _words(chunk["text"])
        unique_indices, codes = factorize(hashes)
        words, order = stable_sort_with_indices(hashes[unique_indices])
        found, positions = find_in_sorted(frequent_hashes, words.view(np.int64))
        word_gains = np.zeros(len(words))
        word_gains[order[found]] = frequent_gains[positions]
        word_gains = word_gains.take(codes)
        unmatched = np.flatnonzero(word_gains == 0)
        bounds = np.searchsorted(unmatched, sizes_to_offsets(sizes))
        rows = np.repeat(np.arange(len(chunk)), sizes)
        yield build_keyed_batch(
            chunk,
            n_tokens=sizes + 1,
            gain=np.bincount(rows, word_gains, len(chunk)).astype(np.float64),
            others=pa.ListArray.from_arrays(bounds, hashes[unmatched].view(np.int64)),
        )
