"""Score texts with online logistic context mixing.

Each byte is encoded as a few binary decisions. Four predictors, one per context, estimate each
decision from its counts in the training data. A mixer sums their log-odds with weights gated by the
position in the word, and a final stage rescales the sum based on its magnitude. Both stages are
updated online as a text is processed. The total log loss is the text's code length in bits. See
Mahoney, "Adaptive weighing of context models for lossless data compression" (2005).

Counts are kept per context, in a table that is partitioned into stripes by context hash. An event
is a (context, byte) pair. Texts are grouped into chunks (the ``piece`` column), and each chunk
looks up each distinct event once, so a hot context puts no more load on its stripe than any other
context that occurs in every chunk. Lookup requests and responses are several times larger than the
text, so chunks are scored in multiple passes, with only one pass's shuffle files on disk at a time.
Counts are bucketed by stripe and texts by chunk to avoid reshuffling them in each pass.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.bit_contexts import CONTEXTS, BitCodes, ByteStream, is_word_end
from jobtide.llm.code_trees import (
    ROW,
    LOG_ODDS_SCALE,
    key_depth,
    build_run_keys,
    compute_path_log_odds,
    to_log_odds,
)
from jobtide.llm.documents import text_or_empty, join_results
from jobtide.llm.event_runs import (
    PACKED_RUNS_SCHEMA,
    SHORT_RUN_BITS,
    DistinctRuns,
    sum_run_counts,
    pack_runs_by_stripe,
    encode_runs,
    expand_runs,
    unpack_runs,
    with_codes,
)
from jobtide.llm.flat_arrays import (
    RangeCopier,
    blocks,
    sizes_to_offsets,
    unique_with_inverse,
    find_in_sorted,
    batch_by_bytes,
    pack_binary,
    unpack_binary,
)
from jobtide.llm.word_arrays import (
    OTHER_BASE,
    is_run_start,
    split_batches,
    expand_ranges,
)
from jobtide.session import (
    expected_cores,
    settings,
    get_unset_defaults,
    wide_task_count,
)
from jobtide.sources.storage import bucketed_table, materialize, scratch_tables

# Target bytes of text per chunk, and of training text per stripe.
_PIECE_BYTES, _STRIPE_BYTES = 2**22, 2**22
# Batch sizes, in bytes of runs, for aggregating counts and for serving lookups.
_ADDED_BYTES, _ANSWERED_BYTES = 2**25, 2**22
# Limits the contexts per lookup so that a short run's code fits in its key.
_MAX_KEYED_RUNS = 2 ** (64 - SHORT_RUN_BITS) - 1
_MAX_SCANNED_RUNS = 2**15
_SCORING_PASSES = 5
_PREFILTER_BITS = 22
_COUNTS_SCHEMA = f"{PACKED_RUNS_SCHEMA}, times binary"
_COMPACT_PARQUET_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": "false",
}

# Decisions per mixing batch, sized so that the arrays stay in the CPU cache.
_MIX_BATCH_DECISIONS = 2**14
# Bytes of text expanded into decisions per batch.
_LAYOUT_BATCH_BYTES = 2**19
_CONTEXT_SHIFTS = 8 * np.arange(len(CONTEXTS), dtype=np.uint32).reshape(-1, 1)
_NUM_GATES = 4
_NUM_BANDS = 16
_FIRST_STEP_BYTES, _LONGEST_STEP_BYTES = 32, 2048
_MIXER_RATE = 2.5
_REFINER_RATE = 2.0
_INERTIA = 100
_MAX_WEIGHT = 2.0


@dataclass(frozen=True)
class MixingModel:
    """The broadcast bit codes and the event run ``counts`` for each chunk of training text."""

    codes: Broadcast
    counts: DataFrame
    stripes: int


def train_model(docs: DataFrame) -> MixingModel:
    """Count every byte in each of its contexts, scaling the number of stripes with the input size.

    The counts are evaluated lazily, so each scoring call rereads ``docs``. Empty input gives
    uninformative predictors.
    """
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))

    pairs = (
        texts.mapInArrow(_count_pairs, "pair long, n long")
        .groupBy("pair")
        .sum("n")
        .toArrow()
    )
    pair_counts = np.zeros(2**16, np.int64)
    pair_counts[pairs[0].to_numpy()] = pairs[1].to_numpy()
    fitted_codes = BitCodes.fit(pair_counts)
    codes = spark.sparkContext.broadcast((fitted_codes.lengths, fitted_codes.decisions))

    num_stripes = max(
        expected_cores(spark), math.ceil(pair_counts.sum() / _STRIPE_BYTES)
    )
    counts = texts.mapInArrow(
        lambda batches: _count_events(batches, num_stripes), _COUNTS_SCHEMA
    )
    return MixingModel(codes, counts, num_stripes)


def score_texts(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Add ``score`` (the log10 probability of the whole text), ``bits`` and ``bits_per_byte``.

    The score covers the words, with A to Z lowercased, plus an end marker; a null or blank text
    consists of only that marker. The mixer state is reset for each text, so identical texts get
    identical scores regardless of their partition or id.

    Long texts are not truncated. Other columns are preserved unless an output column has the same
    name. Empty input returns no rows.
    """
    spark = docs.sparkSession
    join_key = {"text_hash": F.unhex(F.md5(text_or_empty()))}
    texts = docs.select(
        join_key["text_hash"].alias("text_hash"), text_or_empty().alias("text")
    )
    num_cores = expected_cores(spark)
    num_chunks = max(
        num_cores, math.ceil(_count_distinct_text_bytes(texts) / _PIECE_BYTES)
    )
    num_passes = min(_SCORING_PASSES, num_chunks // num_cores)
    texts = _partition_distinct_texts(texts, num_chunks).withColumn(
        "turn", F.col("piece") % num_passes
    )
    with (
        settings(spark, get_unset_defaults(spark, _COMPACT_PARQUET_CONF)),
        scratch_tables(spark) as store,
        bucketed_table(
            _aggregate_model_counts(model),
            "stripe",
            _choose_num_partitions(spark, model.stripes),
        ) as counts,
        bucketed_table(
            texts,
            "piece",
            _choose_num_partitions(spark, num_chunks // num_passes),
            apart_by="turn",
        ) as texts,
    ):
        model = MixingModel(model.codes, counts, model.stripes)
        texts_by_pass = [
            texts.filter(F.col("turn") == pass_id).drop("turn")
            for pass_id in range(num_passes)
        ]
        scores = [
            store(_score_pieces(pass_texts, model)) for pass_texts in texts_by_pass
        ]
        return join_results(
            docs, materialize(reduce(DataFrame.union, scores)), join_key
        )


def _count_distinct_text_bytes(texts: DataFrame) -> int:
    sizes = texts.select(F.xxhash64("text"), (F.octet_length("text") + 1).alias("size"))
    return sizes.distinct().agg(F.zeroifnull(F.sum("size"))).first()[0]


def _partition_distinct_texts(texts: DataFrame, num_chunks: int) -> DataFrame:
    """Deduplicate texts and add their ``size`` and a uniformly distributed chunk id, ``piece``.

    Chunks are aligned with the partitions of the deduplication shuffle, so each task writes
    only a few chunks.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(F.hash(*texts.columns), F.lit(num_partitions)).cast("long")
    subpartition_id = partition_id * num_chunks + F.pmod(
        F.xxhash64("text_hash"), F.lit(num_chunks)
    )
    new_columns = {
        "size": F.octet_length("text") + 1,
        "piece": F.floor(subpartition_id / num_partitions),
    }
    return texts.distinct().withColumns(new_columns)


def _aggregate_model_counts(model: MixingModel) -> DataFrame:
    """Sum the per-chunk counts by stripe and precompute the codes needed by every pass."""
    codes, num_stripes = model.codes, model.stripes

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_stripe_counts(batches, BitCodes(*codes.value), num_stripes)

    return _repartition_and_group(model.counts, "stripe", num_stripes).applyInArrow(
        merge_counts, f"{_COUNTS_SCHEMA}, codes binary"
    )


def _score_pieces(texts: DataFrame, model: MixingModel) -> DataFrame:
    """Score bucketed texts against bucketed counts, shuffling only requests and responses."""
    codes, num_stripes = model.codes, model.stripes

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serve_lookup_requests(batches, BitCodes(*codes.value))

    requests = texts.groupBy("piece").applyInArrow(
        lambda piece: _build_lookup_requests(
            piece, BitCodes(*codes.value), num_stripes
        ),
        f"{PACKED_RUNS_SCHEMA}, codes binary, piece long",
    )
    combined_df = _repartition_by_key(requests, "stripe", num_stripes).unionByName(
        model.counts, allowMissingColumns=True
    )
    # Both sides are co-partitioned. With the table second in the union, Spark skips this shuffle.
    sorted_df = _repartition_by_key(
        combined_df, "stripe", num_stripes
    ).sortWithinPartitions("stripe", "piece")
    responses = sorted_df.groupBy("stripe").applyInArrow(
        serve_requests, "piece long, stripe long, log_odds binary"
    )
    cogrouped = texts.groupBy("piece").cogroup(responses.groupBy("piece"))
    return cogrouped.applyInArrow(
        lambda piece, chunk_responses: _score_chunk(
            piece, chunk_responses, BitCodes(*codes.value)
        ),
        "text_hash binary, score double, bits double, bits_per_byte double",
    )


def _choose_num_partitions(spark: SparkSession, groups: int) -> int:
    """Target a few groups per task, since AQE would size tasks by bytes, not by compute cost."""
    return max(wide_task_count(spark), groups // 4)


def _repartition_by_key(rows: DataFrame, key: str, groups: int) -> DataFrame:
    return rows.repartition(_choose_num_partitions(rows.sparkSession, groups), key)


def _repartition_and_group(rows: DataFrame, key: str, groups: int) -> GroupedData:
    return _repartition_by_key(rows, key, groups).groupBy(key)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**16, np.int64)
    for batch in split_batches(batches, piece_bytes=_LAYOUT_BATCH_BYTES):
        counts += np.bincount(
            ByteStream.of_words(batch["text"]).pairs, minlength=len(counts)
        )
    yield pa.record_batch({"pair": np.flatnonzero(counts), "n": counts[counts > 0]})


def _count_events(
    batches: Iterator[pa.RecordBatch], num_stripes: int
) -> Iterator[pa.RecordBatch]:
    """Count event runs two chunks at a time, since counting needs less memory than scoring."""
    for texts in batch_by_bytes(
        split_batches(batches, piece_bytes=_PIECE_BYTES // 8), 2 * _PIECE_BYTES
    ):
        stream = ByteStream.of_words(pa.Table.from_batches(texts)["text"])
        yield pack_runs_by_stripe(
            DistinctRuns(stream, stream.run_starts()).counted(), num_stripes
        )


def _merge_stripe_counts(
    batches: Iterator[pa.RecordBatch], codes: BitCodes, num_stripes: int
) -> Iterator[pa.RecordBatch]:
    for stripe_batches in _group_by_stripe(batches):
        totals = []
        for batch_group in batch_by_bytes(stripe_batches, _ADDED_BYTES // 2):
            totals = [
                sum_run_counts(pa.concat_tables([*totals, unpack_runs(batch_group)]))
            ]
        yield pack_runs_by_stripe(with_codes(totals[0], codes), num_stripes)


def _sort_and_encode_chunk(piece: pa.Table) -> tuple[pa.Table, ByteStream]:
    """Return the sorted chunk and its byte stream, independent of shuffle order.

    Sorting by size keeps texts with the same mixing steps adjacent.
    """
    piece = piece.sort_by([("size", "ascending"), ("text_hash", "ascending")])
    return piece, ByteStream.of_words(piece["text"])


def _build_lookup_requests(
    piece: pa.Table, codes: BitCodes, num_stripes: int
) -> pa.Table:
    piece, stream = _sort_and_encode_chunk(piece)
    requests = pack_runs_by_stripe(
        DistinctRuns(stream, stream.run_starts()).coded(codes), num_stripes
    )
    return pa.table(requests).append_column(
        "piece", pa.repeat(piece["piece"][0], len(requests))
    )


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch], codes: BitCodes
) -> Iterator[pa.RecordBatch]:
    """Stream responses to each stripe's requests. Its counts (null ``piece``) must come first."""
    for stripe_batches in _group_by_stripe(batches):
        count_batches = []
        for is_count_group, batch_group in groupby(
            stripe_batches, lambda batch: batch["piece"].null_count > 0
        ):
            if is_count_group:
                count_batches = list(batch_group)
                continue
            for request_batches in batch_by_bytes(
                split_batches(batch_group, "codes", _ANSWERED_BYTES // 8),
                _ANSWERED_BYTES,
            ):
                runs, requests = unpack_runs(request_batches), pa.concat_batches(
                    request_batches
                )
                run_blocks = (
                    runs[block_slice]
                    for block_slice in blocks(len(runs), _MAX_KEYED_RUNS)
                )
                results = (
                    _lookup_run_log_odds(count_batches, codes, block)
                    for block in run_blocks
                )
                log_odds, lengths = map(np.concatenate, zip(*results))
                bounds = sizes_to_offsets(
                    pc.binary_length(requests["marks"]).to_numpy()
                )
                packed = pack_binary(log_odds, sizes_to_offsets(lengths).take(bounds))
                yield requests.select(["piece", "stripe"]).append_column(
                    "log_odds", packed
                )


def _lookup_run_log_odds(
    count_batches: list[pa.RecordBatch], codes: BitCodes, requested_runs: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened decision log-odds (0 if unseen) and the number of decisions per run."""
    contexts, repeats = _contexts(requested_runs)
    contexts, context_ids = unique_with_inverse(contexts)
    depth, (bits, lengths) = key_depth(len(contexts)), encode_runs(
        requested_runs, codes
    )
    keys = build_run_keys(context_ids.repeat(repeats), bits, depth)
    overflow_idx = np.flatnonzero(lengths > depth)
    overflow_keys = np.sort(keys[overflow_idx])
    overflow_counts = []
    requested_keys, inverse = unique_with_inverse(keys)
    keys, run_counts = [], []
    for batch in split_batches(count_batches, "marks", _MAX_SCANNED_RUNS):
        runs = unpack_runs([batch])
        batch_contexts, repeats = _contexts(runs)
        matched_idx, context_ids = find_in_sorted(contexts, batch_contexts)
        run_idx = expand_ranges(
            sizes_to_offsets(repeats)[matched_idx], repeats[matched_idx]
        )
        bits, sizes = (column[run_idx] for column in encode_runs(runs, codes))
        keys.append(
            build_run_keys(context_ids.repeat(repeats[matched_idx]), bits, depth)
        )
        run_counts.append(runs["times"].to_numpy()[run_idx])
        batch_overflow_idx = np.flatnonzero(sizes > depth)
        matched_idx, _ = find_in_sorted(overflow_keys, keys[-1][batch_overflow_idx])
        if len(matched_idx):
            overflow_counts.append(runs.take(run_idx[batch_overflow_idx[matched_idx]]))

    # Stored counts are already ordered by key, so this sort only merges two sorted lists.
    keys = np.concatenate([*keys, requested_keys])
    run_counts = np.concatenate([*run_counts, [0]])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cumulative_counts = sizes_to_offsets(run_counts.take(order, mode="clip"))
    bounds = np.flatnonzero(np.append(is_run_start(keys), True))
    is_requested = order[bounds[1:] - 1] >= len(keys) - len(requested_keys)
    log_odds_parts = compute_path_log_odds(
        keys[bounds[:-1]], cumulative_counts[bounds], is_requested, depth
    )
    starts = inverse * ROW
    sizes = np.minimum(lengths, depth)
    if len(overflow_idx):
        log_odds_parts.append(
            unpack_binary(
                _compute_overflow_log_odds(
                    depth, overflow_counts, codes, requested_runs.take(overflow_idx)
                ),
                np.int8,
            )
        )
        overflow_lengths = lengths[overflow_idx] - depth
        starts = np.insert(
            starts,
            overflow_idx + 1,
            len(requested_keys) * ROW + sizes_to_offsets(overflow_lengths)[:-1],
        )
        sizes = np.insert(sizes, overflow_idx + 1, overflow_lengths)
    return (
        RangeCopier(np.concatenate(log_odds_parts), ROW).take(starts, sizes)[0],
        lengths,
    )


def _contexts(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the contexts of the run heads, returning values and repeat counts."""
    contexts = runs["head"].to_numpy() >> 8
    starts = np.flatnonzero(is_run_start(contexts))
    return contexts[starts], np.diff(starts, append=len(contexts))


def _compute_overflow_log_odds(
    depth: int,
    overflow_counts: list[pa.Table],
    codes: BitCodes,
    requested_runs: pa.Table,
) -> pa.Array:
    """Compute log-odds for decisions that do not fit in a key, from those keys' run counts."""
    events, sizes = expand_runs(requested_runs)
    count_batches = (
        [pack_runs_by_stripe(pa.concat_tables(overflow_counts), 1)]
        if overflow_counts
        else []
    )
    log_odds, lengths = _Predictors(count_batches, codes, events).log_odds(events)
    full_log_odds = pack_binary(
        log_odds, sizes_to_offsets(lengths).take(sizes_to_offsets(sizes))
    )
    return pc.binary_replace_slice(full_log_odds, 0, depth, b"")


def _group_by_stripe(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    stripes = groupby(
        _split_batches_by_stripe(batches), lambda batch: batch["stripe"][0].as_py()
    )
    return (stripe_batches for _, stripe_batches in stripes)


def _split_batches_by_stripe(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_count = batch["times"].is_valid().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(
            is_run_start(batch["stripe"].to_numpy()) | is_run_start(is_count)
        )
        yield from (
            batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)])
        )


class _Predictors:
    """Count-based decision predictors, optionally limited to the contexts of requested events."""

    def __init__(
        self,
        count_batches: list[pa.RecordBatch],
        codes: BitCodes,
        requested_events: np.ndarray | None = None,
    ):
        self._codes = codes
        events, event_counts = _expand_event_counts(count_batches, requested_events)
        events, inverse = unique_with_inverse(events)
        # Each array ends with a sentinel larger than its other entries, so searches stay in bounds.
        self._events = np.append(events, np.uint64(2**64 - 1))
        self._times = np.bincount(inverse, event_counts, len(self._events))
        self._firsts = np.append(np.flatnonzero(is_run_start(events >> 8)), len(events))
        self._contexts = np.append(
            events.take(self._firsts[:-1]) >> 8, np.uint64(2**63)
        )
        self._sizes = np.diff(self._firsts, append=len(events))

    def log_odds(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened decision log-odds (0 if unseen) and the decision count per event."""
        events, inverse = unique_with_inverse(events)
        context_idx = np.searchsorted(self._contexts, events >> 8)
        is_seen = self._contexts.take(context_idx) == events >> 8
        context_starts = self._firsts.take(context_idx)
        # Most long contexts were seen with only one byte, so all its decisions have the same odds.
        is_deterministic = (self._sizes.take(context_idx) == 1) & (
            self._events.take(context_starts) == events
        )
        lengths = self._codes.lengths.take(events.astype(np.uint16))
        log_odds = np.repeat(
            to_log_odds(self._times.take(context_starts) * is_deterministic, 0), lengths
        )
        starts = sizes_to_offsets(lengths)
        remaining_idx = np.flatnonzero(is_seen & ~is_deterministic)
        node_log_odds = self._by_node(
            events.take(remaining_idx), context_idx.take(remaining_idx)
        )
        log_odds[
            expand_ranges(starts.take(remaining_idx), lengths.take(remaining_idx))
        ] = node_log_odds
        lengths = lengths.take(inverse)
        return log_odds.take(expand_ranges(starts.take(inverse), lengths)), lengths

    def _by_node(self, events: np.ndarray, context_idx: np.ndarray) -> np.ndarray:
        """Compute log-odds for sorted events from the per-node branch counts in their contexts."""
        is_context_start = is_run_start(context_idx)
        sizes = self._sizes.take(context_idx[is_context_start])
        training_idx = expand_ranges(
            self._firsts.take(context_idx[is_context_start]), sizes
        )
        group_ids = np.append(
            np.repeat(np.arange(len(sizes)), sizes), np.cumsum(is_context_start) - 1
        )
        pairs = np.append(self._events.take(training_idx), events).astype(np.uint16)
        lengths, decisions = self._codes.spell(pairs)
        _, node_ids = unique_with_inverse(
            (np.repeat(group_ids << 8, lengths) | decisions >> 1).view("u8")
        )
        branch_ids = node_ids << 1 | decisions & 1
        decision_counts = np.repeat(
            self._times.take(training_idx), lengths[: len(training_idx)]
        )
        branch_counts = np.bincount(
            branch_ids[: len(decision_counts)],
            decision_counts,
            2 * node_ids.max(initial=0) + 2,
        )
        taken_branches = branch_ids[len(decision_counts) :]
        return to_log_odds(
            branch_counts.take(taken_branches), branch_counts.take(taken_branches ^ 1)
        )


def _expand_event_counts(
    count_batches: list[pa.RecordBatch], requested_events: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Expand runs into events and counts. A hash prefilter drops most unrequested contexts."""
    prefilter = np.full(2**_PREFILTER_BITS, requested_events is None)
    shift = 64 - _PREFILTER_BITS

    def hash_to_slots(events: np.ndarray) -> np.ndarray:
        return ((events >> 16) * np.uint64(OTHER_BASE) >> shift).view(np.int64)

    if requested_events is not None:
        prefilter[hash_to_slots(requested_events)] = True
    results = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    for batch in split_batches(count_batches, "marks", _MAX_SCANNED_RUNS):
        runs = unpack_runs([batch])
        runs = runs.filter(prefilter.take(hash_to_slots(runs["head"].to_numpy())))
        events, sizes = expand_runs(runs)
        candidate_idx = np.flatnonzero(prefilter.take(hash_to_slots(events)))
        results.append(
            (
                events.take(candidate_idx),
                np.repeat(runs["times"].to_numpy(), sizes).take(candidate_idx),
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _score_chunk(piece: pa.Table, responses: pa.Table, codes: BitCodes) -> pa.Table:
    piece, stream = _sort_and_encode_chunk(piece)
    log_odds = unpack_binary(responses.sort_by("stripe")["log_odds"], np.int8)
    bits = _code_lengths(stream, codes, log_odds, stream.run_starts())
    columns = {
        "score": -bits * math.log10(2),
        "bits": bits,
        "bits_per_byte": bits / stream.sizes,
    }
    return pa.table({"text_hash": piece["text_hash"], **columns})


def _code_lengths(
    stream: ByteStream,
    codes: BitCodes,
    log_odds: np.ndarray,
    run_starts: Sequence[int] = (),
) -> np.ndarray:
    """Return each text's code length in bits, given log-odds for the stream's ``DistinctRuns``.

    Without ``run_starts``, each event is treated as a separate run.
    """
    runs = DistinctRuns(stream, run_starts or [len(stream.bytes)] * 2, located=True)
    batch_starts = np.flatnonzero(is_run_start(stream.starts // _LAYOUT_BATCH_BYTES))
    byte_offsets = [*stream.starts[batch_starts].tolist(), len(stream.bytes)]
    batches = zip(
        np.split(stream.bytes, byte_offsets[1:-1]),
        np.split(stream.starts, batch_starts[1:]),
        np.split(stream.sizes, batch_starts[1:]),
        runs.along_stream(log_odds, codes, byte_offsets),
    )
    nats = [
        _mix_predictions(text_bytes, starts - starts[0], sizes, *predictions)
        for text_bytes, starts, sizes, predictions in batches
    ]
    return np.concatenate(nats) / math.log(2)


def _mix_predictions(
    text_bytes: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    packed_log_odds: np.ndarray,
    decision_offsets: np.ndarray,
) -> np.ndarray:
    """Return the log loss of each text in nats.

    Texts are processed together in steps of increasing size, with a mixer update after each step.
    Bytes with the same step, text and gate share weights, so their decisions are grouped first.
    """
    text_ids, step_starts = _schedule_steps(starts, sizes)
    gates = _select_gates(text_bytes)
    # Bytes between the end of one text and the start of the next sort after the last step.
    edges = np.append(starts + sizes, step_starts)
    ranks = np.append(
        np.full(len(starts), len(step_starts)), np.arange(len(step_starts))
    )
    is_boundary = np.append(is_run_start(gates), True)
    is_boundary[edges] = True
    segment_offsets = np.flatnonzero(is_boundary)
    edge_order = np.argsort(edges, kind="stable")
    segment_counts = np.diff(
        np.searchsorted(segment_offsets, edges[edge_order]),
        append=len(segment_offsets) - 1,
    )
    groups = (ranks[edge_order] * _NUM_GATES).astype(
        np.min_scalar_type(len(edges) * _NUM_GATES)
    )
    groups = np.repeat(groups, segment_counts) + gates[segment_offsets[:-1]]
    order = np.argsort(groups, kind="stable")
    decision_offsets = decision_offsets[segment_offsets]
    groups = groups[order]
    packed_log_odds, bounds = RangeCopier(packed_log_odds, 64).take(
        decision_offsets[order], np.diff(decision_offsets)[order]
    )

    group_starts = np.flatnonzero(is_run_start(groups))
    bounds = bounds[np.append(group_starts, len(groups))]
    ranks, gates = np.divmod(groups[group_starts].astype(np.intp), _NUM_GATES)
    ranks = ranks[ranks < len(step_starts)]
    group_starts = np.flatnonzero(is_run_start((step_starts - starts[text_ids])[ranks]))
    mixer = _Mixer(len(sizes))
    for start, end in pairwise([*group_starts.tolist(), len(ranks)]):
        mixer.code(
            text_ids[ranks[start:end]],
            gates[start:end],
            bounds[start : end + 1],
            packed_log_odds,
        )
    return mixer.nats


def _schedule_steps(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start offset of every step, ordered by step number, then text."""
    text_ids = np.arange(len(sizes))
    offset = 0
    steps = []
    while len(text_ids := text_ids[sizes[text_ids] > offset]):
        steps.append((text_ids, starts[text_ids] + offset))
        offset += min(max(offset, _FIRST_STEP_BYTES), _LONGEST_STEP_BYTES)
    return tuple(map(np.concatenate, zip(*steps)))


def _select_gates(text_bytes: np.ndarray) -> np.ndarray:
    """Return each byte's gate: half its position in the word, capped at the last gate."""
    in_word = np.append(np.zeros(2 * _NUM_GATES, bool), ~is_word_end(text_bytes))
    pair_in_word = in_word[1:] & in_word[:-1]
    reaches_gate = np.ones(len(text_bytes), bool)
    gates = np.zeros(len(text_bytes), np.uint8)
    for gate in range(1, _NUM_GATES):
        reaches_gate &= pair_in_word[2 * (_NUM_GATES - gate) :][: len(text_bytes)]
        gates += reaches_gate.view(np.uint8)
    return gates


class _Mixer:
    """Online mixer that tracks the weights, scales and cumulative log loss of each text."""

    def __init__(self, texts: int):
        self.nats = np.zeros(texts)
        self._weights = np.full(
            (len(CONTEXTS), texts * _NUM_GATES), 1 / len(CONTEXTS), np.float32
        )
        self._weight_uses = np.full(texts * _NUM_GATES, _INERTIA, np.float32)
        self._scales = np.ones((texts, _NUM_BANDS), np.float32)
        self._scale_uses = np.full((texts, _NUM_BANDS), _INERTIA, np.float32)

    def code(
        self,
        texts: np.ndarray,
        gates: np.ndarray,
        bounds: np.ndarray,
        packed_log_odds: np.ndarray,
    ) -> None:
        """Accumulate the loss of decision runs, one per text and gate, then update the parameters.

        ``texts`` must be sorted ascending, and ``bounds`` delimits the runs in ``packed_log_odds``.
        """
        weight_sets = texts * _NUM_GATES + gates
        is_text_start = is_run_start(texts)
        texts, text_idx, first_runs = (
            texts[is_text_start],
            is_text_start.cumsum() - 1,
            is_text_start.nonzero()[0],
        )
        weights, scales = self._weights.take(weight_sets, axis=1), self._scales[texts]
        first_runs = first_runs[
            is_run_start((bounds[first_runs] - bounds[0]) // _MIX_BATCH_DECISIONS)
        ]
        batch_results = [
            _compute_loss_and_gradients(
                packed_log_odds,
                bounds[start : end + 1],
                weights[:, start:end] / LOG_ODDS_SCALE,
                text_idx[start:end],
                scales,
            )
            for start, end in pairwise([*first_runs.tolist(), len(text_idx)])
        ]
        nats, weight_grads, band_counts, scale_grads = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*batch_results)
        )
        self.nats[texts] += np.bincount(text_idx, nats)

        self._weight_uses[weight_sets] += bounds[1:] - bounds[:-1]
        learning_rates = _MIXER_RATE / self._weight_uses[weight_sets]
        self._weights[:, weight_sets] = (weights + learning_rates * weight_grads).clip(
            -_MAX_WEIGHT, _MAX_WEIGHT
        )
        self._scale_uses[texts] += band_counts.reshape(scales.shape)
        scales += (
            _REFINER_RATE * scale_grads.reshape(scales.shape) / self._scale_uses[texts]
        )
        self._scales[texts] = scales.clip(0.25, _MAX_WEIGHT)


def _compute_loss_and_gradients(
    packed_log_odds: np.ndarray,
    bounds: np.ndarray,
    weights: np.ndarray,
    texts: np.ndarray,
    scales: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return per-run loss (nats) and weight gradients, and per-scale usage counts and gradients.

    Each byte of ``packed_log_odds`` is one predictor's log-odds for the branch taken. Every stage
    is an odd function of these inputs, so the probabilities of the two branches sum to exactly 1.
    """
    packed_log_odds = packed_log_odds[bounds[0] : bounds[-1]]
    scales = scales[texts[0] : texts[-1] + 1]
    starts = bounds[:-1] - bounds[0]
    run_lengths = bounds[1:] - bounds[:-1]
    inputs = (packed_log_odds >> _CONTEXT_SHIFTS).astype(np.int8).astype(np.float32)
    terms = weights.repeat(run_lengths, axis=1)
    terms *= inputs
    mixed, scratch = np.add.reduce(terms), terms[0]
    np.abs(mixed, out=scratch)
    scratch *= 2
    bands = scratch.clip(0, _NUM_BANDS - 1, out=scratch).astype(np.intp)
    bands += ((texts - texts[0]) * _NUM_BANDS).repeat(run_lengths)
    inverse_prob = (-scales).take(bands, mode="wrap")
    inverse_prob *= mixed
    np.exp(inverse_prob.clip(-np.inf, 30, out=inverse_prob), out=inverse_prob)
    inverse_prob += 1
    nats = np.add.reduceat(np.log(inverse_prob, out=scratch), starts)

    errors = np.subtract(
        1, np.divide(1, inverse_prob, out=inverse_prob), out=inverse_prob
    )
    inputs *= errors
    mixed *= errors
    band_stats = np.bincount(bands, minlength=scales.size), np.bincount(
        bands, mixed, scales.size
    )
    return nats, np.add.reduceat(inputs, starts, axis=1) / LOG_ODDS_SCALE, *band_stats
