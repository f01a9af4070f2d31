"""Tests for unigram scoring against its formula and for context mixing on unseen texts."""

import math
import random
import statistics
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from jobtide.llm import bit_contexts, context_mixing, event_runs
from jobtide.llm.bit_contexts import BitCodes, ByteStream
from jobtide.llm.context_mixing import score_texts, train_model
from jobtide.llm.unigram import score_unigrams
from jobtide.session import expected_cores, settings
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    edge_case_rows,
    make_docs_df,
    ascii_lower,
    reference_tokenize,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

TRAINING_ROWS = [(n, generate_text(n, 400)) for n in range(100)]
UNIGRAM_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score")


def reference_unigram_scores(rows, training_rows) -> list[tuple]:
    def tokenize(text):
        return [*reference_tokenize(ascii_lower(text)), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_by_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    return [
        (
            n,
            len(c),
            sum(map(bool, c)),
            counts.total(),
            sum(math.log10((k + 0.5) / smoothed_total) for k in c),
        )
        for n, c in counts_by_doc
    ]


def code_lengths(stream: ByteStream, model) -> np.ndarray:
    codes = BitCodes(*model.codes.value)
    predictors = context_mixing._Predictors(model.counts.toArrow().to_batches(), codes)
    log_odds, _ = predictors.log_odds(np.unique(stream.events()))
    return context_mixing._code_lengths(stream, codes, log_odds)


def reference_decisions(text: str, codes: BitCodes):
    """Yield the unhashed context and the binary decisions for each context type and byte."""
    data = text.encode() + b"\n"
    for context_type in range(4):
        for position, byte in enumerate(data):
            prefix = data[:position]
            words = prefix.rsplit(b" ", 2)
            context = (prefix[-2:], prefix[-4:], words[-1], b" ".join(words[-2:]))[
                context_type
            ]
            _, decisions = codes.spell(np.array([data[position - 1] << 8 | byte]))
            yield (context_type, context, data[position - 1]), decisions.tolist()


@pytest.fixture(scope="module")
def model(spark):
    return train_model(make_docs_df(spark, TRAINING_ROWS))


@pytest.mark.parametrize(("trained", "max_frequent"), [(30, 2**22), (30, 50), (0, 50)])
def test_unigram_scores_match_reference(spark, trained, max_frequent):
    rows = edge_case_rows()[::-1] + [
        (n, text.title()) for n, text in TRAINING_ROWS[:40]
    ]
    docs_df = with_clashing_columns(make_docs_df(spark, rows))
    training_rows = rows[:trained]
    scored_df = score_unigrams(
        docs_df, make_docs_df(spark, training_rows), max_frequent
    )
    assert_same_rows(
        collect_sorted_rows(scored_df, *UNIGRAM_COLUMNS),
        reference_unigram_scores(rows, training_rows),
    )
    assert_clashing_columns_preserved(scored_df)


def test_unseen_text_code_length_is_near_entropy_and_below_noise(spark, model):
    unseen = [generate_text(f"unseen {n}", 400) for n in range(10)]
    noise = ["".join(random.Random(1).sample(text, len(text))) for text in unseen]
    scored_df = score_texts(make_docs_df(spark, enumerate(unseen + noise)), model)
    bits = [row[1] for row in collect_sorted_rows(scored_df, "doc_id", "bits")]
    entropy = 400 * (0.722 + 0.2 * 2 + 0.8 * (1 + 2.5 * 4))
    assert 0.97 * entropy < statistics.fmean(bits[:10]) < 1.08 * entropy
    assert all(
        code_length < 8 * len(zlib.compress(text.encode()))
        for code_length, text in zip(bits, unseen)
    )
    assert min(bits[10:]) > 2 * max(bits[:10])


def test_next_byte_probabilities_sum_to_one(model):
    def compute_bits_without_terminator(texts: list[bytes]) -> np.ndarray:
        stream = ByteStream(texts)
        original_events, stream.sizes = stream.events(), stream.sizes - 1
        stream.events = lambda: original_events
        return code_lengths(stream, model)

    for length in (3, 64, 150):
        prefix = generate_text("start", 40).encode()[:length]
        bits = compute_bits_without_terminator(
            [prefix, *(prefix + bytes([byte]) for byte in range(256))]
        )
        assert np.sum(2 ** (bits[0] - bits[1:])) == pytest.approx(1, abs=1e-3)


def test_mixer_and_refiner_each_adapt_online(model, monkeypatch):
    out_of_domain = ByteStream(
        [bytes(random.Random(2).choices(b"aeiouklmnst ", k=20_000))]
    )

    def compute_bits(*zeroed_rates: str) -> float:
        with monkeypatch.context() as patch:
            for rate in zeroed_rates:
                patch.setattr(context_mixing, rate, 0)
            return code_lengths(out_of_domain, model)[0]

    baseline_bits = compute_bits("_MIXER_RATE", "_REFINER_RATE")
    assert (
        max(compute_bits(), compute_bits("_MIXER_RATE"), compute_bits("_REFINER_RATE"))
        < 0.95 * baseline_bits
    )


def test_score_depends_only_on_normalized_tokens(spark, model):
    rows = edge_case_rows() + [(0, generate_text("twice", 70).replace("the", "THE"))]
    scored_df = score_texts(with_clashing_columns(make_docs_df(spark, rows)), model)
    scores = {}
    for text, score, bits in collect_sorted_rows(scored_df, "text", "score", "bits"):
        assert -math.inf < score == pytest.approx(-bits * math.log10(2)) and score < 0
        assert (
            scores.setdefault(tuple(reference_tokenize(ascii_lower(text))), score)
            == score
        )
    assert len(scores) == 6
    assert_clashing_columns_preserved(scored_df)


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = train_model(
        make_docs_df(spark, TRAINING_ROWS[::-1]).repartition(5)
    )
    docs_df = make_docs_df(spark, [*TRAINING_ROWS, (-1, generate_text("unseen", 400))])
    first, second = (
        collect_sorted_rows(score_texts(docs_df, m), "doc_id", "bits")
        for m in (model, retrained_model)
    )
    assert first == second


def test_scores_match_exact_per_context_counts(spark, model):
    codes = BitCodes(*model.codes.value)
    texts = [generate_text("unseen", 400), TRAINING_ROWS[0][1]]
    training_events = (
        event for _, text in TRAINING_ROWS for event in reference_decisions(text, codes)
    )
    counts = Counter(
        (context, decision) for context, path in training_events for decision in path
    )

    def compute_bits(text: str) -> float:
        stream = ByteStream([text.encode()])
        events = dict(
            zip(stream.events().ravel().tolist(), reference_decisions(text, codes))
        )
        odds = [
            (counts[context, decision] + 0.4) / (counts[context, decision ^ 1] + 0.4)
            for _, (context, path) in sorted(events.items())
            for decision in path
        ]
        log_odds = np.rint(16 * np.log(odds)).clip(-127, 127).astype(np.int8)
        return context_mixing._code_lengths(stream, codes, log_odds)[0]

    scored_rows = collect_sorted_rows(
        score_texts(make_docs_df(spark, enumerate(texts)), model), "doc_id", "bits"
    )
    assert [row[1] for row in scored_rows] == pytest.approx(
        [compute_bits(text) for text in texts]
    )


def test_stripe_count_scales_with_input_size_without_changing_scores(
    spark, model, monkeypatch
):
    monkeypatch.setattr(context_mixing, "_STRIPE_BYTES", 1_000)
    docs_df = make_docs_df(spark, TRAINING_ROWS)
    striped_model = train_model(docs_df)
    assert striped_model.stripes == math.ceil(
        sum(len(t.encode()) + 1 for _, t in TRAINING_ROWS) / 1_000
    )
    assert collect_sorted_rows(
        score_texts(docs_df, striped_model), "bits"
    ) == collect_sorted_rows(score_texts(docs_df, model), "bits")


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_df = make_docs_df(spark, [])
    untrained_model = train_model(empty_df)
    scored_df = score_texts(
        make_docs_df(spark, [(1, "some words"), (2, None)]), untrained_model
    )
    assert [
        rate for (rate,) in collect_sorted_rows(scored_df, "bits_per_byte")
    ] == pytest.approx([8, 8])
    assert collect_sorted_rows(score_texts(empty_df, untrained_model)) == []
    assert collect_sorted_rows(score_unigrams(empty_df, empty_df)) == []


def test_packed_runs_round_trip_events_and_counts():
    stream = ByteStream(
        [b"", b"a", "đêm 🌙 a b".encode(), b"x" * 300, TRAINING_ROWS[0][1].encode()]
    )
    packed = event_runs.pack_runs_by_stripe(
        event_runs.DistinctRuns(stream, stream.run_starts()).counted(), 7
    )
    counts, stripes = Counter(), {}
    for row, stripe in enumerate(packed["stripe"].to_pylist()):
        runs = event_runs.unpack_runs([packed[row : row + 1]])
        events, sizes = event_runs.expand_runs(runs)
        for event, count in zip(
            events.tolist(), np.repeat(runs["times"].to_numpy(), sizes)
        ):
            counts[event] += count
            assert stripes.setdefault(event >> 8, stripe) == stripe
    assert counts == Counter(stream.events().ravel().tolist())


def test_many_chunks_are_shuffled_in_batches_without_changing_scores(
    spark, model, monkeypatch
):
    docs_df = make_docs_df(spark, TRAINING_ROWS)
    score_pieces = context_mixing._score_pieces
    batch_sizes = []
    single_batch_scores = collect_sorted_rows(
        score_texts(docs_df, model), "doc_id", "bits"
    )

    def spy(texts_df, *args):
        batch_sizes.append(texts_df.count())
        return score_pieces(texts_df, *args)

    monkeypatch.setattr(context_mixing, "_score_pieces", spy)
    total_size = sum(len(text) for _, text in TRAINING_ROWS)
    monkeypatch.setattr(
        context_mixing, "_PIECE_BYTES", total_size // (4 * expected_cores(spark))
    )
    assert (
        collect_sorted_rows(score_texts(docs_df, model), "doc_id", "bits")
        == single_batch_scores
    )
    assert sum(batch_sizes) == len(TRAINING_ROWS) > 2 * max(batch_sizes)


def test_batch_shuffles_only_lookup_requests_and_responses(spark, model, monkeypatch):
    score_pieces = context_mixing._score_pieces
    shuffle_counts = []

    def spy(*args):
        scores_df = score_pieces(*args)
        shuffle_counts.append(get_executed_plan(scores_df).count("Exchange"))
        return scores_df

    monkeypatch.setattr(context_mixing, "_score_pieces", spy)
    score_texts(make_docs_df(spark, TRAINING_ROWS), model)
    assert shuffle_counts == [2]


def test_edge_case_scores_match_local_scores_with_and_without_bucketing(spark, model):
    rows = edge_case_rows()
    local_bits = code_lengths(
        ByteStream.of_words(pa.array([text or "" for _, text in rows])), model
    )
    expected = [(doc_id, bits) for (doc_id, _), bits in zip(rows, local_bits.tolist())]
    for enabled in ("true", "false"):
        with settings(spark, {"spark.sql.sources.bucketing.enabled": enabled}):
            scored_df = score_texts(make_docs_df(spark, rows), model)
        assert_same_rows(
            collect_sorted_rows(scored_df, "doc_id", "bits"), expected, tolerance=0
        )


@pytest.mark.parametrize("count", [3, 50])
def test_chunks_are_balanced_with_few_per_partition(spark, count):
    texts_df = spark.range(20_000).selectExpr("string(id % 10000) AS text")
    texts_df = texts_df.selectExpr("unhex(md5(text)) AS text_hash", "text")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assignments = context_mixing._partition_distinct_texts(texts_df, count)
        assignments = collect_sorted_rows(
            assignments.selectExpr("piece", "spark_partition_id()")
        )
    chunk_sizes = Counter(chunk for chunk, _ in assignments)
    assert chunk_sizes.total() == 10_000 and sorted(chunk_sizes) == list(range(count))
    assert max(chunk_sizes.values()) < 1.3 * 10_000 / count
    assert len(set(assignments)) < count + int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_run_lookup_matches_event_log_odds_and_expands_only_long_runs(monkeypatch):
    # Synthetic words whose codes share a long common prefix.
    long_texts = [
        f"the {'qz' * size}{suffix}"
        for size in range(1, 30)
        for suffix in ("", "a", "🌙")
    ]
    train_stream = ByteStream(
        [text.encode() for text in (*long_texts[::2], *(t for _, t in TRAINING_ROWS))]
    )
    query_stream = ByteStream(
        [text.encode() for text in ("", *long_texts, generate_text("unseen", 20_000))]
    )
    codes = BitCodes.fit(np.bincount(train_stream.pairs, minlength=2**16))
    counts = [
        event_runs.pack_runs_by_stripe(
            event_runs.DistinctRuns(train_stream, train_stream.run_starts()).counted(),
            1,
        )
    ]
    runs = event_runs.DistinctRuns(query_stream, query_stream.run_starts()).table()
    events, sizes = event_runs.expand_runs(runs)
    expected, lengths = context_mixing._Predictors(counts, codes).log_odds(events)
    log_odds = context_mixing._Predictors.log_odds
    expanded_counts = []

    def spy(predictors, expanded_events):
        expanded_counts.append(len(expanded_events))
        return log_odds(predictors, expanded_events)

    monkeypatch.setattr(context_mixing._Predictors, "log_odds", spy)
    actual, decision_counts = context_mixing._lookup_run_log_odds(counts, codes, runs)
    assert np.array_equal(actual, expected)
    assert np.array_equal(
        decision_counts, np.add.reduceat(lengths, np.cumsum(sizes) - sizes)
    )
    assert 0 < sum(expanded_counts) < len(events) / 5


def test_repeated_words_are_hashed_once(monkeypatch):
    running_sums = bit_contexts._running_sums
    hashed_sizes = []

    def spy(data):
        hashed_sizes.append(len(data))
        return running_sums(data)

    monkeypatch.setattr(bit_contexts, "_running_sums", spy)
    words = random.Random(3).choices(TRAINING_ROWS[0][1].encode().split(), k=20_000)
    stream = ByteStream([b" ".join(words)])
    event_runs.DistinctRuns(stream, stream.run_starts()).counted()
    assert 0 < sum(hashed_sizes) < len(stream.bytes) / 20


def test_encoding_short_tails_reduces_shuffle_size_without_changing_log_odds():
    # Synthetic words whose codes are shorter than, equal to and longer than the shuffled bit prefix.
    long_texts = [
        f"a {'qz' * size}{suffix} b"
        for size in range(1, 150)
        for suffix in ("", "a", "🌙")
    ]
    train_stream = ByteStream(
        [text.encode() for text in (*long_texts[::2], *(t for _, t in TRAINING_ROWS))]
    )
    query_stream = ByteStream(
        [text.encode() for text in ("", *long_texts, generate_text("unseen", 20_000))]
    )
    codes = BitCodes.fit(np.bincount(train_stream.pairs, minlength=2**16))
    counts = [
        event_runs.pack_runs_by_stripe(
            event_runs.DistinctRuns(train_stream, train_stream.run_starts()).counted(),
            1,
        )
    ]
    runs = event_runs.DistinctRuns(query_stream, query_stream.run_starts())
    events, _ = event_runs.expand_runs(runs.table())
    expected, _ = context_mixing._Predictors(counts * 2, codes).log_odds(events)

    merged_counts = list(
        context_mixing._merge_stripe_counts(iter(counts * 2), codes, 1)
    )
    encoded_runs = event_runs.pack_runs_by_stripe(runs.coded(codes), 1).append_column(
        "times", [None]
    )
    actual, _ = context_mixing._lookup_run_log_odds(
        merged_counts, codes, event_runs.unpack_runs([encoded_runs])
    )
    assert np.array_equal(actual, expected)
    assert (
        encoded_runs["tails"].nbytes
        < event_runs.pack_runs_by_stripe(runs.table(), 1)["tails"].nbytes
    )


def test_batched_code_lengths_match_per_text_code_lengths():
    texts = [
        generate_text(size, size).encode()
        for size in (0, 1, 9, 70, 3_000, 120_000, 5, 800)
    ]
    train_stream = ByteStream([text.encode() for _, text in TRAINING_ROWS])
    codes = BitCodes.fit(np.bincount(train_stream.pairs, minlength=2**16))
    counts = [
        event_runs.pack_runs_by_stripe(
            event_runs.DistinctRuns(train_stream, train_stream.run_starts()).counted(),
            1,
        )
    ]

    def compute_bits(batch: list[bytes]) -> list[float]:
        stream = ByteStream(batch)
        runs = event_runs.DistinctRuns(stream, stream.run_starts()).table()
        log_odds, _ = context_mixing._lookup_run_log_odds(counts, codes, runs)
        return context_mixing._code_lengths(
            stream, codes, log_odds, stream.run_starts()
        ).tolist()

    assert compute_bits(texts) == [compute_bits([text])[0] for text in texts]
