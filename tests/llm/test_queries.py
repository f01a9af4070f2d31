"""Tests for the built-in corpus queries and the pipeline, on sample data and synthetic cases."""

import re
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobtide.llm import queries, sql
from jobtide.sources.storage import materialize
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    edge_case_rows,
    make_docs_df,
    edited,
    generate_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
)

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
ITEM_SCHEMA = "item_id BIGINT, text STRING"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.suffix_array_dedup, sql.SUBSTRING_DEDUP_SQL),
        (queries.substring_dedup, sql.SUBSTRING_DEDUP_SQL),
        (queries.jaccard_components, sql.JACCARD_COMPONENTS_SQL),
        (queries.rule_verdicts, sql.QUALITY_RULES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    result_df = query(spark, sample_dir)
    expected = connection.sql(statement).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(result_df), collect_sorted_rows(expected))


def test_sharding_reports_every_document_and_moves_rows_only_to_new_shard(
    spark, sample_dir
):
    result_df = queries.shard_documents(spark, sample_dir)
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(result_df))
    texts = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    rows = collect_sorted_rows(
        result_df, "doc_id", "size", "text_crc32", "shard", "grown_shard"
    )
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode())) for n, text in texts
    ]
    assert [row[:3] for row in rows] == expected
    assert {row[3] for row in rows} == set(range(16))
    assert {new_shard for *_, shard, new_shard in rows if new_shard != shard} == {16}


def test_warc_round_trip_reports_full_payload_for_revisit_records(spark, folder):
    pages = [(1, "a", "é"), (2, "b", "é"), (3, "c", None)]
    pages_df = make_df(spark, pages, "page_id BIGINT, url STRING, html STRING")
    pages_df.write.parquet(f"{folder}/pages.parquet")
    assert collect_sorted_rows(
        queries.warc_round_trip(spark, folder).drop("payload_digest")
    ) == [
        (1, 2, "revisit", 2),
        (2, 2, "response", None),
        (3, 0, "response", None),
    ]


def test_language_model_training_excludes_held_out_split(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert all(row.held_out or row.n_known == row.n_tokens for row in rows)
    assert any(row.n_known < row.n_tokens for row in rows)


def test_each_stage_removes_expected_rows_and_preserves_columns(spark, folder):
    benchmark_text = generate_text("item", 30)
    make_df(spark, [(1, benchmark_text)], ITEM_SCHEMA).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    clean_rows = [
        (n, generate_text(n, 5_000), "large" if n < 40 else "small") for n in range(50)
    ]
    injected_rows = [(50, "$$ ".join(generate_words(50, 99))), (51, clean_rows[1][1])]
    injected_rows += [
        (52, edited(generate_words(2, 5_000), 1, 40)),
        (53, f"{generate_text(53, 80)} {benchmark_text}"),
    ]
    injected_rows += [(54, generate_text("long", 60_000)), *edge_case_rows()]
    docs_df = with_clashing_columns(
        make_docs_df(
            spark, clean_rows + [(*r, None) for r in injected_rows], DOCUMENT_SCHEMA
        )
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["kept", "contaminated", "epoch"], F.lit("mine"))
    )

    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ]
    assert ids_by_stage["quality_rules"] == [
        None,
        -1,
        *range(50),
        51,
        52,
        53,
        54,
        9001,
        9001,
        9001,
        9002,
    ]
    assert ids_by_stage["near_duplicates"] == [-1, *range(50), 53, 9001, 9001]
    assert ids_by_stage["decontamination"] == [-1, *range(50), 9001, 9001]
    counts_by_doc = Counter(ids_by_stage["mixing"])
    assert {counts_by_doc[n] for n in range(40)} == {0, 1} and {
        counts_by_doc[n] for n in range(40, 50)
    } == {1, 2}
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] and docs_df.columns[
        -2:
    ] == ["shard", "slot"]
    assert_clashing_columns_preserved(docs_df)


def test_pipeline_runs_on_empty_tables(spark, folder):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, [], ITEM_SCHEMA).write.parquet(f"{folder}/benchmark.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (result_df.columns, collect_sorted_rows(result_df)) == (
        ["doc_id", "text", "source", "shard", "slot"],
        [],
    )
