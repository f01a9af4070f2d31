"""Test the built-in queries against their DuckDB reference SQL."""

import inspect
import json
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from jobtide.queries import all_queries, cleansing_steps, ingest_steps, landing_steps
from jobtide.queries.sql import duckdb_sql
from jobtide.schemas import CLEANSED_FIELDS, POSTING_FIELDS
from tests import awkward
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    collect_sorted_rows,
)

QUERIES = all_queries()
SLOW_OPERATORS = "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin"


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("tables"))
    awkward.write_tables(sample_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def split_dir(data_dir, tmp_path_factory) -> str:
    """Return a directory with each input table split round-robin across three files."""
    output_dir = str(tmp_path_factory.mktemp("split"))
    for table in INPUT_TABLES:
        arrow_table = pq.read_table(table.path(data_dir))
        Path(table.path(output_dir)).mkdir()
        for part_no in range(3):
            partition = arrow_table.take(list(range(part_no, len(arrow_table), 3)))
            pq.write_table(partition, f"{table.path(output_dir)}/{part_no}.parquet")
    return output_dir


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, split_dir):
    """Yield futures for each selected query's plan and rows. Queries run concurrently, as each uses few cores."""

    def run_query(name: str, input_dir: str):
        result_df = QUERIES[name](spark.newSession(), input_dir)
        return get_executed_plan(result_df), result_df.toArrow()

    def get_single_file_options(_, overrides: dict) -> dict:
        return {"maxFilesPerTrigger": 1} | overrides

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_tests = [item for item in module_tests if "outcomes" in item.fixturenames]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    input_dirs = {"whole": data_dir, "split": split_dir}
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            "jobtide.sources.tables.file_stream_options", get_single_file_options
        )
        yield {
            (name, layout): pool.submit(run_query, name, input_dirs[layout])
            for name, layout in cases
        }
        pool.shutdown(cancel_futures=True)


def run_reference_sql(data_dir: str, query_name: str):
    return connect_duckdb(data_dir).sql(duckdb_sql(query_name)).to_arrow_table()


@pytest.mark.parametrize(
    "name", ["stream_sliding_region_demand", "stream_salary_changes"]
)
def test_ordered_streams_run_multiple_micro_batches(
    spark, split_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(
        inspect.getmodule(QUERIES[name]), "new_folder", lambda *_: str(tmp_path)
    )
    QUERIES[name](spark, split_dir)
    assert len(list(tmp_path.glob("progress/checkpoint/commits/[0-9]*"))) >= 3


def test_every_query_has_standard_signature_and_docstring():
    for query in QUERIES.values():
        assert list(inspect.signature(query).parameters) == ["spark", "data_dir"]
        assert query.__doc__


def test_raw_messages_include_every_posting_field(spark, data_dir):
    encoded = collect_sorted_rows(ingest_steps.json_encode_raw(spark, data_dir))
    parsed = [
        (key, *map(json.loads(value).__getitem__, POSTING_FIELDS))
        for key, value in encoded
    ]
    assert_same_rows(
        parsed,
        [
            row[2:]
            for row in collect_sorted_rows(
                run_reference_sql(data_dir, "ingest_chunk_files")
            )
        ],
    )


def test_cleansed_messages_omit_only_null_fields(spark, data_dir):
    encoded = collect_sorted_rows(
        cleansing_steps.json_encode_cleansed(spark, data_dir), "msg_value"
    )
    expected = [
        [name for name, value in zip(CLEANSED_FIELDS, row) if value is not None]
        for row in collect_sorted_rows(
            run_reference_sql(data_dir, "cleanse_posting_stream")
        )
    ]
    assert sorted(list(json.loads(value)) for (value,) in encoded) == sorted(expected)


def test_ads_schema_union_preserves_all_values(spark, data_dir):
    ads_df = landing_steps.ads_schema_union(spark, data_dir)
    reference_ads = collect_sorted_rows(run_reference_sql(data_dir, "page_ads_explode"))
    for row, (*ad_key, ad_json) in zip(
        collect_sorted_rows(ads_df), reference_ads, strict=True
    ):
        raw_values = json.loads(row[-1]) | dict(zip(ads_df.columns[3:-1], row[3:-1]))
        expected_fields = {
            name: value
            for name, value in json.loads(ad_json).items()
            if value is not None
        }
        actual_fields = {
            name: (
                raw_value
                if isinstance(expected_fields[name], str)
                else json.loads(raw_value)
            )
            for name, raw_value in raw_values.items()
            if raw_value is not None
        }
        assert (list(row[:3]), actual_fields) == (ad_key, expected_fields)
