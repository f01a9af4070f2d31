"""Tests for landing crawled pages as chunk files."""

import csv
import io
import json
from datetime import datetime
from pathlib import Path

import pytest

from jobtide.flow import run_pipeline
from jobtide.plans.changed_ads import ChangedAds
from jobtide.plans.landing import Landing, land_pages, page_layout, read_landed_ads
from jobtide.plans.pages import explode_ads, flatten_ads
from jobtide.sources.batch_tables import KeyedTable
from jobtide.sources.chunk_folders import ChunkFolder
from jobtide.sources.storage import materialize
from tests.support import (
    ad,
    make_df,
    page,
    make_pages_df,
    get_executed_plan,
    collect_sorted_rows,
    run_and_count_jobs,
)


def read_landed_bytes(chunk_folder: str, crawl_id: int, file_name: str) -> bytes:
    (part_file,) = Path(
        chunk_folder, f"crawl_id={crawl_id}", f"file_name={file_name}"
    ).glob("part-*")
    return part_file.read_bytes()


def test_chunks_respect_page_order_end_of_crawl_and_budget(spark, folder):
    pages = [
        page(1, 900, [ad(5), ad(6), ad(7)]),
        page(1, 1, [ad(1), ad(99, category=13020), ad(2)]),
        page(1, 2, [ad(98)], status=500),
        page(1, 3, "<html>"),
        page(1, 300, [ad(3), ad(4)]),
        page(2, 1, [ad(1), ad(1)]),
        page(2, 2, []),
        page(2, 999, [ad(3)]),
        page(3, 1, None, status=None),
    ]
    report = land_pages(
        make_pages_df(spark, pages), f"{folder}/a/b", Landing(budget=5, chunk_size=2)
    )

    expected_chunks = {(1, 1): [1, 2], (1, 2): [3, 4], (1, 3): [5], (2, 1): [1, 1]}
    for (crawl_id, chunk_no), ad_ids in expected_chunks.items():
        file_name = f"jobs_00{chunk_no}.json"
        written_ads = json.loads(
            read_landed_bytes(report.chunk_folder.path, crawl_id, file_name)
        )
        assert [record["ad_id"] for record in written_ads] == ad_ids
    assert (
        report.file_count
        == len(list(Path(report.chunk_folder.path).rglob("part-*")))
        == 8
    )
    assert collect_sorted_rows(report.files) == [
        (crawl_id, f"jobs_00{chunk_no}.{extension}", len(ad_ids))
        for (crawl_id, chunk_no), ad_ids in expected_chunks.items()
        for extension in ("csv", "json")
    ]
    assert collect_sorted_rows(report.skipped_pages) == [
        (1, 2, 500, "error_status"),
        (1, 3, 200, "bad_body"),
        (3, 1, None, "no_response"),
    ]


def test_json_and_csv_chunks_preserve_all_fields(spark, folder):
    ads = [
        {
            "category": 7,
            "subject": ' Cần "gấp",\r\n🔥 \\ ',
            "pay": 13500000.0,
            "list_time": 1999,
        },
        {
            "category": "7",
            "shift": {"from": 7.5, "note": "đêm 🌙"},
            "a.b,c": True,
            "subject": None,
        },
        {"category": 7.0, "timestamp_iso": "overwritten", "subject": "", "pay": "12"},
    ]
    config = Landing(category="7", zone="Asia/Bangkok", now=datetime(2024, 1, 31))
    report = land_pages(
        make_pages_df(spark, [page(1, 1, ads)]), f"{folder}/out", config
    )

    header = [
        "category",
        "subject",
        "pay",
        "list_time",
        "shift",
        "a.b,c",
        "timestamp_iso",
    ]
    timestamps = ["1970-01-01T07:00:01", "2024-01-31T07:00:00", "2024-01-31T07:00:00"]
    expected_records = [
        dict.fromkeys(header) | record | {"timestamp_iso": ts}
        for record, ts in zip(ads, timestamps)
    ]
    expected_json = json.dumps(
        expected_records, ensure_ascii=False, separators=(",", ":")
    )
    assert (
        read_landed_bytes(report.chunk_folder.path, 1, "jobs_001.json").decode()
        == expected_json + "\n"
    )

    csv_bytes = read_landed_bytes(report.chunk_folder.path, 1, "jobs_001.csv")
    assert csv_bytes.startswith(b"\xef\xbb\xbfcategory,")
    assert list(csv.reader(io.StringIO(csv_bytes.decode("utf-8-sig"), newline=""))) == [
        header,
        ["7", ads[0]["subject"], "13500000.0", "1999", "", "", timestamps[0]],
        ["7", "", "", "", '{"from":7.5,"note":"đêm 🌙"}', "true", timestamps[1]],
        ["7.0", "", "12", "", "", "", timestamps[2]],
    ]


def test_pipeline_raises_when_landed_file_is_missing_on_read(
    spark, folder, monkeypatch
):
    original_read = ChunkFolder.read
    second_chunk_filter = "file_name = 'jobs_002.csv'"
    monkeypatch.setattr(
        ChunkFolder,
        "read",
        lambda self: original_read(self).filter(second_chunk_filter),
    )
    with pytest.raises(OSError, match="only 1 of 2"):
        run_pipeline(
            make_pages_df(spark, [page(1, 1, [ad(1), ad(2)])]),
            folder,
            Landing(chunk_size=1),
        )


def test_pipeline_returns_empty_table_when_no_page_has_ads(spark, folder):
    pages_df = make_pages_df(spark, [page(1, 1, None), page(1, 2, [])])
    assert collect_sorted_rows(run_pipeline(pages_df, folder).read()) == []


def test_edge_case_field_names_and_values_are_preserved(spark, folder):
    nested_json = r'{"\\":["\\uD83D\\🔥\"",-0,1e3," "]}'
    json_members = (
        rf'"category":13010,"\"\n":"\u001F\t\\\" ","":{nested_json},"n":{"9" * 30}'
    )
    pages_df = make_pages_df(
        spark, [page(1, 1, f'{{"ads":[{{{json_members},"n":2}}]}}')]
    )
    report = land_pages(
        pages_df, f"{folder}/a b%20", Landing(now=datetime(2024, 1, 31))
    )
    path = report.chunk_folder.path
    timestamp = "2024-01-31T00:00:00"
    json_text = read_landed_bytes(path, 1, "jobs_001.json").decode()
    assert json_text == f'[{{{json_members},"timestamp_iso":"{timestamp}"}}]\n'
    csv_text = read_landed_bytes(path, 1, "jobs_001.csv").decode("utf-8-sig")
    assert list(csv.reader(io.StringIO(csv_text, newline=""))) == [
        ["category", '"\n', "", "n", "timestamp_iso"],
        ["13010", '\x1f\t\\" ', nested_json, "9" * 30, timestamp],
    ]


def test_chunk_write_is_atomic(spark, folder):
    failing_expr = "if(id < 3, 'a', raise_error('made-up failure')) AS text"
    files_df = spark.range(4).selectExpr(
        "id AS crawl_id", "'jobs_001.csv' AS file_name", failing_expr
    )
    with pytest.raises(Exception, match="made-up failure"):
        ChunkFolder(spark, f"{folder}/chunks").write(files_df)
    assert not Path(folder, "chunks").exists()
    ChunkFolder(spark, f"{folder}/chunks").write(files_df.filter("crawl_id < 3"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        ChunkFolder(spark, f"{folder}/chunks").write(files_df)
    assert (
        collect_sorted_rows(ChunkFolder(spark, f"{folder}/chunks").read(), "content")
        == [(b"a\n",)] * 3
    )


def test_chunk_size_must_be_positive():
    with pytest.raises(ValueError):
        Landing(chunk_size=0)


def test_flattened_schema_is_independent_of_field_count(spark):
    schemas = set()
    for field_count in (10, 252):
        wide_ad = {f"field{n}": n for n in range(field_count)} | {
            "list_id": 7,
            "LIST_ID": 8,
            "page": 9,
        }
        ads_df = flatten_ads(explode_ads(make_pages_df(spark, [page(1, 1, [wide_ad])])))
        schemas.add(ads_df.schema.toDDL())
        expected_fields = {name: str(value) for name, value in wide_ad.items()}
        assert ads_df.select("page", "list_id", "subject", "fields").first() == (
            1,
            "7",
            None,
            expected_fields,
        )
    assert len(schemas) == 1


@pytest.mark.parametrize("damage", [b"made-up damage", b"", None])
def test_read_landed_ads_raises_on_corrupt_or_missing_json(spark, folder, damage):
    pages_df = make_pages_df(spark, [page(1, 1, [ad(1), ad(2)])])
    report = land_pages(pages_df, f"{folder}/out", Landing(chunk_size=1))
    (part_file,) = Path(report.chunk_folder.path).glob(
        "*/file_name=jobs_002.json/part-*"
    )
    part_file.unlink() if damage is None else part_file.write_bytes(damage)
    with pytest.raises(Exception, match="only 3 of 4|FAILED_READ_FILE"):
        read_landed_ads(report, 1).collect()


def test_read_landed_ads_skips_csv_contents_but_detects_empty_file(spark, folder):
    report = land_pages(
        make_pages_df(spark, [page(1, 1, [ad(1), ad(2)])]), f"{folder}/out"
    )
    (part_file,) = Path(report.chunk_folder.path).glob(
        "*/file_name=jobs_001.csv/part-*"
    )
    # Corrupt the file so that any attempt to read it fails checksum validation.
    part_file.write_bytes(b"made-up damage")
    assert collect_sorted_rows(read_landed_ads(report, 1_000), "ad_no") == [(1,), (2,)]
    assert run_and_count_jobs(spark, report.chunk_folder.count) == (2, 0)
    part_file.write_bytes(b"")
    with pytest.raises(OSError, match="only 1 of 2"):
        read_landed_ads(report, 1_000)


def test_page_layout_scans_input_once(spark):
    page_counts = [
        (1, -1, 2, False),
        (1, 5, 1, False),
        (1, 5, 1, False),
        (1, 300, 4, False),
    ]
    page_counts += [
        (1, 6, None, None),
        (1, None, 9, False),
        (None, 1, 9, False),
        (2, 1, 0, True),
    ]
    page_counts_df = make_df(
        spark, page_counts, "crawl_id INT, page INT, n_ads INT, ends_crawl BOOLEAN"
    )
    layout_df = page_layout(materialize(page_counts_df), budget=5)
    assert sorted(layout_df.collect()) == [
        (1, -1, 0, 2),
        (1, 5, 2, 1),
        (1, 5, 3, 1),
        (1, 300, 4, 1),
    ]
    assert (
        get_executed_plan(layout_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    ("pages", "ads", "skipped"),
    [
        ([], 0, 0),
        ([page(1, 1, None), page(1, 2, [ad(1)], status=None)], 0, 2),
        ([page(1, 1, [])], 0, 0),
        ([page(1, 1, [ad(1), ad(2)]), page(1, 2, None)] * 2, 8, 2),
    ],
)
def test_report_totals_match_for_empty_invalid_and_duplicate_pages(
    spark, folder, pages, ads, skipped
):
    report = land_pages(make_pages_df(spark, pages), f"{folder}/out")
    assert report.file_count == report.files.count() == 2 * bool(ads)
    assert 2 * report.ad_count == sum(
        row_count for (row_count,) in collect_sorted_rows(report.files, "n_rows")
    )
    assert read_landed_ads(report, 1_000).count() == ads
    assert report.skipped_pages.count() == skipped


def test_change_detection_handles_overlapping_runs_and_failed_upsert(
    spark, folder, monkeypatch
):
    crawls = [
        page(
            1,
            1,
            [
                ad(1, subject="a"),
                ad(1, subject="later on the page"),
                ad(2),
                {"ad_id": 3},
            ],
        ),
        page(2, 1, [ad(1, subject="b", note=[1.5])]),
        page(3, 1, [ad(1, subject="b"), ad(2, subject=None, region=5)]),
        page(9000, 1, [ad(1, subject="a"), ad(4)]),
    ]
    changes = ChangedAds(spark, folder)
    changes.land(make_pages_df(spark, crawls[:2]), "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        changes.land(make_pages_df(spark, crawls), "second")
    changes.land(make_pages_df(spark, crawls), "second")

    change_rows = collect_sorted_rows(
        changes.read(), "crawl_id", "list_id", "change_type", "ad"
    )
    assert [row[:3] for row in change_rows] == [
        (1, "1", "new"),
        (1, "2", "new"),
        (2, "1", "changed"),
        (9000, "1", "changed"),
        (9000, "4", "new"),
    ]
    assert json.loads(change_rows[2][3]) == ad(1, subject="b", note=[1.5])
