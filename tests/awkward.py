"""Synthetic edge-case and deliberately malformed rows for the input tables."""

import math
from datetime import timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from jobtide.functions.times import DAY_MS, MINUTE_MS, epoch_ms
from jobtide.queries.period import LAST_WEEK, NEW_YEAR, NOW
from jobtide.schemas import POSTING_FIELDS
from tests.support import (
    INPUT_TABLES,
    START,
    START_MS,
    ad,
    make_arrow_table,
    make_chunk_file,
    make_message,
    page,
    salary_fields,
    make_posting,
)

FIRST_ID = 9_000_000_000
END_OF_9999_MS = 253_402_300_799_999


def write_tables(sample_dir: str, folder: str) -> None:
    """Write the sample tables to ``folder`` with the edge-case rows appended."""
    for table, rows in zip(
        INPUT_TABLES,
        (
            _edge_case_pages(),
            _edge_case_files(),
            _edge_case_messages(),
            _edge_case_postings(),
        ),
    ):
        sample = pq.read_table(table.path(sample_dir))
        edge_cases = (
            make_arrow_table(rows, table.schema)
            .select(sample.column_names)
            .cast(sample.schema)
        )
        pq.write_table(pa.concat_tables([sample, edge_cases]), table.path(folder))


def _edge_case_pages() -> list[dict]:
    edge_case_ads = [
        ad(
            1,
            subject='say "hi",\r\nthen 🔥 \\ leave:',
            company_name="",
            min_salary=13500000.5,
        ),
        ad(
            2, category="13010", list_time="1704844800000", region=":12", subject="true"
        ),
        ad(
            3,
            list_time=-1500,
            list_id=None,
            shift={"category": 1, "note": '"7:'},
            tags=[1.5, "x"],
        ),
        ad(
            4,
            list_time=END_OF_9999_MS + 1,
            timestamp_iso="own",
            Subject="upper",
            max_salary="NA",
        ),
        ad(1, list_time=1.5, subject="again on the same page"),
        ad(5, category=13020),
        {},
    ]
    return [
        page(FIRST_ID, -3, [*edge_case_ads, None, 7, '{"category": 13010}', [ad(6)]]),
        page(FIRST_ID, 2, '{"ads": []} and more'),
        page(FIRST_ID, 3, '{"ads": [1 2]}'),
        page(FIRST_ID, 4, '[{"ads": []}]'),
        page(FIRST_ID, 5, [], status=400),
        page(FIRST_ID, 600, [ad(7, category=13020)], status=399),
        page(FIRST_ID, 700, [ad(8)]),
        page(FIRST_ID, 800, [1, 2]),
        page(FIRST_ID, 2**31 - 1, [ad(9)]),
        page(FIRST_ID + 1, 1, [ad(1), ad(8), ad(9, subject="edited")]),
        page(FIRST_ID + 1, 2, '{"ads": {"ad_id": 1}}'),
        page(FIRST_ID + 2, 1, None, status=None),
    ]


def _edge_case_files() -> list[dict]:
    timestamps = [
        "2024-02-30",
        "2024-01-15T08:30:00.9999-03:30",
        "1969-12-31T23:59:59.9995",
        "08:30",
    ]
    ragged_csv = "list_id,timestamp_iso,min_salary,ad_id\r\n" + "".join(
        f"7.0,{timestamp},{salary}\r\n\r\n"
        for timestamp, salary in zip(timestamps, ["1e7", "inf", " 5", "-.5"])
    )
    companion_json = (
        '[{"list_id":200000407.0,"subject":"NA","min_salary":"1,000"},{"ad_id":1.0},{}]'
    )
    return [
        make_chunk_file(FIRST_ID, "jobs_.csv", ragged_csv),
        make_chunk_file(FIRST_ID, "jobs_.json", companion_json),
        make_chunk_file(FIRST_ID, "jobs_1.2.csv", "\ufeff\n\n"),
        make_chunk_file(FIRST_ID, "jobs_1.2.json", companion_json),
        make_chunk_file(FIRST_ID, "jobs_3.csv", '"ad_id", subject\n""\n"1",\\\n'),
        make_chunk_file(FIRST_ID, "jobs_3.json", "[{}, null]"),
        make_chunk_file(FIRST_ID, "jobs_4.csv", "ad_id"),
        make_chunk_file(FIRST_ID, "jobs_4.json", "[]"),
        make_chunk_file(FIRST_ID + 1, "jobs_5.json", '{"ad_id": 1}'),
        make_chunk_file(FIRST_ID + 1, "jobsX5.csv", "ad_id\n1\n"),
    ]


def _edge_case_messages() -> list[dict]:
    values = [
        '{"list_id": 77} trailing',
        "{'list_id': 77}",
        '\n {"list_id": 77, "min_salary": 9999999, "max_salary": 10000000, "timestamp_iso": -1}\t',
        {
            "list_id": 77.5,
            "subject": ["a", {"b": None}],
            "min_salary": "Infinity",
            "region": True,
        },
        {"list_id": "", "max_salary": {}, "timestamp_iso": 2**63},
        {
            "list_id": "77",
            "timestamp_iso": 2**63 - 1,
            "region": "12",
            **salary_fields(3e38),
        },
        {"list_id": "77", "timestamp_iso": 2**63 - 1, "subject": "later offset", "": 1},
        {"min_salary": None, "timestamp_iso": 7.0, "rejected": "x", "items": []},
        b'{"subject": "\xff"}',
        "\x0c",
    ]
    keys = [b"77", b"", b"77.0", b"\xff", b"77\n", b"77", b"None", None, b"077", b"77"]
    sent_times = [START + timedelta(minutes=50, microseconds=n) for n in (0, -1)] + [
        NEW_YEAR
    ]
    return [
        make_message(FIRST_ID + n, value, key, sent_times[n % 3])
        for n, (value, key) in enumerate(zip(values, keys))
    ]


def _edge_case_postings() -> list[dict]:
    cutoff = epoch_ms(LAST_WEEK)
    timestamps = [
        -(2**63),
        -1,
        0,
        cutoff - 1,
        cutoff,
        epoch_ms(NOW),
        END_OF_9999_MS,
        END_OF_9999_MS + 1,
    ]
    timestamps += [2**63 - 1, START_MS + 60 * MINUTE_MS - 7 * DAY_MS]
    salary_bounds = [
        (math.inf, 1),
        (-math.inf, math.inf),
        (math.nan, 3e7),
        (-0.0, 0),
        (3e7, 1e7),
    ]
    salary_bounds += [(9_999_999, 1e7), (1e-30, 1e-30), (1e8, 1e8), (-5, -5)]
    pay_updates = [(0, 1e7), (30, 1e7), (60, 2e7), (45, 3e7), (60, 4e7), (91, 1e7)]
    rows = [dict.fromkeys(POSTING_FIELDS), dict.fromkeys(POSTING_FIELDS[:6], "")]
    rows += [{"timestamp_iso": timestamp} for timestamp in timestamps]
    rows += [
        {"region": "odd", "min_salary": low, "max_salary": high}
        for low, high in salary_bounds
    ]
    rows += [{"received_at": received_at} for received_at in (NEW_YEAR, LAST_WEEK, NOW)]
    rows += [
        {"subject": "KẾ\u0301-TOÁN\n" + "ca  ĐÊM 🔥 " * 3000 + "tài xế", "ad_id": None}
    ] * 2
    rows += [
        {"region": "odd", "company_name": name} for name in ("\uff5e", "😀", "  ", "\t")
    ]
    rows += [
        {
            "ad_id": "007.00",
            "list_id": "1.5E1",
            "region": "1.25E1",
            "category": "1.0E18",
        }
    ]
    rows += [
        {
            "list_id": "77",
            "company_name": "Burst",
            "timestamp_iso": START_MS + minute * MINUTE_MS,
        }
        | salary_fields(pay)
        for minute, pay in pay_updates
    ]
    postings = [
        make_posting(record_no, **row) for record_no, row in zip(count(FIRST_ID), rows)
    ]
    return postings + postings[-3:]
