"""Test CSV handling against Python's csv module, using synthetic and often malformed files."""

import csv
import io
import random
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobtide.functions import csv_text
from jobtide.plans import chunks, ingest
from tests.support import (
    make_chunk_file,
    evaluate_column_function,
    make_chunk_files_df,
    collect_sorted_rows,
)


def reference_parse_csv(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def plain_status(text: str) -> str:
    records = reference_parse_csv(text)
    if not records:
        return "empty"
    has_unclosed_quote = reference_parse_csv(text + "\nend")[-1] != ["end"]
    return (
        "malformed"
        if has_unclosed_quote or max(map(len, records)) > len(records[0])
        else "ok"
    )


def test_parsing_random_files_matches_python_csv_reader(spark):
    rng = random.Random(2)
    tokens = ["a", "ầ", ",", ",", '"', '""', "\n", "\r\n", " ", "\\"]
    texts = [
        rng.choice(["", "x,y,z\n", "x,y,x,w\r\n"])
        + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(3000)
    ]
    prefixes = ["", csv_text.BYTE_ORDER_MARK]
    files = [
        make_chunk_file(n, "jobs_1.csv", prefixes[n % 2] + text)
        for n, text in enumerate(texts)
    ]
    parsed_df = chunks.parse_csv_files(make_chunk_files_df(spark, files))
    assert collect_sorted_rows(parsed_df, "folder_id", "status") == list(
        enumerate(map(plain_status, texts))
    )

    expected = []
    for folder_id, text in enumerate(texts):
        if plain_status(text) == "ok":
            header, *records = reference_parse_csv(text)
            padded = [record + [None] * len(header) for record in records]
            expected += [
                (folder_id, {n: cells[header.index(n)] for n in header})
                for cells in padded
            ]
    assert [
        (row.folder_id, row.cells) for row in chunks.csv_records(parsed_df).collect()
    ] == expected


def test_reports_unreadable_files_and_ignores_nonmatching_names(spark):
    contents = [None, "a\n1".encode("utf-16"), b"", "a\n"]
    files = [
        make_chunk_file(n, "jobs_1.csv", content) for n, content in enumerate(contents)
    ]
    files += [
        make_chunk_file(9, name, "a\n1")
        for name in ("JOBS_1.CSV", "jobs_1.csv.bak", "jobs1.csv")
    ]
    outcomes_df = chunks.file_outcomes(
        chunks.parse_csv_files(make_chunk_files_df(spark, files))
    )
    assert collect_sorted_rows(outcomes_df, "folder_id", "status", "records") == [
        (0, "missing", 0),
        (1, "not_utf8", 0),
        (2, "empty", 0),
        (3, "ok", 0),
    ]


def test_multi_megabyte_cell_is_not_truncated(spark):
    cell = 'he said "no",\n' * 200_000
    text = 'subject\n"' + cell.replace('"', '""') + '"'
    parsed_df = chunks.parse_csv_files(
        make_chunk_files_df(spark, [make_chunk_file(1, "jobs_1.csv", text)])
    )
    assert chunks.csv_records(parsed_df).first().cells == {"subject": cell}


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.none() | st.text('a,"\r\n \\'), min_size=2, max_size=4), min_size=20
    )
)
def test_formatted_records_round_trip(spark, records):
    lines = evaluate_column_function(
        spark, csv_text.format_record, records, "array<string>"
    )
    assert reference_parse_csv("\n".join(lines)) == [
        [cell or "" for cell in row] for row in records
    ]


def test_cells_with_few_or_no_quotes_match_python_csv_reader(spark):
    def parse_cells(record):
        return F.transform(csv_text.split_cells(record), csv_text.unquote)

    records = [
        ",",
        "a,,",
        ",đêm 🌙, b",
        '"",a"b"',
        '"a,b"c,"""",""""""',
        '"a""b","a"b"c"',
    ]
    assert evaluate_column_function(spark, parse_cells, records) == list(
        csv.reader(records)
    )


def test_batch_and_row_parsing_produce_same_outcomes_and_message_bytes(spark):
    rng, now = random.Random(3), datetime(2024, 1, 31)
    tokens = ["a", "ầ🌙", *",,,", '"', '""', "\n", "\r", "\\", "\x1f", "}"]
    tokens += ["NA", "7.0", "2024-01-15"]
    headers = ["", "\ufeff", "list_id,x,min_salary\n"]
    headers += ['\ufeff"x""",timestamp_iso,,"x""",region\r\n']
    contents = [
        None,
        b"\xff",
        b"a\n\xed\xa0\x80",
        'a\n"' + 'x"",\n' * 100_000 + '"',
    ] + [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(2000)
    ]
    files_df = make_chunk_files_df(
        spark,
        [make_chunk_file(n, "jobs_1.csv", text) for n, text in enumerate(contents)],
    )
    split_df = chunks.split_csv_files(files_df)
    parsed_df = chunks.parse_csv_files(files_df)
    assert collect_sorted_rows(chunks.file_outcomes(split_df)) == collect_sorted_rows(
        chunks.file_outcomes(parsed_df)
    )

    def collect_messages(messages_df):
        return collect_sorted_rows(
            messages_df, "headers.folder_id", "msg_key", "msg_value"
        )

    expected = collect_messages(
        ingest.to_messages(chunks.csv_records(parsed_df), now=now)
    )
    assert collect_messages(ingest.csv_messages(split_df, now=now)) == expected != []
