"""Tests for the CLI commands of each pipeline stage."""

import shlex
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from jobtide.cli import main
from jobtide.sources.serving_table import ServingTable
from jobtide.sources.topics import FolderTopic
from tests.support import (
    START_MS,
    ad,
    make_message,
    make_messages_df,
    page,
    make_pages_df,
    collect_sorted_rows,
)


def run(script: str, folder: str) -> None:
    for line in script.strip().splitlines():
        main([arg.replace("@", folder) for arg in shlex.split(line)])


def test_commands_run_pipeline_end_to_end(spark, folder):
    ads = [
        ad(1, min_salary=2e7, max_salary=4e7),
        ad(2),
        ad(3, list_time=START_MS - 10**9),
    ]
    make_pages_df(spark, [page(1, 1, ads)]).write.parquet(f"{folder}/pages")
    script = """
        land @/pages @/landing --chunk-size 2 --zone Asia/Bangkok
        ingest @/landing/chunks @/raw --zone Asia/Bangkok
        cleanse @/raw @/cleansed --progress @/progress
        migrate
        serve @/cleansed
        backfill @/raw
        expire --now 2024-01-12 --days 2
        sql 'SELECT list_id, salary_tier, timestamp_iso FROM job_postings' --output @/answer
        replay @/raw --output @/replayed
        drop
    """
    run(script, folder)
    result_df = spark.read.parquet(f"{folder}/answer")
    assert collect_sorted_rows(result_df) == [
        ("1", "Senior", START_MS),
        ("2", "Entry", START_MS),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/replayed"), "key_text"
    ) == [("1",), ("2",), ("3",)]


def test_commands_ingest_new_files_and_recover_malformed_ones(spark, tmp_path):
    # Synthetic chunks: one valid CSV, and one truncated CSV that has a JSON copy.
    files = {
        "jobs_1.csv": "ad_id\n1",
        "jobs_2.csv": 'ad_id\n"2',
        "jobs_2.json": '[{"ad_id":2}]',
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    script = """
        watch @/in @/raw --progress @/watching --now 2024-01-31
        recover @/in @/raw --now 2024-01-31
        validate @/raw @/cleansed @/quarantine --progress @/validating
        serve @/cleansed?maxFilesPerTrigger=4 --table @/serving
        compact --table @/serving --output @/sizes
    """
    run(script, str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/sizes")) == [
        (date(2024, 1, 31), 2, 0, 1)
    ]


def test_table_maintenance_preserves_files_written_by_another_process(spark, folder):
    timestamps = [None, 0, START_MS]
    messages = [make_message(0, {"timestamp_iso": ts}) for ts in timestamps]
    FolderTopic(f"{folder}/cleansed").publish(make_messages_df(spark, messages))
    serve_args = [
        "-m",
        "jobtide",
        "serve",
        f"{folder}/cleansed",
        "--table",
        f"{folder}/serving",
    ]
    subprocess.run(
        [sys.executable, *serve_args],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    original_files = set(Path(folder, "serving").rglob("*.parquet"))

    expected_by_command = {
        "compact": timestamps,
        "expire --now 2024-01-12": [START_MS],
        "migrate": [],
        "serve @/cleansed": timestamps,
    }
    for command, expected in expected_by_command.items():
        run(f"{command} --table @/serving", folder)
        ServingTable.in_folder(spark, f"{folder}/serving").close()
        table = ServingTable.in_folder(spark, f"{folder}/serving")
        for df in (table.read(), spark.table(table.name)):
            assert [
                ts for (ts,) in collect_sorted_rows(df, "timestamp_iso")
            ] == expected
    orphaned_dirs = {
        path.removeprefix("file:")
        for (path,) in collect_sorted_rows(table.leftovers(), "folder")
    }
    assert orphaned_dirs == {str(file.parent) for file in original_files}
    run("drop --table @/serving", folder)
    assert not ServingTable.in_folder(spark, f"{folder}/serving").exists()
    assert set(Path(folder, "serving").rglob("*.parquet")) == original_files


def test_queries_are_listed_and_run_by_name(spark, sample_dir, capsys):
    main(["queries"])
    assert "region_tier_summary" in capsys.readouterr().out
    main(["query", "region_tier_summary", sample_dir, "--show", "1"])
    assert "mean_salary" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "unknown", sample_dir])
