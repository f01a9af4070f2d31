"""Parse records from CSV and JSON chunk files.

The input has one row per file: ``folder_id``, ``file_name``, ``modified_at`` and ``content``. Each
file is parsed in the task that reads it, so differing headers need no shuffle or schema merge.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions import csv_arrays, csv_text, open_json
from jobtide.functions.binding import let
from jobtide.functions.json_text import decode_utf8
from jobtide.operators.frames import split_long_arrays, with_expensive_column
from jobtide.schemas import with_string_fields
from jobtide.sources.storage import materialize

OK = "ok"
MISSING = "missing"
EMPTY = "empty"
UNREADABLE = "unreadable"

_PREFIX = "jobs_"


def chunk_name(number: Column) -> Column:
    """Format a chunk number as ``jobs_001``, ``jobs_002`` and so on, with at least three digits."""
    return F.format_string(_PREFIX + "%03d", number)


def chunk_name_from_file() -> Column:
    """Return the ``file_name`` column without its extension."""
    return F.regexp_replace("file_name", r"\.[^.]*\z", "")


def is_chunk_file(extension: str) -> Column:
    """Check whether ``file_name`` matches ``jobs_*.<extension>`` (case-sensitive)."""
    return F.col("file_name").startswith(_PREFIX) & F.col("file_name").endswith(
        "." + extension
    )


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse each CSV chunk, replacing ``content`` with ``status``, ``header`` and ``rows``.

    ``status`` is missing, not_utf8, empty, malformed (an unterminated quote, or a record longer
    than the header) or ok. Only ok files have ``rows``, and ``records`` holds the row count. Cells
    remain quoted.
    """

    def parse_table(records: Column) -> Column:
        is_truncated = csv_text.ends_inside_quotes(F.try_element_at(records, F.lit(-1)))
        lines = F.transform(records, csv_text.split_cells)
        return F.struct(is_truncated.alias("cut_off"), lines.alias("lines"))

    content = F.col("content")
    lines = F.col("table.lines")
    parsed = let(csv_text.split_records(decode_utf8(content)), parse_table)
    has_extra_cells = F.exists(lines, lambda cells: F.size(cells) > F.size(lines[0]))
    status = _csv_status(
        content.isNull(), lines, F.col("table.cut_off") | has_extra_cells
    )
    tables = with_expensive_column(files.filter(is_chunk_file("csv")), "table", parsed)
    return _with_rows(tables, status, F.get(lines, 0), lines).drop("content", "table")


def split_csv_files(files: DataFrame) -> DataFrame:
    """Like ``parse_csv_files``, but use Arrow batches and keep each of the ``rows`` as one string.

    Unsplit rows are much faster to materialize. Use ``csv_fields`` to parse their cells.
    """
    csv_df = files.filter(is_chunk_file("csv")).withColumn(
        "absent", F.col("content").isNull()
    )
    schema = f"{csv_df.drop('content').schema.toDDL()}, lines ARRAY<STRING>, malformed BOOLEAN"
    split_df = csv_df.mapInArrow(csv_arrays.split_files, schema)
    lines = F.col("lines")
    status = _csv_status(F.col("absent"), lines, F.col("malformed"))
    header = csv_text.split_cells(F.get(lines, 0))
    return _with_rows(split_df, status, header, lines).drop(
        "absent", "lines", "malformed"
    )


def file_outcomes(parsed_files: DataFrame) -> DataFrame:
    """Return the ``status`` and number of ``records`` for each parsed CSV file."""
    return parsed_files.select("folder_id", "file_name", "status", "records")


def all_csv_records(files: DataFrame) -> DataFrame:
    """Parse chunk files into ``csv_records``, distributing oversized files across tasks."""
    return csv_records(in_slices(materialize(parse_csv_files(files)), "rows"))


def in_slices(stored: DataFrame, items: str, longest: int | None = None) -> DataFrame:
    """Split oversized ``items`` arrays of parsed, materialized files across multiple rows."""
    return split_long_arrays(stored, items, F.col("records"), longest=longest)


def csv_records(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed CSV files into one row per record, with ``cells`` keyed by column name.

    Missing trailing cells are null. For duplicate column names, the first occurrence is used.
    """
    names = F.array_distinct("header")
    positions = F.transform(
        names, lambda name: F.array_position("header", name).cast("int")
    )
    files = parsed_files.withColumns({"names": names, "places": positions})
    cells = F.transform(
        "places", lambda pos: csv_text.unquote(F.try_element_at("row", pos))
    )
    return files.withColumn("row", F.explode("rows")).select(
        "folder_id", "file_name", F.map_from_arrays("names", cells).alias("cells")
    )


def csv_fields(split: DataFrame, named: tuple[str, ...]) -> DataFrame:
    """Return the records of split CSV files with the ``named`` cells as columns, null if missing.

    ``others`` holds the remaining cells as one compact JSON object.
    """
    files = split.select("folder_id", "file_name", "header", "rows")
    schema = with_string_fields(files.drop("header", "rows").schema, [*named, "others"])
    return files.mapInArrow(partial(csv_arrays.split_fields, named), schema)


def parse_json_files(files: DataFrame) -> DataFrame:
    """Parse each JSON chunk, replacing ``content`` with ``objects`` and their count, ``records``.

    ``objects`` is null unless the file is one complete UTF-8 array of objects.
    """
    objects = open_json.parse_object_array(decode_utf8(F.col("content")))
    parsed_files = with_expensive_column(
        files.filter(is_chunk_file("json")), "objects", objects
    )
    return parsed_files.withColumn("records", _array_size_or_zero("objects")).drop(
        "content"
    )


def json_records(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed JSON files into one row per object, with CSV-equivalent ``cells``."""
    cells = open_json.as_text_map(F.col("object"))
    return parsed_files.withColumn("object", F.explode("objects")).select(
        "folder_id", "file_name", cells.alias("cells")
    )


def _csv_status(is_missing: Column, lines: Column, is_malformed: Column) -> Column:
    return (
        F.when(is_missing, MISSING)
        .when(lines.isNull(), "not_utf8")
        .when(F.size(lines) == 0, EMPTY)
        .when(is_malformed, "malformed")
        .otherwise(OK)
    )


def _with_rows(
    files: DataFrame, status: Column, header: Column, lines: Column
) -> DataFrame:
    rows = F.when(F.col("status") == OK, F.slice(lines, 2, F.size(lines)))
    return (
        files.withColumn("status", status)
        .withColumns({"header": F.transform(header, csv_text.unquote), "rows": rows})
        .withColumn("records", _array_size_or_zero("rows"))
    )


def _array_size_or_zero(items: str) -> Column:
    return F.zeroifnull(F.array_size(items)).cast("long")
