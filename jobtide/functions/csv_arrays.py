"""Vectorized, per-file parsing of the CSV dialect defined in ``csv_text``.

Running a regex per cell and building a map per record costs several times as much as the rest of
ingestion combined.
"""

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from jobtide.functions.cells import MISSING_TOKENS
from jobtide.functions.chunk_text import encode_json_strings
from jobtide.functions.csv_text import BYTE_ORDER_MARK

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED = re.compile(rb'"(?<![^,\r\n]")(?:[^"]++|"")*+"?+')
_QUOTED_CONTENT = '(?:[^"]|"")*'


def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``content`` with a ``lines`` array of CSV records and a ``malformed`` flag.

    ``lines`` is null unless the content is valid UTF-8. A file is malformed if it is truncated
    inside quotes or has a record with more cells than the header.
    """
    for batch in batches:
        parsed = [_records(content.as_py()) for content in batch["content"]]
        lines = pa.chunked_array([lines for lines, _ in parsed], pa.list_(pa.string()))
        files = batch.drop_columns("content").append_column(
            "lines", lines.combine_chunks()
        )
        yield files.append_column(
            "malformed", pa.array([malformed for _, malformed in parsed], pa.bool_())
        )


def split_fields(
    named: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode ``rows`` and parse each using ``header``, converting missing values to null.

    Fields listed in ``named`` become columns. The rest go into a JSON object in ``others``.
    """
    for batch in batches:
        files = batch.drop_columns(["header", "rows"])
        for file_index, (header, rows) in enumerate(
            zip(batch["header"].to_pylist(), batch["rows"])
        ):
            if rows.is_valid and len(rows):
                file_metadata = files.take(np.full(len(rows), file_index))
                columns = [
                    *file_metadata.columns,
                    *_extract_fields(named, header, rows.values),
                ]
                yield pa.record_batch(columns, [*files.column_names, *named, "others"])


def _find_cell_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the end offset of each cell and the index of the last cell in each record."""
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(
        (data == ord(",")) | (data == ord("\n")) | (data == ord("\r"))
    )
    quote_offsets = [
        offset for match in _QUOTED.finditer(text) for offset in match.span()
    ]
    ends = ends[
        np.searchsorted(np.array(quote_offsets, np.intp), ends, side="right") & 1 == 0
    ]
    return ends, np.flatnonzero(data[ends] != ord(","))


def _split_at_offsets(text: bytes, ends: np.ndarray) -> pa.Array:
    """Split ``text`` on the single-byte delimiters at the offsets in ``ends``."""
    offsets = np.append(0, np.stack([ends, ends + 1], axis=1)).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        2 * len(ends), pa.py_buffer(offsets), pa.py_buffer(text)
    )
    return parts.take(np.arange(0, len(parts), 2))


def _records(content: bytes | None) -> tuple[pa.Array, bool]:
    if content is None or not _is_utf8(content):
        return pa.nulls(1, pa.list_(pa.string())), False
    text = content.removeprefix(BYTE_ORDER_MARK.encode()) + b"\n"
    ends, last_indices = _find_cell_boundaries(text)
    truncated = not len(ends) or ends[-1] != len(text) - 1
    if truncated:
        ends, last_indices = np.append(ends, len(text) - 1), np.append(
            last_indices, len(ends)
        )
    non_empty = np.diff(ends[last_indices], prepend=-1) > 1
    lines = _split_at_offsets(text, ends[last_indices]).filter(non_empty)
    cell_counts = np.diff(last_indices, prepend=-1)[non_empty]
    malformed = truncated or (cell_counts > cell_counts[:1]).any()
    return pa.ListArray.from_arrays([0, len(lines)], lines), bool(malformed)


def _is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True


def _extract_fields(
    named: tuple[str, ...], header: list[str], rows: pa.Array
) -> list[pa.Array]:
    joined_rows = pc.binary_join(pa.ListArray.from_arrays([0, len(rows)], rows), "\n")
    text = joined_rows[0].as_buffer().to_pybytes() + b"\n"
    ends, last_indices = _find_cell_boundaries(text)
    cells = _unquote_cells(_split_at_offsets(text, ends))
    first_indices = np.append(0, last_indices[:-1] + 1)
    is_missing = pc.is_in(cells, pa.array(["", *MISSING_TOKENS])).to_numpy(
        zero_copy_only=False
    )

    def take_columns(col_indices: list[int]) -> pa.Array:
        cell_indices = first_indices + np.array(col_indices, np.intp)[:, None]
        clamped_indices = np.minimum(cell_indices, last_indices)
        null_mask = (cell_indices > last_indices) | is_missing[clamped_indices]
        return cells.take(pa.array(clamped_indices.ravel(), mask=null_mask.ravel()))

    col_indices = {}
    for index, name in enumerate(header):
        col_indices.setdefault(name, index)
    values = take_columns([col_indices.pop(name, len(header)) for name in named])
    fields = [
        values.slice(start, len(rows)) for start in range(0, len(values), len(rows))
    ]
    return [
        *fields,
        _build_json_objects(
            list(col_indices), take_columns(list(col_indices.values())), len(rows)
        ),
    ]


def _unquote_cells(cells: pa.Array) -> pa.Array:
    is_quoted = pc.starts_with(cells, '"')
    quoted = cells.filter(is_quoted)
    if pc.all(
        pc.match_substring_regex(quoted, rf'\A"{_QUOTED_CONTENT}"\z'), min_count=0
    ).as_py():
        inner = pc.binary_slice(quoted.view(pa.binary()), 1, -1).view(pa.string())
        trailing = ""
    else:
        parts = pc.extract_regex(
            quoted, rf'(?s)\A"(?P<inside>{_QUOTED_CONTENT})"(?P<rest>.*)'
        )
        inner, trailing = parts.flatten()
    contents = pc.binary_join_element_wise(
        pc.replace_substring(inner, '""', '"'), trailing, ""
    )
    return pc.replace_with_mask(cells, is_quoted, contents)


def _build_json_objects(names: list[str], values: pa.Array, num_rows: int) -> pa.Array:
    """Build one JSON object per row from values in column-major order."""
    if not names:
        return pa.repeat("{}", num_rows)
    delimiters = pa.array(["{", *[","] * (len(names) - 1)])
    prefixes = pc.binary_join_element_wise(
        delimiters, encode_json_strings(pa.array(names)), ":", ""
    )
    parts = pa.concat_arrays([prefixes, encode_json_strings(values).fill_null("null")])
    indices = np.empty((num_rows, len(names), 2), np.intp)
    indices[..., 0] = np.arange(len(names))
    indices[..., 1] = len(names) + np.arange(len(values)).reshape(-1, num_rows).T
    offsets = np.arange(num_rows + 1) * 2 * len(names)
    unclosed = pc.binary_join(
        pa.ListArray.from_arrays(offsets, parts.take(indices.ravel())), ""
    )
    return pc.binary_join_element_wise(unclosed, "}", "")
