"""Vectorized serialization of a chunk of ads to CSV and JSON.

Spark interprets higher-order array functions element by element. Doing that for every cell of every
ad costs more than the rest of the landing stage combined.
"""

import json
import re
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.csv_text import BYTE_ORDER_MARK
from jobtide.functions.open_json import MARKED_SCALAR, STRING_MARK
from jobtide.schemas import TIME_FIELD

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ESCAPES = {char: json.dumps(char)[1:-1] for char in '\\"\b\f\n\r\t'}
_ESCAPES |= {
    chr(code): f"\\u{code:04X}" for code in range(32) if chr(code) not in _ESCAPES
}
_ESCAPED_EMOJI = r"(\\\\)|\\uD[89AB]\w\w\\uD[C-F]\w\w"

# Delimiter and null sentinel. Neither byte occurs in valid UTF-8.
_BETWEEN, _NULL = b"\xff", b"\xfe"


def serialize_members(ad: Column) -> list[Column]:
    """Pack an ad's marked ``names`` and ``values`` into two binary columns for ``csv_and_json``."""
    delimiter, null_sentinel = (
        F.lit(marker).cast("string") for marker in (_BETWEEN, _NULL)
    )
    return [
        F.call_function("array_join", parts, delimiter, null_sentinel)
        .cast("binary")
        .alias(name)
        for name, parts in (("names", F.map_keys(ad)), ("values", F.map_values(ad)))
    ]


def csv_and_json(ads: pa.Table) -> pa.Table:
    """Serialize one chunk of timestamped ads to CSV and JSON.

    Returns one row per file, with ``crawl_id``, ``file_name`` and ``text`` columns.
    """
    values, grid = _dictionary_encode_ads(ads.sort_by("ad_no"))
    is_string = pc.starts_with(values, STRING_MARK)
    is_nested = pc.or_(pc.starts_with(values, "{"), pc.starts_with(values, "["))
    literals = _transform_masked(values, is_nested, _unmark_nested_values)
    texts = pc.if_else(is_string, pc.binary_replace_slice(values, 0, 1, ""), literals)

    needs_quotes = pc.match_substring_regex(texts, '[",\r\n]')
    cells = _transform_masked(
        texts, needs_quotes, lambda selected: _quote_strings(selected, {'"': '""'})
    ).fill_null("")
    csv_prefixes = ["\n", *[","] * (grid.shape[1] - 1)]
    csv_content = _serialize_grid(cells, grid, csv_prefixes, BYTE_ORDER_MARK, "")

    json_values = pc.if_else(is_string, encode_json_strings(texts), texts).fill_null(
        "null"
    )
    first_key, *other_keys = json_values.take(grid[0]).to_pylist()
    json_prefixes = [f"}},{{{first_key}:", *[f",{key}:" for key in other_keys]]
    json_content = _serialize_grid(
        json_values, grid[1:], json_prefixes, f"[{{{first_key}:", "}]"
    )

    file_names = [f"{ads['chunk'][0]}.{extension}" for extension in ("csv", "json")]
    files = {
        "file_name": file_names,
        "text": pa.concat_arrays([csv_content, json_content]),
    }
    return pa.table({"crawl_id": pa.repeat(ads["crawl_id"][0], 2), **files})


def encode_json_strings(texts: pa.Array) -> pa.Array:
    """Encode strings as JSON string literals, matching Spark's escaping."""
    return _quote_strings(texts, _ESCAPES)


def _dictionary_encode_ads(ads: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct marked keys and values, and a grid of their indices, header row first."""
    key_layouts = ads["names"].combine_chunks().dictionary_encode()
    keys = pc.split_pattern(key_layouts.dictionary, _BETWEEN)
    names = pa.concat_arrays(
        [keys.values.view(pa.string()), pa.array([STRING_MARK + TIME_FIELD])]
    )
    names = names.dictionary_encode()
    members = pa.ListArray.from_arrays(keys.offsets, names.indices).take(
        key_layouts.indices
    )
    field_values = pc.split_pattern(ads["values"].combine_chunks(), _BETWEEN).values
    timestamps = pc.binary_join_element_wise(
        STRING_MARK, ads[TIME_FIELD].combine_chunks(), ""
    )
    parts = names.dictionary, timestamps, field_values, pa.array([_NULL])
    values = pa.concat_arrays([part.view(pa.binary()) for part in parts])

    num_rows = len(ads)
    num_cols = len(names.dictionary)
    col_indices = members.values.to_numpy()
    flat_indices = (
        np.repeat(np.arange(num_rows) * num_cols, np.diff(members.offsets))
        + col_indices
    )
    grid = np.full(num_rows * num_cols, len(values) - 1)
    np.minimum.at(
        grid, flat_indices, num_cols + num_rows + np.arange(len(flat_indices))
    )
    grid[names.indices[-1].as_py() :: num_cols] = num_cols + np.arange(num_rows)
    encoded = values.dictionary_encode(null_encoding="encode")
    indices = encoded.indices.to_numpy().take(np.append(np.arange(num_cols), grid))
    dictionary = pc.if_else(
        pc.equal(encoded.dictionary, _NULL), None, encoded.dictionary
    )
    return dictionary.cast(pa.string()), indices.reshape(-1, num_cols)


def _transform_masked(
    texts: pa.Array, mask: pa.Array, transform: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    selected = texts.filter(mask)
    return (
        pc.replace_with_mask(texts, mask, transform(selected))
        if len(selected)
        else texts
    )


def _unmark_nested_values(nested: pa.Array) -> pa.Array:
    def unmark(value: str) -> str:
        value = re.sub(
            _ESCAPED_EMOJI, lambda match: match[1] or json.loads(f'"{match[0]}"'), value
        )
        return re.sub(MARKED_SCALAR, r"\1\2\3", value)

    return pa.array([unmark(value) for value in nested.to_pylist()], pa.string())


def _quote_strings(texts: pa.Array, escapes: dict[str, str]) -> pa.Array:
    all_bytes = texts.buffers()[2].to_pybytes()
    for char, escaped in escapes.items():
        if ord(char) in all_bytes:
            texts = pc.replace_substring(texts, char, escaped)
    return pc.binary_join_element_wise('"', texts, '"', "")


def _serialize_grid(
    cells: pa.Array,
    grid: np.ndarray,
    prefixes: list[str],
    first_prefix: str,
    suffix: str,
) -> pa.Array:
    """Concatenate the grid's cells with per-column prefixes; the first uses ``first_prefix``."""
    parts = pa.concat_arrays(
        [cells, pa.array([*prefixes, first_prefix, suffix], pa.string())]
    )
    prefix_indices = np.broadcast_to(len(cells) + np.arange(len(prefixes)), grid.shape)
    indices = np.append(np.stack([prefix_indices, grid], axis=-1), len(parts) - 1)
    indices[0] = len(parts) - 2
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(indices)], parts.take(indices)), ""
    )
