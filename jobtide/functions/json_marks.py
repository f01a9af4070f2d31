"""Type markers used by ``open_json``, and helpers to apply them to large documents in batches.

Spark's built-in string replacements take longer than parsing the document itself.
"""

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRING_MARK = " "

# Once escaped quotes are rewritten as Unicode escapes, the marker can safely follow every quote:
# outside a string it is just whitespace.
MARK_REPLACEMENTS = (("\\\\", "\\u005c"), ('\\"', "\\u0022"), ('"', '"' + STRING_MARK))

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_PLAIN_INTEGER = r"(?:-?[1-9]\d{0,17}+|0)(?![\d.eE])"
UP_TO_UNSAFE_NUMBER = rf'((?:"[^"]*"|[^"\d-]+|{_PLAIN_INTEGER})*+)({_NUMBER})(?!\s*+:)'

_HAS_UNSAFE_NUMBER = r'\A(?:"[^"]*"|[^"])*(?:\d[.eE]|-0|\d{19})'
_NEXT_UNSAFE_NUMBER = re.compile(UP_TO_UNSAFE_NUMBER.encode())


def mark_column(
    name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add type markers to the JSON documents in a binary column."""
    for batch in batches:
        texts = pa.array(
            [_mark_strings(text.as_py()) for text in batch[name]], pa.binary()
        )
        has_unsafe_number = pc.match_substring_regex(texts, _HAS_UNSAFE_NUMBER)
        quoted = [
            _quote_unsafe_numbers(text.as_py())
            for text in texts.filter(has_unsafe_number)
        ]
        texts = pc.replace_with_mask(
            texts, has_unsafe_number, pa.array(quoted, pa.binary())
        )
        yield batch.set_column(batch.column_names.index(name), name, texts)


def _mark_strings(text: bytes | None) -> bytes | None:
    for old, new in MARK_REPLACEMENTS:
        text = text and text.replace(old.encode(), new.encode())
    return text


def _quote_unsafe_numbers(text: bytes) -> bytes:
    parts, offset = [], 0
    while match := _NEXT_UNSAFE_NUMBER.match(text, offset):
        parts += match.groups()
        offset = match.end()
    return b'"'.join([*parts, text[offset:]])
