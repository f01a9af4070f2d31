"""Strict JSON decoding against a fixed schema, and small encoding helpers."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from jobtide.functions.binding import let

_CORRUPT_RECORD_FIELD = StructField("rejected", StringType())
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
}

# Random key, so that input documents cannot spoof it.
_SENTINEL = secrets.token_hex(8)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def parse_document(text: Column, schema: DataType) -> Column:
    """Parse ``text`` as exactly one valid JSON value of the schema's shape, or return null.

    A field of the wrong type becomes null without affecting the other fields.

    ``from_json`` ignores trailing content after the first value, so the input is wrapped as the
    first of two members of an envelope object. The envelope and its last member use a random
    sentinel key, so input that closes the envelope early cannot forge a valid one. ``from_json``
    also reports type mismatches and syntax errors the same way, so the few records flagged as
    corrupt are reparsed without a schema, where only syntax errors can fail.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"text":'), text, F.lit(f',"{_SENTINEL}":null}}}}')
    )
    envelope_schema = StructType(
        [StructField(_SENTINEL, MapType(StringType(), schema)), _CORRUPT_RECORD_FIELD]
    )
    valid_syntax = F.from_json(
        wrapped, StructType([_CORRUPT_RECORD_FIELD]), _STRICT_JSON_OPTIONS
    )["rejected"].isNull()

    def unwrap_value(parsed: Column) -> Column:
        members = parsed[_SENTINEL]
        is_single_value = F.map_keys(members) == F.lit(["text", _SENTINEL])
        return F.when(
            is_single_value,
            F.when(parsed["rejected"].isNull() | valid_syntax, members["text"]),
        )

    return let(
        F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap_value
    )


def quote(text: Column) -> Column:
    """Encode text as a JSON string literal without escaping non-ASCII characters."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def merge_objects(first: Column, second: Column) -> Column:
    """Merge two compact JSON objects whose values are all scalars."""
    inner = [
        F.substring(obj.cast("binary"), 2, F.octet_length(obj) - 2)
        for obj in (first, second)
    ]
    members = [F.nullif(part.cast("string"), F.lit("")) for part in inner]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
