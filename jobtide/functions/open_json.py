"""Parse JSON objects with an unknown schema, preserving value types and number formatting.

Spark can read any object as a map of strings, but that conflates ``12`` with ``"12"`` and reformats
``200000407.0`` as ``2.00000407E8``. To avoid this, scalars are *marked* before parsing: the string
``"abc"`` becomes ``" abc"``, and a number that would be reformatted, such as ``1.50``, becomes
``"1.50"``. The parsers here return maps of marked keys to marked values, which ``kind`` and the
``as_*`` functions decode. If an object has duplicate keys, the first value is used.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from jobtide.functions.binding import let
from jobtide.functions.json_marks import (
    MARK_REPLACEMENTS,
    STRING_MARK,
    UP_TO_UNSAFE_NUMBER,
    mark_column,
)
from jobtide.functions.json_text import parse_document, quote

_OBJECT = MapType(StringType(), StringType())

# Matches a marked string or number; the other alternative's capture groups stay empty.
MARKED_SCALAR = r'(") ((?:[^"\\]++|\\.)*+")|"([^" ]*+)"'
_QUOTED_SURROGATES = r"(\\{4})|\\(\\uD[89AB]\w\w)\\(\\uD[C-F]\w\w)"


def parse_object(text: Column) -> Column:
    """Parse a single JSON object into a marked map; return null for any other input."""
    return parse_document(_mark_json(text), _OBJECT)


def parse_object_array(text: Column) -> Column:
    """Parse a single JSON array of objects into marked maps; return null for any other input."""
    return let(
        parse_document(_mark_json(text), ArrayType(_OBJECT)),
        lambda objects: F.when(F.forall(objects, F.isnotnull), objects),
    )


def mark_json_column(df: DataFrame, col_name: str) -> DataFrame:
    """Mark a column of large JSON documents up front, which is faster than during parsing."""
    binary_df = df.withColumn(col_name, F.col(col_name).cast("binary"))
    marked_df = binary_df.mapInArrow(partial(mark_column, col_name), binary_df.schema)
    return marked_df.withColumn(col_name, F.col(col_name).cast("string"))


def parse_objects_under(text: Column, name: str, has_marks: bool = False) -> Column:
    """Extract the objects from the array field ``name`` of a JSON document.

    Returns an empty array if there is no such array, and null unless the document is a single JSON
    object. An array containing only objects is parsed in one pass; anything else falls back to
    per-element parsing. Set ``has_marks`` if ``mark_json_column`` was already applied.
    """
    field, text = STRING_MARK + name, text if has_marks else _mark_json(text)

    def parse_with_element_type(element_type: DataType) -> Column:
        return parse_document(text, StructType().add(field, ArrayType(element_type)))

    def extract_objects(document: Column) -> Column:
        objects = F.filter(document[field], lambda item: item.startswith("{"))
        parsed = F.transform(objects, lambda item: F.from_json(item, _OBJECT))
        return F.when(document.isNotNull(), F.coalesce(parsed, F.array()))

    return F.coalesce(
        F.array_compact(parse_with_element_type(_OBJECT)[field]),
        let(parse_with_element_type(StringType()), extract_objects),
    )


def get_member(members: Column, name: str) -> Column:
    """Return the marked value for a key, or null if the member is missing or JSON null."""
    return F.try_element_at(members, F.lit(STRING_MARK + name))


def names(members: Column) -> Column:
    """Return an object's distinct marked keys in their original order."""
    return F.array_distinct(F.map_keys(members))


def mark_string(text: Column) -> Column:
    """Prefix a key or string value with the string marker."""
    return F.concat(F.lit(STRING_MARK), text)


def kind(value: Column) -> Column:
    """Return the JSON type of a marked value.

    One of null, string, integer, decimal (has a fraction or exponent), object, array or boolean.
    """
    return (
        F.when(value.isNull(), "null")
        .when(_is_string(value), "string")
        .when(
            _is_number(value),
            F.when(value.rlike("[.eE]"), "decimal").otherwise("integer"),
        )
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )


def profile_fields(members: Column) -> Column:
    """Return a (``field``, ``kind``) struct per member, plus a null entry for the object itself.

    Counting the entries gives both field frequencies and the object count in one pass.
    """

    def describe_fields(obj: Column) -> Column:
        return F.transform(
            names(obj),
            lambda name: F.struct(
                _strip_string_mark(name).alias("field"), kind(obj[name]).alias("kind")
            ),
        )

    object_sentinel = F.lit(None).cast("struct<field:string,kind:string>")
    return F.array_append(let(members, describe_fields), object_sentinel)


def as_text(value: Column) -> Column:
    """Decode to text: keys and strings unmarked, numbers verbatim, other values as compact JSON."""
    return F.when(_is_string(value), _strip_string_mark(value)).otherwise(
        _to_json_literal(value)
    )


def as_json(value: Column) -> Column:
    """Serialize a marked key or value to JSON."""
    return (
        F.when(value.isNull(), "null")
        .when(_is_string(value), quote(_strip_string_mark(value)))
        .otherwise(_to_json_literal(value))
    )


def as_number(value: Column, data_type: str) -> Column:
    """Cast a JSON number to ``data_type``; return null for non-numbers or if the cast fails."""
    return F.when(_is_number(value), value.try_cast(data_type))


def as_text_map(members: Column) -> Column:
    """Convert a marked object, already stored in a column, to a map of plain-text entries."""
    keys = names(members)
    values = F.transform(keys, lambda name: as_text(members[name]))
    return F.map_from_arrays(F.transform(keys, _strip_string_mark), values)


def object_as_json(members: Column) -> Column:
    """Serialize a marked object to compact JSON, preserving member order."""
    pairs = F.transform(
        F.map_entries(members),
        lambda entry: F.concat(
            as_json(entry["key"]), F.lit(":"), as_json(entry["value"])
        ),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def _mark_json(text: Column) -> Column:
    for old, new in MARK_REPLACEMENTS:
        text = F.replace(text, F.lit(old), F.lit(new))
    return F.regexp_replace(text, rf"\G{UP_TO_UNSAFE_NUMBER}", '$1"$2"')


def _is_string(value: Column) -> Column:
    return value.startswith(STRING_MARK)


def _is_number(value: Column) -> Column:
    """Check for a leading minus or digit; no other marked value starts in this ASCII range."""
    return (value >= "-") & (value < ":")


def _strip_string_mark(string: Column) -> Column:
    return F.substr(string, F.lit(2))


def _to_json_literal(value: Column) -> Column:
    unmarked = F.regexp_replace(
        _unescape_surrogate_pairs(value), MARKED_SCALAR, "$1$2$3"
    )
    return F.when(_is_number(value), value).otherwise(unmarked)


def _unescape_surrogate_pairs(nested: Column) -> Column:
    """Unescape the surrogate pairs that Spark escapes when it copies a nested value.

    The value is JSON-encoded, which adds a level of escaping. That level is removed for surrogate
    pairs only, so decoding the result restores the original characters.
    """
    literal = F.regexp_replace(F.to_json(F.array(nested)), _QUOTED_SURROGATES, "$1$2$3")
    return F.when(
        nested.contains("\\uD"), F.get_json_object(literal, "$[0]")
    ).otherwise(nested)
