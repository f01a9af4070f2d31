"""Parse and format RFC 4180 CSV stored in a string column.

Spark's CSV reader applies one header to all files and reports errors per record. Each chunk file
has its own header and is accepted or rejected as a whole, so it is parsed here instead. As in most
readers, a quote is special only at the start of a cell, and backslash is not an escape character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_CELL_PREFIX = r'"(?:[^"]++|"")*+'
_CELL = rf'(?:{_QUOTED_CELL_PREFIX}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?!\A{BYTE_ORDER_MARK})(?=[^\r\n]){_CELL}(?:,{_CELL})*+"


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping the byte-order mark, line endings and blank lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first CSV record, or an empty string if there is none."""
    return F.regexp_extract(text, _RECORD, 0)


def split_cells(record: Column) -> Column:
    """Split a record into raw cells, preserving quotes. Use ``unquote`` to get their values."""
    matched = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    return F.when(record.contains('"'), matched).otherwise(F.split(record, ","))


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes."""
    unescaped = F.regexp_replace(F.substr(cell, F.lit(2)), '(?s)"(?:(")|(.*))', "$1$2")
    stripped = F.replace(cell, F.lit('"'))
    has_no_inner_quotes = F.octet_length(stripped) >= F.octet_length(cell) - 2
    return (
        F.when(~cell.startswith('"'), cell)
        .when(has_no_inner_quotes, stripped)
        .otherwise(unescaped)
    )


def ends_inside_quotes(record: Column) -> Column:
    """Check whether a record is truncated inside a quoted cell."""
    return record.rlike(rf"\A(?:{_CELL},)*+{_QUOTED_CELL_PREFIX}\z")


def format_record(cells: Column) -> Column:
    """Format an array of strings as a CSV record, writing nulls as empty cells."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike('[",\r\n]'), quoted).otherwise(cell)

    return F.array_join(F.transform(cells, quote_if_needed), ",", "")
