"""Parse raw cell text into values and repair IDs that were coerced to floats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.binding import let

# Tokens treated as null, in addition to the empty string.
MISSING_TOKENS = ("NA", "N/A", "NaN", "null", "None")

_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_FLOAT_TEXT = r"\A\d++\.\d++(?:E\d++)?\z"
_MAX_CODE_DIGITS = 18


def missing_to_null(cell: Column) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    return F.when(~cell.isin("", *MISSING_TOKENS), cell)


def strip_float_suffix(code: Column) -> Column:
    """Strip a trailing ``.0``, which dataframe tools add when an integer column has any nulls."""
    return F.when(code.endswith(".0"), F.left(code, F.length(code) - 2)).otherwise(code)


def parse_number(cell: Column) -> Column:
    """Parse a finite decimal number without thousands separators as a double; null if invalid."""
    number = cell.try_cast("double")
    return F.when(cell.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def normalize_float_code(code: Column) -> Column:
    """Convert a float-formatted integer below 10^18 to plain digits; return null otherwise.

    ``12.0`` becomes ``12`` and ``2.0001234E8`` becomes ``200012340``. The decimal point is shifted
    in the string because a cast would lose precision and could round a fraction to an integer.
    """

    def to_digits(parts: Column) -> Column:
        digits = F.ltrim(F.concat(parts[0], parts[1]), F.lit("0"))
        significant = F.rtrim(digits, F.lit("0"))
        exponent = F.zeroifnull(F.get(parts, 2).try_cast("double"))
        width = F.length(digits) - F.length(parts[1]) + exponent
        is_integer = width.between(F.length(significant), _MAX_CODE_DIGITS)
        padded = F.rpad(significant, width.try_cast("int"), "0")
        return F.when(digits == "", "0").when(is_integer, padded)

    return F.when(
        code.contains(".") & code.rlike(_FLOAT_TEXT),
        let(F.split(code, "[.E]"), to_digits),
    )


def repair_code(code: Column) -> Column:
    """Convert a float-formatted ID or code to plain digits, leaving other values unchanged."""
    return F.coalesce(normalize_float_code(code), code)
