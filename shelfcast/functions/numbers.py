"""Column expressions for parsing numbers from strings and measuring their precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract,
    replace,
    rint,
    rtrim,
    trim,
    when,
)

from shelfcast.functions.missing import finite_or_null

# These patterns are stricter than Spark's cast, which also accepts '1d', 'nan' and hexadecimal.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?+[0-9]++"

MAX_DECIMAL_PLACES = 20
# Below this, scaling a double by a power of ten and rounding recovers its digits exactly.
EXACT_DIGITS_LIMIT = 1e15
# Every double at or above this magnitude is an integer.
INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def _match_or_null(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def _trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs.

    Tabs are replaced with spaces first because Spark trims spaces much faster than a character set.
    This is safe because a valid number contains neither.
    """
    return trim(replace(text, lit("\t"), lit(" ")))


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal, optionally padded with spaces or tabs. Return null for anything else."""
    # finite_or_null evaluates its argument twice, so keep the regex outside it. The cast ignores padding.
    is_decimal = _match_or_null(_trim_whitespace(text), DECIMAL_PATTERN).isNotNull()
    return when(is_decimal, finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit ASCII integer, optionally padded with spaces or tabs. Return null for anything else."""
    return _match_or_null(_trim_whitespace(text), INTEGER_PATTERN).try_cast("bigint")


def parse_hand_keyed(text: Column) -> Column:
    """Parse a manually entered number after trimming Unicode whitespace and then removing all commas.

    The remainder must be a finite ASCII decimal, so ' 1,204.5' parses to 1204.5 and '9kg' to null.
    """
    trimmed = regexp_extract(text, r"(?U)\A\s*+(\S*+)\s*+\z", 1)
    return finite_or_null(
        _match_or_null(replace(trimmed, lit(",")), DECIMAL_PATTERN).try_cast("double")
    )


def float32_rounding_error(number: Column) -> Column:
    """Return the absolute error from rounding a double to float32, or null if the input is not finite."""
    number = finite_or_null(number)
    return F.abs(number - number.cast("float").cast("double"))


def fits_float32(integer: Column) -> Column:
    """Return whether the integer is exactly representable as a float32. Null input returns true."""
    return integer.cast("float").try_cast("bigint").eqNullSafe(integer)


def decimal_places(number: Column) -> Column:
    """Count the decimal places in a double's shortest decimal representation, or return null if not finite.

    The value is rounded half up to 20 places and trailing zeros are ignored. Short decimals are
    detected arithmetically; only long ones are cast to string.
    """
    magnitude = F.abs(number)
    places = when(magnitude.isNull() | (magnitude >= float("inf")), None).when(
        magnitude >= INTEGRAL_DOUBLE_THRESHOLD, 0
    )
    for scale in range(MAX_DECIMAL_PLACES + 1):
        scaled = magnitude * 10.0**scale
        places = places.when(
            (scaled < EXACT_DIGITS_LIMIT) & (rint(scaled) / 10.0**scale == magnitude),
            scale,
        )
    # Add 1 so that very small fractions are not formatted in scientific notation.
    formatted = (magnitude.try_cast(f"decimal(38, {MAX_DECIMAL_PLACES})") % 1 + 1).cast(
        "string"
    )
    return places.otherwise(length(rtrim(formatted, lit("0"))) - len("1."))
