"""Column expressions for parsing a CSV line into RFC 4180 fields.

Spark's CSV reader silently repairs invalid quoting and assumes all files share one header. These
expressions are strict, so malformed lines can be quarantined instead of parsed incorrectly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Strings that spreadsheets and DataFrame libraries write for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_record(line: Column) -> Column:
    """Split a line into unquoted fields. Return an empty array for an empty line and null for invalid quoting."""
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    return (
        when(line == "", array().cast("array<string>"))
        .when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_RECORD), transform(quoted_fields, _unquote))
    )


def token_to_null(field: Column) -> Column:
    """Replace missing-value tokens with null. Other values are returned untrimmed."""
    return when(~field.isin(*MISSING_TOKENS), field)
