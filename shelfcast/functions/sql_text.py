"""SQL string builders for expressions over hundreds of columns.

Parsing one long SQL expression is much faster than building it through individual Column API calls.
"""

from collections.abc import Iterable


def quote_identifier(column_name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + column_name.replace("`", "``") + "`"


def double_array_sql(column_names: Iterable[str]) -> str:
    """Return SQL that combines the columns into an array of doubles."""
    return "array({})".format(
        ", ".join(f"double({quote_identifier(name)})" for name in column_names)
    )


def double_literal(value: float) -> str:
    """Return a SQL double literal that round-trips exactly."""
    return f"double('{float(value)!r}')"
