"""Column expressions for normalizing category labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


def normalize_spellings(label: Column, spellings: Mapping[str, str]) -> Column:
    """Map exact, case-sensitive matches to their canonical spelling. Other values are unchanged."""
    return coalesce(
        *(
            when(label == variant, canonical)
            for variant, canonical in spellings.items()
        ),
        label
    )


def override_by_prefix(
    label: Column, identifier: Column, overrides: Mapping[str, str]
) -> Column:
    """Override the label, even if null, when the identifier starts with a prefix in ``overrides``."""
    return coalesce(
        *(
            when(identifier.startswith(prefix), value)
            for prefix, value in overrides.items()
        ),
        label
    )
