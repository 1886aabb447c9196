"""Declarative configuration for cleaning a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.labels import normalize_spellings, override_by_prefix
from shelfcast.functions.numbers import parse_hand_keyed
from shelfcast.operators.imputation import Imputer, ImputationStep
from shelfcast.operators.profiling import mark_missing
from shelfcast.sources.tables import ROW_ID, require_columns


@dataclass(frozen=True)
class LabelRule:
    """Rule that normalizes a label's spelling, then applies overrides by identifier prefix."""

    column: str
    spellings: Mapping[str, str]
    identifier: str
    overrides: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class CleaningRecipe:
    """A table's required columns, missing-value markers, imputation steps and label rules."""

    columns: tuple[str, ...]
    fills: Mapping[str, Sequence[ImputationStep]]
    zero_means_missing: tuple[str, ...] = ()
    labels: tuple[LabelRule, ...] = ()

    def mark_missing(self, table: DataFrame) -> DataFrame:
        """Check that the required columns exist and convert all missing values to null.

        The ``zero_means_missing`` columns must be numeric, so any that arrive as strings are parsed first.
        """
        require_columns(table, [ROW_ID, *self.columns])
        dtypes = dict(table.dtypes)
        parsed = {
            name: parse_hand_keyed(col(name))
            for name in self.zero_means_missing
            if dtypes[name] == "string"
        }
        return mark_missing(table.withColumns(parsed), self.zero_means_missing)

    def fit(self, table: DataFrame, folder: str | None = None) -> Imputer:
        """Fit an imputer on a raw table and save it in ``folder``."""
        return Imputer.fit(self.mark_missing(table), self.fills, folder)

    def relabel(self, table: DataFrame) -> DataFrame:
        """Apply the label rules. This runs after imputation, which uses the raw labels."""
        for rule in self.labels:
            normalized = normalize_spellings(col(rule.column), rule.spellings)
            table = table.withColumn(
                rule.column,
                override_by_prefix(normalized, col(rule.identifier), rule.overrides),
            )
        return table

    def repair(
        self, table: DataFrame, imputer: Imputer, key: str = ROW_ID
    ) -> DataFrame:
        """Impute a raw table with a fitted imputer, then apply the label rules. ``key`` must be unique."""
        return self.relabel(imputer.fill(self.mark_missing(table), key))
