"""Impute missing values from group statistics.

A column is imputed in steps. A step fits one statistic at one or more levels, all from the same
state of the column, and a null takes its value from the first level with a matching group.
Later steps treat previously imputed values as observed. Non-null values never change, and no
rows are added or dropped.

Fitted statistics are stored as tables and joined back rather than collected to the driver, so
they scale with the data and can be applied to other tables later.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from shelfcast.concurrency import map_jobs
from shelfcast.operators import group_values
from shelfcast.operators.group_values import (
    LEVEL,
    VALUE,
    GroupingLevel,
    count_combinations,
    key_columns,
)
from shelfcast.operators.lookups import (
    Lookup,
    TableSize,
    build_lookups_by_part,
    write_and_measure,
)
from shelfcast.sources.files import read_json, write_json
from shelfcast.sources.scratch import materialize, new_scratch_path
from shelfcast.sources.tables import ROW_ID, require_columns

GIVEN, MISSING = "given", "missing"
STEPS_FILE = "steps.json"

STATISTICS = {
    "mode": group_values.modes,
    "first": group_values.first_values,
    "unanimous": group_values.unanimous_values,
    "median": group_values.medians,
    "approximate_median": group_values.approximate_medians,
}
# Statistics that can be computed from pre-aggregated counts of each key and value combination.
FROM_COUNTS = ("mode", "unanimous")


def source_column(column: str) -> str:
    """Return the name of the column that records each value's source: 'given', 'missing' or a level name."""
    return f"{column}_source"


@dataclass(frozen=True)
class ImputationStep:
    """A statistic and its levels, in fallback order. ``stage`` groups steps in reports."""

    statistic: str
    levels: tuple[GroupingLevel, ...]
    stage: int = 2

    def __post_init__(self):
        if self.statistic not in STATISTICS:
            raise ValueError(
                f"Unknown statistic {self.statistic!r}; use one of {', '.join(STATISTICS)}"
            )


@dataclass(frozen=True)
class FittedStep:
    """A step, its materialized table of fill values, and the size of each level in that table.

    ``counts`` holds the pre-aggregated input, if any. It lives in scratch space and is not saved with the imputer.
    """

    step: ImputationStep
    table: DataFrame
    sizes: Mapping[str, TableSize]
    counts: DataFrame | None = None

    @cached_property
    def lookups(self) -> dict[str, Lookup]:
        """One lookup per level, mapping its keys to ``fill_value``."""
        column_mappings = {
            level.name: {name: name for name in (*level.keys, VALUE)}
            for level in self.step.levels
        }
        return build_lookups_by_part(self.table, LEVEL, column_mappings, self.sizes)

    @property
    def is_small(self) -> bool:
        """Whether all lookups can be broadcast, so the step needs no shuffle."""
        return all(lookup.is_small for lookup in self.lookups.values())


def _fill_column(
    rows: DataFrame, column: str, steps: Sequence[FittedStep]
) -> DataFrame:
    """Fill the column from the steps' lookups and add its source column."""
    joined_df = rows
    candidates: dict[str, Column] = {GIVEN: col(column)}
    for step in steps:
        for name, lookup in step.lookups.items():
            if lookup.size.rows == 0:
                continue
            if lookup.keys:
                candidate_column = f"_offer_{len(candidates)}"
                joined_df = lookup.attach(joined_df, keys_from=rows).withColumnRenamed(
                    VALUE, candidate_column
                )
                candidates[name] = col(candidate_column)
            else:
                candidates[name] = lit(lookup.table.first()[VALUE]).cast(
                    lookup.table.schema[VALUE].dataType
                )
    source = coalesce(
        *(when(candidate.isNotNull(), name) for name, candidate in candidates.items()),
        lit(MISSING),
    )
    filled_df = joined_df.withColumns(
        {column: coalesce(*candidates.values()), source_column(column): source}
    )
    return filled_df.select(*dict.fromkeys([*rows.columns, source_column(column)]))


def _step_keys(steps: Sequence[ImputationStep]) -> list[str]:
    return key_columns([level for step in steps for level in step.levels])


def _step_path(folder: str, column: str, index: int) -> str:
    return f"{folder}/{column}/step_{index}"


def _materialize_missing_rows(rows: DataFrame, column: str) -> DataFrame:
    """Materialize the rows where the column is null, since every large lookup scans them for hot keys."""
    return materialize(rows.filter(col(column).isNull()))


def _build_next_step_inputs(
    rows: DataFrame, column: str, step: FittedStep
) -> list[DataFrame]:
    """Apply the step and return the next step's input as DataFrames, of which only the last can have missing values.

    Only rows with missing values are shuffled, and only once.
    """
    if step.is_small:
        return [_fill_column(rows, column, [step]).select(*rows.columns)]
    filled_df = _fill_column(
        _materialize_missing_rows(rows, column), column, [step]
    ).select(*rows.columns)
    return [rows.filter(col(column).isNotNull()), materialize(filled_df)]


def _fit_column(
    table: DataFrame, column: str, steps: Sequence[ImputationStep], folder: str
) -> list[FittedStep]:
    """Fit a column's steps in order.

    String columns tend to have low cardinality, so it pays to pre-aggregate key and value counts once for all steps.
    """
    columns = [*_step_keys(steps), column]
    is_string = dict(table.dtypes)[column] == "string"
    use_counts = (
        is_string
        and len(steps) > 1
        and all(step.statistic in FROM_COUNTS for step in steps)
    )
    input_dfs = [
        (
            materialize(count_combinations(table, columns))
            if use_counts
            else table.select(ROW_ID, *columns)
        )
    ]
    fitted_steps: list[FittedStep] = []
    for index, step in enumerate(steps):
        if fitted_steps:
            input_dfs = input_dfs[:-1] + _build_next_step_inputs(
                input_dfs[-1], column, fitted_steps[-1]
            )
        input_df = reduce(DataFrame.unionByName, input_dfs)
        fill_values_df = STATISTICS[step.statistic](
            input_df, column, step.levels
        ).sortWithinPartitions(LEVEL)
        level_conditions = {
            level.name: col(LEVEL) == level.name for level in step.levels
        }
        table_and_sizes = write_and_measure(
            fill_values_df,
            level_conditions,
            [*key_columns(step.levels), VALUE],
            _step_path(folder, column, index),
        )
        fitted_steps.append(
            FittedStep(step, *table_and_sizes, counts=input_df if use_counts else None)
        )
    return fitted_steps


def _validate_steps(
    table: DataFrame, fills: Mapping[str, Sequence[ImputationStep]]
) -> None:
    for column, steps in fills.items():
        keys = _step_keys(steps)
        require_columns(table, [ROW_ID, column, *keys])
        source_names = [
            GIVEN,
            MISSING,
            *(level.name for step in steps for level in step.levels),
        ]
        if len(set(source_names)) < len(source_names):
            raise ValueError(
                f"The levels that fill {column} need distinct names other than {GIVEN} and {MISSING}"
            )
        if not fills.keys().isdisjoint(keys):
            raise ValueError(
                f"The keys that fill {column} must not be filled themselves; use a second imputer"
            )


@dataclass(frozen=True)
class Imputer:
    """The fitted imputation steps for each column."""

    columns: Mapping[str, Sequence[FittedStep]]

    @classmethod
    def fit(
        cls,
        table: DataFrame,
        fills: Mapping[str, Sequence[ImputationStep]],
        folder: str | None = None,
    ) -> "Imputer":
        """Fit every column's steps and save them in ``folder``. Missing values must be null."""
        _validate_steps(table, fills)
        spark = table.sparkSession
        folder = folder or new_scratch_path(spark)
        fitted_steps = map_jobs(
            spark,
            lambda column: _fit_column(table, column, fills[column], folder),
            fills,
        )
        imputer = cls(dict(zip(fills, fitted_steps)))
        metadata = {
            column: [
                {**asdict(fitted_step.step), "sizes": fitted_step.sizes}
                for fitted_step in steps
            ]
            for column, steps in imputer.columns.items()
        }
        write_json(spark, f"{folder}/{STEPS_FILE}", metadata)
        return imputer

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Imputer":
        """Load the imputer that ``fit`` saved in ``folder``."""

        def load_step(column: str, index: int, step_metadata: dict) -> FittedStep:
            levels = tuple(
                GroupingLevel(level["name"], tuple(level["keys"]), level["min_support"])
                for level in step_metadata["levels"]
            )
            return FittedStep(
                ImputationStep(
                    step_metadata["statistic"], levels, step_metadata["stage"]
                ),
                spark.read.parquet(_step_path(folder, column, index)),
                {
                    name: TableSize(*size)
                    for name, size in step_metadata["sizes"].items()
                },
            )

        metadata = read_json(spark, f"{folder}/{STEPS_FILE}")
        return cls(
            {
                column: [
                    load_step(column, index, step_metadata)
                    for index, step_metadata in enumerate(steps)
                ]
                for column, steps in metadata.items()
            }
        )

    def counts_after(self, column: str, index: int) -> DataFrame | None:
        """Return the pre-aggregated training counts after applying the column's step ``index``, or None if it has none."""
        fitted_step = self.columns[column][index]
        if fitted_step.counts is None:
            return None
        return reduce(
            DataFrame.unionByName,
            _build_next_step_inputs(fitted_step.counts, column, fitted_step),
        )

    def fill_with_sources(self, table: DataFrame, key: str = ROW_ID) -> DataFrame:
        """Fill missing values and add a source column for each imputed column.

        Small lookups need no shuffle. With large lookups, only rows with missing values, projected
        to their keys, go through the joins, and the table is shuffled once, on its unique ``key``.
        """
        result_df = table
        for column, steps in self.columns.items():
            keys = _step_keys([fitted_step.step for fitted_step in steps])
            require_columns(table, [key, column, *keys])
            if all(fitted_step.is_small for fitted_step in steps):
                result_df = _fill_column(result_df, column, steps)
                continue
            source = source_column(column)
            missing_df = _materialize_missing_rows(
                table.select(key, *keys, column), column
            )
            imputed_df = _fill_column(missing_df, column, steps).select(
                key, col(column).alias("_patch"), source
            )
            coalesced_columns = {
                column: coalesce(column, "_patch"),
                source: coalesce(source, lit(GIVEN)),
            }
            result_df = (
                result_df.join(imputed_df, key, "left")
                .withColumns(coalesced_columns)
                .drop("_patch")
            )
        return result_df.select(*table.columns, *map(source_column, self.columns))

    def fill(self, table: DataFrame, key: str = ROW_ID) -> DataFrame:
        """Fill missing values and return only the input columns."""
        return self.fill_with_sources(table, key).select(*table.columns)
