"""Imputation reports: fill counts, backtest accuracy and conflicting keys."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from shelfcast.operators.group_values import LEVEL
from shelfcast.operators.imputation import (
    GIVEN,
    MISSING,
    Imputer,
    ImputationStep,
    source_column,
)
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import get_data_columns, create_local_table

FIRST_STAGE = 1


def _fill_count_aggregates(imputer: Imputer, filled_df: DataFrame) -> list[Column]:
    """Build two struct aggregates with a field per column: null counts (``gaps``) and row counts by source (``sources``)."""

    def count_by_source(column: str) -> Column:
        source_names = [
            GIVEN,
            MISSING,
            *(
                name
                for fitted_step in imputer.columns[column]
                for name in fitted_step.sizes
            ),
        ]
        return struct(
            *(
                count_if(col(source_column(column)) == name).alias(name)
                for name in source_names
            )
        ).alias(column)

    columns = get_data_columns(filled_df.drop(*map(source_column, imputer.columns)))
    null_counts = struct(
        *(count_if(isnull(column)).alias(column) for column in columns)
    )
    return [
        null_counts.alias("gaps"),
        struct(*map(count_by_source, imputer.columns)).alias("sources"),
    ]


@dataclass(frozen=True)
class FillTally:
    """Remaining null counts per column (``gaps``) and row counts by source per imputed column (``sources``)."""

    spark: SparkSession
    imputer: Imputer
    gaps: Mapping[str, int]
    sources: Mapping[str, Counter]

    @classmethod
    def of(cls, imputer: Imputer, filled_df: DataFrame) -> "FillTally":
        """Compute the counts from the output of ``fill_with_sources`` in one pass."""
        null_counts, source_counts = filled_df.agg(
            *_fill_count_aggregates(imputer, filled_df)
        ).first()
        source_counters = {
            column: Counter(source_counts[column].asDict())
            for column in imputer.columns
        }
        return cls(
            filled_df.sparkSession, imputer, null_counts.asDict(), source_counters
        )

    @classmethod
    def while_storing(
        cls, imputer: Imputer, filled_df: DataFrame
    ) -> tuple[DataFrame, "FillTally"]:
        """Materialize the output of ``fill_with_sources`` and compute the counts without rerunning its joins.

        Spark interprets observed metrics row by row, so with this many it is faster to aggregate the materialized table.
        """
        materialized_df = materialize(filled_df)
        return materialized_df, cls.of(imputer, materialized_df)

    def _gaps_after(self, stage: int, column: str) -> int:
        later_levels = [
            name
            for fitted_step in self.imputer.columns.get(column, ())
            if fitted_step.step.stage > stage
            for name in fitted_step.sizes
        ]
        return self.gaps[column] + sum(
            self.sources[column][name] for name in later_levels
        )

    def missing_by_stage(self) -> DataFrame:
        """Return each column's null count before imputation (stage 1) and after each stage."""
        stages = sorted(
            {
                FIRST_STAGE,
                *(
                    fitted_step.step.stage
                    for steps in self.imputer.columns.values()
                    for fitted_step in steps
                ),
            }
        )
        rows = [
            (stage, column, self._gaps_after(stage, column))
            for column in self.gaps
            for stage in stages
        ]
        return create_local_table(
            self.spark, rows, "stage int, column_name string, missing_rows bigint"
        )

    def fill_counts(self) -> DataFrame:
        """Return the lookup size, nulls filled and nulls remaining for each column and level."""
        rows = []
        for column, source_counts in self.sources.items():
            remaining = source_counts.total() - source_counts[GIVEN]
            for fitted_step in self.imputer.columns[column]:
                for level, size in fitted_step.sizes.items():
                    remaining -= source_counts[level]
                    rows.append(
                        (column, level, size.rows, source_counts[level], remaining)
                    )
        schema = "target string, level string, map_size bigint, filled_rows bigint, remaining_rows bigint"
        return create_local_table(self.spark, rows, schema)


def backtest(
    df: DataFrame, fills: Mapping[str, Sequence[ImputationStep]], is_holdout: Column
) -> DataFrame:
    """Evaluate each level's imputation accuracy on held-out values.

    Per ``target`` and ``source``, return the held-out row count (``hidden_rows``), the exact matches
    and, for numeric columns, the mean absolute error. Source 'missing' counts the rows left unfilled.
    """
    ground_truth = {
        f"_true_{column}": when(is_holdout, col(column)) for column in fills
    }
    masked_df = df.withColumns(
        {**ground_truth, **{column: when(~is_holdout, col(column)) for column in fills}}
    )
    numeric_columns = get_data_columns(df, NumericType)

    def evaluate_column(column: str) -> Column:
        actual = col(f"_true_{column}")
        imputed = col(column)
        error = F.abs(imputed - actual) if column in numeric_columns else lit(None)
        return struct(
            lit(column).alias("target"),
            col(source_column(column)).alias("source"),
            actual.isNotNull().alias("was_hidden"),
            (imputed == actual).alias("is_exact"),
            error.cast("double").alias("error"),
        )

    evaluation_df = (
        Imputer.fit(masked_df, fills)
        .fill_with_sources(masked_df)
        .select(inline(array(*map(evaluate_column, fills))))
    )
    return (
        evaluation_df.filter("was_hidden")
        .groupBy("target", "source")
        .agg(
            count("*").alias("hidden_rows"),
            count_if("is_exact").alias("exact_rows"),
            avg("error").alias("mae"),
        )
    )


def find_conflicting_keys(imputer: Imputer) -> DataFrame | None:
    """Return the keys with multiple distinct values in a mode step, or None if no mode step has keys."""
    conflict_dfs = [
        fitted_step.table.filter(
            (col(LEVEL) == level.name) & (col("distinct_values") > 1)
        ).select(
            lit(column).alias("target"),
            concat_ws(", ", *level.keys).alias("key_value"),
            "distinct_values",
        )
        for column, steps in imputer.columns.items()
        for fitted_step in steps
        for level in fitted_step.step.levels
        if fitted_step.step.statistic == "mode" and level.keys
    ]
    return reduce(DataFrame.unionByName, conflict_dfs) if conflict_dfs else None
