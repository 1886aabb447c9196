"""Assign feature, target and identifier roles to the columns of a numeric training table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, expr, inline, lit, struct
from pyspark.sql.types import NumericType

from shelfcast.functions.missing import all_finite, is_finite_sql, non_finite_columns
from shelfcast.functions.sql_text import double_array_sql
from shelfcast.sources.tables import ROW_ID, get_data_columns, require_columns


def require_numeric_columns(
    df: DataFrame, columns: Sequence[str], description: str
) -> None:
    """Raise an error listing any columns that are missing or non-numeric."""
    columns = list(dict.fromkeys(columns))
    require_columns(df, [ROW_ID, *columns], description)
    numeric_columns = set(get_data_columns(df, NumericType))
    non_numeric_columns = [name for name in columns if name not in numeric_columns]
    if non_numeric_columns:
        raise ValueError(
            f"{description} has the non-numeric column(s) {', '.join(non_numeric_columns)}"
        )


@dataclass(frozen=True)
class Roles:
    """The feature columns, the target column, and the identifier columns written alongside predictions."""

    features: tuple[str, ...]
    target: str
    identifiers: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        test_df: DataFrame | None = None,
        identifiers: Sequence[str] = (),
    ) -> "Roles":
        """Infer roles: the last training column is the target and the rest, including identifiers, are features."""
        *features, target = get_data_columns(train_df)
        require_numeric_columns(
            train_df, [*identifiers, *features, target], "The train table"
        )
        if test_df is not None:
            require_numeric_columns(
                test_df, [*identifiers, *features], "The test table"
            )
        return cls(tuple(features), target, tuple(identifiers))

    @property
    def columns(self) -> list[str]:
        """The feature column names followed by the target column name."""
        return [*self.features, self.target]

    def values(self) -> Column:
        """Return the features and target as a single array of doubles."""
        return expr(double_array_sql(self.columns))

    def usable(self, df: DataFrame) -> DataFrame:
        """Return the rows whose features and target are all finite."""
        return df.filter(all_finite(self.columns))

    def unusable(self, df: DataFrame) -> DataFrame:
        """Return rows with non-finite values, naming those columns in ``bad_columns``. Scoring data needs no target."""
        columns = self.columns if self.target in df.columns else self.features
        return df.filter(~all_finite(columns)).withColumn(
            "bad_columns", non_finite_columns(columns)
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Summarize each column's role and null or non-finite value count, with the total and usable row counts."""
        columns = get_data_columns(df)
        column_stats = [
            struct(
                lit(name).alias("column_name"),
                lit(position).alias("position"),
                lit("target" if name == self.target else "feature").alias("role"),
                lit(name in self.identifiers).alias("is_identifier"),
                expr(f"count(*) - count_if({is_finite_sql(name)})").alias("bad_values"),
            )
            for position, name in enumerate(columns, 1)
        ]
        summary_df = df.agg(
            array(*column_stats).alias("entries"),
            count("*").alias("total_rows"),
            count_if(all_finite(columns)).alias("usable_rows"),
        )
        return summary_df.select(inline("entries"), "total_rows", "usable_rows")
