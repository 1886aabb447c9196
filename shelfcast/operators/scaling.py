"""Z-score standardization that is fitted on one table and can be applied to any other.

MLlib's scaler divides by the sample standard deviation and zeroes constant columns. This one
divides by the population standard deviation and only centres constant columns.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfcast.functions.missing import is_finite_sql
from shelfcast.functions.sql_text import double_literal, quote_identifier
from shelfcast.operators.moments import Moments
from shelfcast.sources.files import read_json, write_json
from shelfcast.sources.tables import require_columns


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each feature's mean and population standard deviation over ``rows`` rows."""

    features: Sequence[str]
    rows: int
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, table: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit the scaler on all rows of the table. Feature values must be finite."""

        def build_array_sql(template: str) -> str:
            return "array({})".format(
                ", ".join(
                    template.format(x=f"double({quote_identifier(name)})")
                    for name in features
                )
            )

        row_count, means, deviations = table.selectExpr(
            "count(*)",
            build_array_sql("coalesce(if(min({x}) = max({x}), min({x}), avg({x})), 0)"),
            build_array_sql("if(min({x}) < max({x}), stddev_pop({x}), 0)"),
        ).first()
        return cls(list(features), row_count, means, deviations)

    @classmethod
    def from_moments(cls, features: Sequence[str], moments: Moments) -> "Scaler":
        """Build a scaler from precomputed moments whose leading columns are the features."""
        deviations = np.sqrt(np.diag(moments.scatter) / max(moments.rows, 1))
        num_features = len(features)
        return cls(
            list(features),
            moments.rows,
            moments.mean[:num_features].tolist(),
            deviations[:num_features].tolist(),
        )

    @property
    def scales(self) -> list[float]:
        """The divisor for each feature: its standard deviation, or 1 if it is constant."""
        return [deviation or 1.0 for deviation in self.deviations]

    def _scaled_sql(self) -> list[str]:
        if not self.rows:
            return ["double(NULL)"] * len(self.features)
        return [
            f"if({is_finite_sql(name)}, ({quote_identifier(name)} - {double_literal(mean)}) / {double_literal(scale)}, NULL)"
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def transform(self, table: DataFrame) -> DataFrame:
        """Replace the features with their z-scores. Non-finite values become null."""
        require_columns(table, self.features)
        return table.withColumns(
            {name: expr(sql) for name, sql in zip(self.features, self._scaled_sql())}
        )

    def vector(self) -> Column:
        """Return the z-scores as an array column, with 0 for null or non-finite values."""
        return expr(
            "array({})".format(
                ", ".join(f"coalesce({sql}, 0D)" for sql in self._scaled_sql())
            )
        )

    def rescale(self, moments: Moments) -> Moments:
        """Return the moments of the same rows after scaling. Trailing non-feature columns are not scaled."""
        num_unscaled = len(moments.mean) - len(self.features)
        shift = np.array([*self.means, *[0.0] * num_unscaled])
        scale = np.array([*self.scales, *[1.0] * num_unscaled])
        return Moments(
            moments.rows,
            (moments.mean - shift) / scale,
            moments.scatter / np.outer(scale, scale),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaler as a JSON file."""
        write_json(spark, path, {**asdict(self), "scales": self.scales})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler from the JSON file at ``path``."""
        saved = read_json(spark, path)
        return cls(
            saved["features"], saved["rows"], saved["means"], saved["deviations"]
        )
