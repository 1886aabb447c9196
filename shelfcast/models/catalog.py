"""The model family registry, and a predictor that bundles a fitted model with everything needed for inference."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfcast.functions.missing import all_finite
from shelfcast.models.boosting import GradientBoosting
from shelfcast.models.examples import FEATURES, PREDICTION
from shelfcast.models.family import ModelFamily, Model, Params
from shelfcast.models.forest import RandomForest
from shelfcast.models.linear import BayesianRidge, LeastSquares, Ridge
from shelfcast.models.roles import Roles, require_numeric_columns
from shelfcast.models.svr import SupportVectorRegression
from shelfcast.operators.scaling import Scaler
from shelfcast.sources.files import read_json, write_json
from shelfcast.sources.tables import ROW_ID

FAMILIES: dict[str, ModelFamily] = {
    family.name: family()
    for family in (
        LeastSquares,
        Ridge,
        BayesianRidge,
        RandomForest,
        GradientBoosting,
        SupportVectorRegression,
    )
}


def get_family(name: str) -> ModelFamily:
    """Look up a model family by name, ignoring case and surrounding whitespace."""
    family = FAMILIES.get(name.strip().lower())
    if family is None:
        raise ValueError(f"Unknown model {name!r}; use one of {', '.join(FAMILIES)}")
    return family


@dataclass(frozen=True)
class Predictor:
    """A fitted model with its column roles, scaler and hyperparameters."""

    family: ModelFamily
    roles: Roles
    scaler: Scaler
    params: Params
    model: Model

    def predict(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the row ID, identifiers, ``keep`` columns and ``prediction`` (null if any feature is not finite)."""
        require_numeric_columns(
            df, [*self.roles.identifiers, *self.roles.features], "The table to score"
        )
        passthrough_cols = [ROW_ID, *self.roles.identifiers, *keep]
        is_complete = all_finite(self.roles.features)
        features_df = df.select(
            *passthrough_cols,
            self.scaler.vector().alias(FEATURES),
            is_complete.alias("_complete"),
        )
        return self.model.predict(features_df).select(
            *passthrough_cols, when(col("_complete"), col(PREDICTION)).alias(PREDICTION)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Run ``predict`` and rename the prediction column to the target name."""
        return self.predict(df).withColumnRenamed(PREDICTION, self.roles.target)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, along with its metadata, scaler, feature list and hyperparameters as JSON."""
        metadata = {
            "family": self.family.name,
            "target": self.roles.target,
            "identifiers": self.roles.identifiers,
        }
        write_json(spark, f"{path}/about.json", metadata)
        write_json(spark, f"{path}/features.json", self.roles.features)
        write_json(spark, f"{path}/params.json", self.params)
        self.scaler.save(spark, f"{path}/scaler.json")
        self.model.save(spark, f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Predictor":
        """Load the predictor saved under ``path``. No training data is required."""
        metadata = read_json(spark, f"{path}/about.json")
        family = get_family(metadata["family"])
        return cls(
            family,
            Roles(
                tuple(read_json(spark, f"{path}/features.json")),
                metadata["target"],
                tuple(metadata["identifiers"]),
            ),
            Scaler.load(spark, f"{path}/scaler.json"),
            read_json(spark, f"{path}/params.json"),
            family.load(spark, f"{path}/model"),
        )
