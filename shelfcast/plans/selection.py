"""Feature selection: take the union of the top features from four scoring methods.

Pearson correlation and the F statistic detect linear relationships, mutual information also detects
nonlinear ones, and the random forest captures interactions. The union may include a few
uninformative features, but is less likely to drop a useful one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from shelfcast.concurrency import run_jobs
from shelfcast.models.examples import Examples
from shelfcast.models.forest import RandomForest
from shelfcast.models.roles import Roles
from shelfcast.operators.feature_scores import (
    f_scores,
    num_features_to_select,
    mutual_info_scores,
    pearson_scores,
    top_features,
)
from shelfcast.sources.tables import create_local_table

SCORING_METHODS = ("pearson", "mutual_info", "f", "forest")
IMPORTANCE_FOREST_PARAMS = {
    "n_estimators": 300,
    "max_depth": None,
    "min_samples_leaf": 2,
    "max_features": "sqrt",
}


def _materialize_scores(scores: DataFrame) -> DataFrame:
    """Collect a small per-feature table into a local DataFrame so that it is computed only once."""
    return scores.sparkSession.createDataFrame(scores.toArrow(), scores.schema)


def forest_scores(
    table: DataFrame, roles: Roles, max_depth: int | None = None
) -> DataFrame:
    """Fit a random forest on the valid rows and return each feature's importance as its ``score``."""
    importances = RandomForest().importances(
        Examples.prepare(table, roles),
        {**IMPORTANCE_FOREST_PARAMS, "max_depth": max_depth},
    )
    rows = [
        (name, index + 1, score)
        for index, (name, score) in enumerate(zip(roles.features, importances.tolist()))
    ]
    return create_local_table(
        table.sparkSession, rows, "feature string, position int, score double"
    )


def univariate_scores(table: DataFrame, roles: Roles) -> dict[str, DataFrame]:
    """Return the Pearson, mutual information and F scores, keyed by method."""
    pearson, mutual_info = run_jobs(
        table.sparkSession,
        lambda: _materialize_scores(
            pearson_scores(table, roles.features, roles.target)
        ),
        lambda: _materialize_scores(
            mutual_info_scores(table, roles.features, roles.target)
        ),
    )
    return {"pearson": pearson, "mutual_info": mutual_info, "f": f_scores(pearson)}


def rank_features(table: DataFrame, roles: Roles) -> DataFrame:
    """Return the top-ranked features for each of the four scoring methods."""
    scores, importances = run_jobs(
        table.sparkSession,
        lambda: univariate_scores(table, roles),
        lambda: forest_scores(table, roles),
    )
    return _materialize_scores(
        top_features(
            {**scores, "forest": importances},
            num_features_to_select(len(roles.features)),
        )
    )


def feature_votes(rankings: DataFrame, roles: Roles) -> DataFrame:
    """Return one row per feature, flagging which methods selected it and whether any did."""
    feature_positions = [
        (name, position) for position, name in enumerate(roles.features, 1)
    ]
    votes = [
        (count_if(col("method") == method) > 0).alias(f"by_{method}")
        for method in SCORING_METHODS
    ]
    return (
        create_local_table(
            rankings.sparkSession, feature_positions, "feature string, position int"
        )
        .join(rankings, "feature", "left")
        .groupBy("feature", "position")
        .agg(*votes, (count("method") > 0).alias("selected"))
    )


def selected_features(rankings: DataFrame, roles: Roles) -> tuple[str, ...]:
    """Return the features selected by at least one method, in column order."""
    selected = {row.feature for row in rankings.select("feature").collect()}
    return tuple(name for name in roles.features if name in selected)
