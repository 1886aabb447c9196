"""Univariate feature scoring against a target column.

Every scorer returns ``feature``, its 1-based ``position``, the count ``n`` of rows where both it
and the target are finite, and its ``score``. The input is unpivoted to (position, x, y) rows, so
the query plans are the same size for ten features as for a thousand.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    ln,
    posexplode,
    row_number,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.functions.missing import is_finite_sql
from shelfcast.functions.sql_text import (
    double_array_sql,
    double_literal,
    quote_identifier,
)
from shelfcast.operators.lookups import Lookup
from shelfcast.operators.ranking import ends_a_bin, values_at_quantiles
from shelfcast.sources.tables import repartition_across_cores, create_local_table

NUM_BINS = 2**4
ORIGIN_SAMPLE_ROWS = 20
PERFECT_FIT_TOLERANCE = 1e-12
MIN_SELECTED_FEATURES = 10
TIE_TOLERANCE = 1e-10


def _unpivot_features(
    df: DataFrame, features: Sequence[str], target: str, finite: bool = True
) -> DataFrame:
    labelled_df = df.filter(is_finite_sql(target))
    array_df = repartition_across_cores(
        labelled_df.selectExpr(
            f"{double_array_sql(features)} AS xs",
            f"double({quote_identifier(target)}) AS y",
        )
    )
    unpivoted_df = array_df.select(posexplode("xs").alias("index", "x"), "y")
    condition = expr(is_finite_sql("x")).eqNullSafe(True) == finite
    return unpivoted_df.filter(condition).select(
        (col("index") + 1).alias("position"), "x", "y"
    )


def _include_unscored_features(
    scores_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    feature_positions = [(name, position) for position, name in enumerate(features, 1)]
    features_df = create_local_table(
        scores_df.sparkSession, feature_positions, "feature string, position int"
    )
    return (
        features_df.join(scores_df, "position", "left")
        .select("feature", "position", "n", "score")
        .fillna(0, ["n", "score"])
    )


def _centering_offsets(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array with one sampled finite value per column, defaulting to 0.

    Correlation is shift-invariant, and subtracting one of the column's own values preserves
    precision when the mean is large and the variance is small.
    """
    sample_rows = df.selectExpr(f"{double_array_sql(columns)} AS values").take(
        ORIGIN_SAMPLE_ROWS
    )
    column_samples = zip(*(row["values"] for row in sample_rows), [0.0] * len(columns))
    offsets = (
        next(value for value in sample if value is not None and math.isfinite(value))
        for sample in column_samples
    )
    return expr(f"array({', '.join(map(double_literal, offsets))})")


def pearson_scores(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Compute each feature's absolute Pearson correlation with the target, or 0 if either is constant."""
    offsets = _centering_offsets(df, [target, *features])
    unpivoted_df = _unpivot_features(df, features, target)
    x = col("x") - get(offsets, col("position"))
    y = col("y") - offsets[0]
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    score = when(has_variance & (correlation != 0), least(F.abs(correlation), lit(1.0)))
    return _include_unscored_features(
        unpivoted_df.groupBy("position").agg(
            count("*").alias("n"), score.alias("score")
        ),
        features,
    )


def f_scores(pearson_df: DataFrame) -> DataFrame:
    """Compute the F statistic of each univariate regression from the Pearson scores.

    A perfect predictor gets the largest double, so that it sorts first and stays finite.
    """
    r_squared = col("score") * col("score")
    score = (
        when(col("n") < 3, 0.0)
        .when(1 - r_squared < PERFECT_FIT_TOLERANCE, sys.float_info.max)
        .otherwise((col("n") - 2) * r_squared / (1 - r_squared))
    )
    return pearson_df.withColumn("score", score)


def _find_shared_target_positions(
    df: DataFrame, features: Sequence[str], target: str
) -> list[int]:
    """Map each feature to the position of the first one with the same target values in its non-finite rows."""
    fingerprint = F.sum(xxhash64("y").cast("decimal(20)"))
    fingerprints = dict(
        _unpivot_features(df, features, target, finite=False)
        .groupBy("position")
        .agg(fingerprint)
        .collect()
    )
    first_positions: dict = {}
    return [
        first_positions.setdefault(fingerprints.get(position), position)
        for position in range(1, len(features) + 1)
    ]


def _bin_edges(
    unpivoted_df: DataFrame, shared_target_positions: Sequence[int]
) -> Lookup:
    """Compute the exact upper edges of up to ``NUM_BINS`` equal-frequency bins of x and y per position.

    The y edges are computed once for all features that share the same target values.
    """
    values_df = unpivoted_df.unpivot("position", ["x", "y"], "side", "value")
    values_df = values_df.filter(
        (col("side") == "x") | col("position").isin(set(shared_target_positions))
    )
    quantiles_df = values_at_quantiles(
        values_df, ["position", "side"], "value", partial(ends_a_bin, NUM_BINS)
    )
    edge_mapping = [
        row
        for position, shared_position in enumerate(shared_target_positions, 1)
        for row in ((position, "x", position), (shared_position, "y", position))
    ]
    edge_mapping = create_local_table(
        unpivoted_df.sparkSession, edge_mapping, "position int, side string, user int"
    )
    edge_aggregates = [
        expr(
            f"sort_array(collect_list(value) FILTER (WHERE side = '{side}')) AS {side}_edges"
        )
        for side in "xy"
    ]
    by_feature = quantiles_df.join(
        broadcast(edge_mapping), ["position", "side"]
    ).groupBy(edge_mapping["user"].alias("position"))
    return Lookup.store(by_feature.agg(*edge_aggregates), ["position"])


def _assign_bins(unpivoted_df: DataFrame, edge_lookup: Lookup) -> DataFrame:
    """Add ``x_bin`` and ``y_bin``, the number of edges below each value, by binary search."""
    binned_df = edge_lookup.attach(unpivoted_df).withColumns(
        {"x_bin": lit(0), "y_bin": lit(0)}
    )
    step = NUM_BINS
    while step := step // 2:
        for side in "xy":
            is_above = f"{side} > get({side}_edges, {side}_bin + {step - 1})"
            binned_df = binned_df.withColumn(
                f"{side}_bin", expr(f"{side}_bin + if({is_above}, {step}, 0)")
            )
    return binned_df


def mutual_info_scores(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute the mutual information, in nats, between equal-frequency bins of each feature and the target.

    Equal values share a bin, so the score captures non-linear relationships and is invariant to
    any increasing transformation of either variable.
    """
    unpivoted_df = _unpivot_features(df, features, target)
    binned_df = _assign_bins(
        unpivoted_df,
        _bin_edges(unpivoted_df, _find_shared_target_positions(df, features, target)),
    )

    def marginal_count(*keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy("position", *keys)).cast("double")

    joint_counts_df = (
        binned_df.groupBy("position", "x_bin", "y_bin").count().repartition("position")
    )
    joint_probability = col("count") / marginal_count()
    terms_df = joint_counts_df.withColumn(
        "term",
        joint_probability
        * ln(
            col("count")
            * marginal_count()
            / (marginal_count("x_bin") * marginal_count("y_bin"))
        ),
    )
    score = greatest(F.sum("term"), lit(0.0))
    return _include_unscored_features(
        terms_df.groupBy("position").agg(
            F.sum("count").alias("n"), score.alias("score")
        ),
        features,
    )


def num_features_to_select(num_features: int) -> int:
    """Return how many features each scorer selects: the square root of the feature count, but at least ten."""
    return max(MIN_SELECTED_FEATURES, math.isqrt(num_features))


def top_features(scores_by_method: Mapping[str, DataFrame], top_k: int) -> DataFrame:
    """Return each method's ``top_k`` features by ``rank``. Near-equal scores tie, and the later column ranks first."""
    score_dfs = [
        df.drop("n").withColumn("method", lit(name))
        for name, df in scores_by_method.items()
    ]
    method_window = Window.partitionBy("method")
    score_window = method_window.orderBy(desc("score"), desc("position"))
    starts_new_tier = col("score") < lag("score").over(score_window) * (
        1 - TIE_TOLERANCE
    )
    rank = row_number().over(method_window.orderBy("tier", desc("position")))
    return (
        reduce(DataFrame.unionByName, score_dfs)
        .withColumn("falls", starts_new_tier)
        .withColumn("tier", count_if("falls").over(score_window))
        .select("method", rank.alias("rank"), "feature", "score")
        .filter(col("rank") <= top_k)
    )
