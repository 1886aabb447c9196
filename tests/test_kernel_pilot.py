"""Test SVR fits that are warm-started from a pilot fit on a subsample."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, rand, randn

from shelfcast.models import svr
from shelfcast.models.examples import BLOCK_ROWS, Examples
from shelfcast.models.roles import Roles

NUM_ROWS = 16_000


def prepare_examples(spark, label: Column) -> Examples:
    df = spark.range(NUM_ROWS, numPartitions=2).select(
        col("id").alias("row_id"), rand(1).alias("x")
    )
    df = df.withColumn("z", rand(5)).withColumn("y", label)
    return Examples.prepare(df, Roles.of(df))


def test_warm_start_reaches_same_optimum_in_fewer_full_passes(spark, monkeypatch):
    examples = prepare_examples(
        spark, exp(5 * col("x")) * (1 + col("z") + randn(9) / 2)
    )
    pdf = examples.table.toPandas()
    candidates = [{"kernel": kernel, "components": 32} for kernel in ("rbf", "poly")]
    monkeypatch.setattr(svr, "SKETCH_ROWS", 2500)

    def compute_objective(model: svr.KernelModel) -> float:
        residuals = (
            model.kernel_map(np.stack(pdf.features)) @ model.weights
            + model.intercept
            - pdf.label
        )
        assert model.converged
        return (
            model.weights @ model.weights / 2
            + 100 * np.maximum(np.abs(residuals) - 0.1, 0).sum()
        )

    def fit_and_count_passes() -> tuple[list[float], int]:
        with mock.patch.object(
            svr, "_evaluate_all", wraps=svr._evaluate_all
        ) as evaluate_spy:
            models = svr.SupportVectorRegression().fit_many(examples, candidates)
        row_counts = [
            next(iter(call.args[1].values())).rows
            for call in evaluate_spy.call_args_list
        ]
        return list(map(compute_objective, models)), row_counts.count(NUM_ROWS)

    expected, cold_start_passes = fit_and_count_passes()
    monkeypatch.setattr(svr, "PILOT_ROWS", 2000, raising=False)
    actual, warm_start_passes = fit_and_count_passes()
    assert actual == pytest.approx(expected, rel=1e-4)
    assert 0 < warm_start_passes <= cold_start_passes / 2


def test_pilot_fit_with_zero_residuals_yields_constant_model(spark, monkeypatch):
    monkeypatch.setattr(svr, "PILOT_ROWS", 2000)
    model = svr.SupportVectorRegression().fit(
        prepare_examples(spark, lit(7.0)), {"components": 32, "epsilon": 0.0}
    )
    assert model.converged and model.intercept == 7 and not model.weights.any()


@pytest.mark.parametrize("stride", [9, 3 * BLOCK_ROWS + 1])
def test_pilot_subsample_is_evenly_spaced_across_blocks(stride):
    rows = np.arange(20_000)
    blocks = [
        (rows[start : start + BLOCK_ROWS],) for start in range(0, len(rows), BLOCK_ROWS)
    ]
    assert np.array_equal(
        np.concatenate([block for (block,) in svr._subsample_blocks(stride, blocks)]),
        rows[::stride],
    )
