"""Test SVR fits whose optimizer uses a sketch of the scatter matrix."""

import numpy as np
import pytest
from pyspark.sql.functions import col, rand, randn, sin

from shelfcast.models import svr
from shelfcast.models.examples import Examples
from shelfcast.models.kernel_maps import KernelMap
from shelfcast.models.roles import Roles
from shelfcast.operators.moments import compute_matrix_moments


@pytest.mark.parametrize(("together", "tolerance"), [(1, 1e-9), (8, 0.1)])
def test_sketch_preserves_means_and_label_variance_and_approximates_scatter(
    together, tolerance
):
    rng = np.random.default_rng(0)
    kernel_map = KernelMap.draw("rbf", 0.3, 16, 3)
    x = np.sort(rng.normal(size=(20_000, 3)), axis=0)
    y = rng.normal(1e6, 5, 20_000)
    blocks = zip(np.array_split(x, 23), np.array_split(y, 23))
    ((row_count, mean, scatter),) = svr._summarize_mapped(
        kernel_map, together, 0, blocks
    )
    _, exact_mean, exact_scatter = compute_matrix_moments(
        np.column_stack([kernel_map(x), y])
    )
    assert (row_count, *mean, scatter[-1, -1]) == pytest.approx(
        (len(y), *exact_mean, exact_scatter[-1, -1])
    )
    assert np.linalg.norm(
        (scatter - exact_scatter)[:-1, :-1]
    ) < tolerance * np.linalg.norm(exact_scatter[:-1, :-1])


def test_sketched_fit_reaches_same_optimum(spark, monkeypatch):
    df = spark.range(2000, numPartitions=2).select(
        col("id").alias("row_id"), rand(1).alias("x")
    )
    df = df.withColumn("y", sin(6 * col("x")) + randn(2))
    examples = Examples.prepare(df, Roles.of(df))
    pdf = examples.table.toPandas()

    def fit_and_compute_objective() -> float:
        model = svr.SupportVectorRegression().fit(examples, {"components": 32})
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

    expected = fit_and_compute_objective()
    monkeypatch.setattr(svr, "SKETCH_ROWS", 400)
    assert fit_and_compute_objective() == pytest.approx(expected, rel=1e-4)
