"""Tests for how random forest training data is partitioned for MLlib."""

from unittest import mock

import pytest
from pyspark.ml.regression import RandomForestRegressor

from shelfcast.models.forest import RandomForest
from tests.test_tree_models import generate_examples


@pytest.mark.parametrize(
    ("rows", "partitions", "caches_nodes"),
    [(39_000, 8, True), (390_000, 12, True), (23_400_000, 24, False)],
)
def test_large_tables_use_few_partitions_and_disable_node_id_cache(
    spark, rows, partitions, caches_nodes
):
    examples = generate_examples(spark)
    with mock.patch.object(RandomForestRegressor, "fit", autospec=True) as mock_fit:
        RandomForest().fit(examples.with_rows(examples.table, rows))
    regressor, train_df = mock_fit.call_args.args
    assert (train_df.rdd.getNumPartitions(), regressor.getCacheNodeIds()) == (
        partitions,
        caches_nodes,
    )
