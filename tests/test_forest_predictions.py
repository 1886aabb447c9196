"""Tests for aggregating per-tree predictions in a deep forest."""

from unittest import mock

import numpy as np
import pytest

from shelfcast.models import deep_forest
from shelfcast.models.binned import TASK_ROWS_CONFIG_KEY
from shelfcast.models.forest import RandomForest
from shelfcast.operators.lookups import Lookup
from tests.support import assert_same_rows, settings
from tests.test_tree_models import generate_examples


@pytest.mark.parametrize("buckets", [1, 7, 300])
def test_partial_sums_for_same_row_share_a_bucket(buckets):
    row_ids = np.tile(np.arange(-500, 500), 3)
    packed = deep_forest._pack_partial_sums(row_ids, row_ids + 2**55, buckets)
    sums = [
        row
        for index in range(len(packed))
        for row in deep_forest._merge_partial_sums(packed.slice(index, 1)).to_pylist()
    ]
    assert len(packed) <= buckets
    assert sorted(tuple(row.values()) for row in sums) == [
        (row, 3 * (row + 2**55)) for row in range(-500, 500)
    ]


def test_predict_skips_skew_detection_when_rows_fit_in_one_task(spark, monkeypatch):
    examples = generate_examples(spark, rows=200)
    model = RandomForest().fit(examples, {"n_estimators": 4, "max_depth": None})
    with settings(spark, {TASK_ROWS_CONFIG_KEY: "90"}):
        expected = model.predict(examples.table)
    monkeypatch.setattr(deep_forest, "BUCKET_ROWS", 30)
    with mock.patch.object(Lookup, "store", side_effect=AssertionError):
        assert_same_rows(model.predict(examples.table), expected, tolerance=0)
        assert model.predict(examples.table.filter("row_id < 0")).isEmpty()
