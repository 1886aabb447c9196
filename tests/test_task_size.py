"""Tests for the per-task row limit in tree training."""

import pytest

from shelfcast.models.binned import (
    TASK_ROWS_CONFIG_KEY,
    packed_row_dtype,
    max_rows_per_task,
)
from tests.support import settings


@pytest.mark.parametrize("width", [11, 144, 5000])
def test_task_row_limit_follows_fixed_memory_budget_unless_overridden(spark, width):
    assert (
        31 * 2**20
        < max_rows_per_task(spark, width) * packed_row_dtype(width).itemsize
        <= 32 * 2**20
    )
    with settings(spark, {TASK_ROWS_CONFIG_KEY: "70"}):
        assert max_rows_per_task(spark, width) == 70
