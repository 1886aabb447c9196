"""Data skew detection: find hot keys that have too many rows for a single task.

Hot keys are estimated from a small sample, which costs one scan of the keys and a negligible shuffle.
The estimate only affects how rows are routed, so results are exact even for a misclassified key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

HOT_ROWS_SETTING = "spark.shelfcast.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000
# Minimum sample count for a hot key. A key with four times the row threshold is missed once in 1e19 runs.
HOT_KEY_SAMPLE_HITS = 25
KEY_HASH = "_key_hash"


def find_hot_key_hashes(table: DataFrame, key_hash: Column) -> DataFrame:
    """Return the ``_key_hash`` of each hot key, with its ``count`` in the sample."""
    row_threshold = int(
        table.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
    )
    sample = table.sample(
        fraction=min(1.0, HOT_KEY_SAMPLE_HITS / row_threshold), seed=0
    )
    return (
        sample.groupBy(key_hash.alias(KEY_HASH))
        .count()
        .filter(col("count") >= HOT_KEY_SAMPLE_HITS)
    )
