"""Adapter that exposes MLlib random forests through this library's model interface."""

import math
import threading
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.examples import FEATURES, PREDICTION
from shelfcast.models.subtrees import GrowthParams
from shelfcast.operators.splitting import SEED

VECTOR_COLUMN = "_vector"
# Number of quantiles per feature from which split thresholds are chosen.
MAX_BINS = 64
# MLlib holds the whole forest in one process and broadcasts it to every task, at roughly a hundred bytes per node.
MAX_NODES = 500_000
PARTITION_ROWS = 5_000
# Each partition shuffles a histogram for every node in the forest, regardless of its row count.
# Beyond this partition count, increase the partition size instead, as long as a partition still fits in a task.
SMALL_PARTITIONS = 12
# Heap budget per fit, used to limit the number of concurrent fits.
HEAP_BYTES_PER_FIT = 2**30
HISTOGRAM_MEGABYTES = 128
# The node ID cache (one entry per row and tree) is rewritten on every pass, so it only helps if it fits in memory.
MAX_CACHED_NODE_IDS = 2**28

_fit_semaphores_by_heap: dict[int, threading.Semaphore] = {}


def _get_fit_semaphore(spark: SparkSession) -> threading.Semaphore:
    heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return _fit_semaphores_by_heap.setdefault(
        heap_bytes, threading.Semaphore(max(1, heap_bytes // HEAP_BYTES_PER_FIT))
    )


def target_partition_rows(num_rows: int) -> int:
    """Return the target number of rows per partition for forest training data."""
    return max(PARTITION_ROWS, math.ceil(num_rows / SMALL_PARTITIONS))


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the features as an MLlib vector. It has no metadata, so category codes are treated as continuous."""
    return df.withColumn(VECTOR_COLUMN, array_to_vector(FEATURES))


@dataclass(frozen=True)
class MllibTrees:
    """A random forest whose hyperparameters bound its size, so that MLlib can broadcast it."""

    model: RandomForestRegressionModel

    @classmethod
    def fit(
        cls, df: DataFrame, num_rows: int, num_trees: int, growth_params: GrowthParams
    ) -> "MllibTrees":
        """Fit on a DataFrame of features and labels. Reproducible results require fixed partitioning and row order."""
        regressor = RandomForestRegressor(
            featuresCol=VECTOR_COLUMN,
            numTrees=num_trees,
            maxDepth=growth_params.max_depth,
            minInstancesPerNode=growth_params.min_leaf,
            featureSubsetStrategy=str(growth_params.tries),
            maxBins=MAX_BINS,
            maxMemoryInMB=HISTOGRAM_MEGABYTES,
            cacheNodeIds=num_rows * num_trees <= MAX_CACHED_NODE_IDS,
            seed=SEED,
        )
        with _get_fit_semaphore(df.sparkSession):
            return cls(regressor.fit(with_feature_vector(df)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column without a shuffle."""
        return self.model.transform(with_feature_vector(df)).select(
            *df.columns, PREDICTION
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the forest in MLlib's format."""
        self.model.write().session(spark).save(f"{folder}/trees")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MllibTrees":
        """Load the forest saved in ``folder``."""
        return cls(
            RandomForestRegressionModel.read().session(spark).load(f"{folder}/trees")
        )
