"""Distributed random forests for trees that are too large for a single process.

A deep tree has about as many nodes as the table has rows. Its upper levels (the top tree, stored in
``crowns``) are trained on all rows. Spark then shuffles each row to its top-tree leaf (its region), and
a task trains the subtree below that leaf (the approach of Panda et al., 2009). The subtrees are stored
in a table, which rows are joined to for scoring. Trees are trained in batches, called waves. Each tree
has its own bootstrap sample, and the result does not depend on where its top tree ends.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfcast.functions.hashing import mix64
from shelfcast.models import subtrees
from shelfcast.models.binned import (
    BinnedRows,
    LabelScale,
    packed_row_dtype,
    max_rows_per_task,
    unpack_rows,
)
from shelfcast.models.crowns import (
    TOP_TREE_NODE,
    Sample,
    group_rows_by_leaf,
    grow_top_trees,
    split_into_tree_batches,
    max_trees_in_memory,
    get_tree_ids,
)
from shelfcast.models.examples import FEATURES, FOLD, LABEL, NO_FOLD, PREDICTION
from shelfcast.models.subtrees import NODE, GrowthParams
from shelfcast.operators.lookups import Lookup
from shelfcast.sources.files import read_json, write_json
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.tables import ROW_ID

# Subtrees are serialized in chunks of this many bytes to keep the rows of their table small.
CHUNK_BYTES = 32 * 1024
SUBTREES_SCHEMA = "region int, chunk int, nodes binary"
REGIONS_PER_TASK = 2
# A row's partial prediction from a subset of trees. These are packed for the shuffle, in buckets of about BUCKET_ROWS.
PART = np.dtype([(ROW_ID, "<i8"), ("part", "<i8")])
PARTS_SCHEMA = "bucket long, block binary"
BUCKET_ROWS = 20_000


@dataclass(frozen=True)
class LeafRegion:
    """A top-tree leaf with the ``nodes`` and ``gains`` of its trained subtrees and its held-out rows (``held``)."""

    number: int
    leaf: np.void
    nodes: np.ndarray
    gains: np.ndarray
    held: np.ndarray


def _route(
    blocks: DataFrame, width: int, crowns: np.ndarray, needed: Callable | None = None
) -> DataFrame:
    """Split the blocks by ``region``, once per top tree. ``needed`` returns a tree's in-bag and scoring row masks."""

    def split_by_leaf(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        columns = np.ascontiguousarray(rows["bins"].T)
        all_rows_mask = np.ones(len(rows), bool)
        for root in np.flatnonzero(crowns["root"]).tolist():
            is_in_bag, is_scored = (
                needed(crowns[root], rows) if needed else (all_rows_mask, all_rows_mask)
            )
            for leaf, indices in group_rows_by_leaf(
                crowns, root, columns, np.flatnonzero(is_in_bag | is_scored)
            ):
                yield leaf, rows.take(
                    indices[is_scored[indices]] if crowns[leaf]["crowded"] else indices
                )

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch["block"]):
            leaf_groups = split_by_leaf(
                np.frombuffer(block.as_buffer(), packed_row_dtype(width))
            )
            records = [
                (leaf, rows[ROW_ID].min(), len(rows), rows.tobytes())
                for leaf, rows in leaf_groups
                if len(rows)
            ]
            if records:
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*records)],
                    ["region", "salt", "rows", "block"],
                )

    return blocks.mapInArrow(
        split_blocks, "region long, salt long, rows long, block binary"
    )


def _predict_per_tree(
    leaf: np.void, nodes: np.ndarray, rows: np.ndarray, depth: int | None = None
) -> np.ndarray:
    """Return the predictions of each of a leaf's subtrees, truncated at ``depth``, in integer label units."""
    if not len(nodes):
        return np.full((1, len(rows)), leaf["value"]).astype(np.int64)
    return nodes["value"][subtrees.leaves(nodes, rows["bins"], depth)].astype(np.int64)


def _grow_subtrees(
    binned: BinnedRows,
    sample: Sample,
    growth: GrowthParams,
    crowns: np.ndarray,
    build_output: Callable,
    schema: str,
) -> DataFrame:
    """Train the subtrees below one wave's top trees and return the result of ``build_output`` for each leaf.

    ``build_output`` receives an iterator of ``LeafRegion``, each with as many of the leaf's trees as fit in memory.
    """
    width = len(binned.edges)
    spark = binned.blocks.sparkSession
    trees_per_batch = max_trees_in_memory(binned)

    def get_row_masks(root: np.void, rows: np.ndarray) -> tuple:
        is_in_bag = root["child"] == 0 or subtrees.bootstrap_counts(
            get_tree_ids(root), rows[ROW_ID]
        ).any(axis=0)
        return is_in_bag, rows[FOLD] == sample.held_fold

    def grow_region(region_id: int, rows: np.ndarray) -> Iterator[LeafRegion]:
        is_held_out = rows[FOLD] == sample.held_fold
        train_rows = rows[~is_held_out]
        held_out_rows = rows[is_held_out]
        bins = np.ascontiguousarray(train_rows["bins"])
        labels = sample.scale.whole(train_rows[LABEL])
        for leaf in split_into_tree_batches(crowns[region_id], trees_per_batch):
            nodes_and_gains = np.empty(0, NODE), np.zeros((1, width))
            if len(train_rows):
                sample_counts = subtrees.bootstrap_counts(
                    get_tree_ids(leaf), train_rows[ROW_ID]
                )
                keys = leaf["key"] + np.arange(leaf["trees"], dtype=np.uint64)
                nodes_and_gains = subtrees.grow_subtrees(
                    bins, labels, sample_counts, keys, growth, leaf["depth"]
                )
            yield LeafRegion(region_id, leaf, *nodes_and_gains, held_out_rows)

    def process_region(region_blocks: pa.Table) -> pa.Table:
        return build_output(
            grow_region(
                region_blocks["region"][0].as_py(),
                unpack_rows(region_blocks["block"], width),
            )
        )

    # An oversized ("crowded") leaf has no subtree to train, so its held-out rows can be salted across tasks.
    is_oversized = col("region").isin(
        np.flatnonzero(crowns["crowded"] & (crowns["child"] == 0)).tolist()
    )
    routed_df = _route(binned.blocks, width, crowns, get_row_masks).withColumn(
        "salt", when(is_oversized, col("salt"))
    )
    num_regions = np.count_nonzero(crowns["child"] == 0)
    num_tasks = int(
        max(
            min(num_regions, spark.sparkContext.defaultParallelism),
            math.ceil(num_regions / REGIONS_PER_TASK),
        )
    )
    routed_df = routed_df.withColumn(
        "task", pmod(coalesce("salt", "region"), lit(num_tasks)).cast("int")
    )
    return (
        routed_df.repartitionById(num_tasks, "task")
        .groupBy("task", "region", "salt")
        .applyInArrow(process_region, schema)
    )


def _pack_partial_sums(
    row_ids: np.ndarray, parts: np.ndarray, num_buckets: int
) -> pa.Table:
    """Hash-partition the partial sums by row ID and pack one ``block`` per non-empty ``bucket``."""
    bucket_ids = (mix64(row_ids.astype(np.uint64)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    packed = np.rec.fromarrays([row_ids, parts], PART).take(
        bucket_ids.argsort(kind="stable")
    )
    used_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    blocks = [block.tobytes() for block in np.split(packed, sizes.cumsum())[:-1]]
    return pa.table(
        {
            "bucket": used_buckets.astype(np.int64),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _merge_partial_sums(bucket: pa.Table) -> pa.Table:
    """Sum ``part`` by row ID within one bucket."""
    packed = np.frombuffer(b"".join(bucket["block"].to_pylist()), PART)
    by_row = pa.table({name: packed[name].copy() for name in PART.names}).group_by(
        ROW_ID, use_threads=False
    )
    sums = by_row.aggregate([("part", "sum")])
    return pa.table({ROW_ID: sums[ROW_ID], "part": sums["part_sum"]})


def _materialize_waves(wave_dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize the waves sequentially and return their union."""
    return reduce(DataFrame.unionByName, map(materialize, wave_dfs))


@dataclass(frozen=True)
class DeepForest:
    """A forest stored as each wave's top trees and a table of their subtrees, keyed by ``wave`` and ``region``."""

    edges: Sequence[np.ndarray]
    scale: LabelScale
    trees: int
    crowns: Sequence[np.ndarray]
    subtrees: DataFrame

    @classmethod
    def fit(
        cls, binned: BinnedRows, scale: LabelScale, trees: int, growth: GrowthParams
    ) -> "DeepForest":
        """Train the forest on all rows."""

        def serialize_subtrees(batches: Iterator[LeafRegion]) -> pa.Table:
            region_ids, node_bytes = zip(
                *((region.number, region.nodes.tobytes()) for region in batches)
            )
            data = b"".join(node_bytes)
            offsets = np.arange(0, len(data), CHUNK_BYTES, np.int32)
            chunks = pa.array(
                [data[offset : offset + CHUNK_BYTES] for offset in offsets], pa.binary()
            )
            return pa.table(
                {
                    "region": np.full_like(offsets, region_ids[0]),
                    "chunk": offsets,
                    "nodes": chunks,
                }
            )

        sample = Sample(scale, NO_FOLD)
        waves = list(grow_top_trees(binned, sample, trees, growth))
        wave_dfs = (
            _grow_subtrees(
                binned, sample, growth, top_trees, serialize_subtrees, SUBTREES_SCHEMA
            )
            for top_trees in waves
        )
        subtrees_df = _materialize_waves(
            df.withColumn("wave", lit(wave)) for wave, df in enumerate(wave_dfs)
        )
        return cls(binned.edges, scale, trees, waves, subtrees_df)

    def predict(self, table: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Per wave, rows are cogrouped with their subtrees in groups of bounded size."""
        blocks = materialize(
            BinnedRows.pack(table.select(ROW_ID, FEATURES), self.edges)
        )
        row_count = (
            blocks.agg(F.sum(length("block"))).first()[0] or 0
        ) // packed_row_dtype(len(self.edges)).itemsize
        partial_sums_df = _materialize_waves(
            self._sum_wave(blocks, row_count, wave) for wave in range(len(self.crowns))
        )
        prediction = self.scale.baseline + self.scale.unit * F.sum("part") / self.trees
        return table.join(
            partial_sums_df.groupBy(ROW_ID).agg(prediction.alias(PREDICTION)), ROW_ID
        )

    def _sum_wave(self, blocks: DataFrame, row_count: int, wave: int) -> DataFrame:
        top_trees = self.crowns[wave]
        width = len(self.edges)
        max_rows = max_rows_per_task(blocks.sparkSession, width)
        num_buckets = row_count // BUCKET_ROWS + 1

        def sum_tree_predictions(region_blocks: pa.Table, chunks: pa.Table) -> pa.Table:
            rows = unpack_rows(region_blocks["block"], width)
            partial_sums = np.empty(0, np.int64)
            if len(rows):
                nodes = np.frombuffer(
                    b"".join(chunks.sort_by("chunk")["nodes"].to_pylist()), NODE
                )
                leaf = top_trees[region_blocks["region"][0].as_py()]
                batches = np.array_split(
                    rows,
                    min(
                        len(rows), math.ceil(len(rows) * int(leaf["trees"]) / max_rows)
                    ),
                )
                partial_sums = np.concatenate(
                    [
                        _predict_per_tree(leaf, nodes, batch).sum(axis=0)
                        for batch in batches
                    ]
                )
            return _pack_partial_sums(rows[ROW_ID], partial_sums, num_buckets)

        routed_df = _route(blocks, width, top_trees)
        chunks_df = self.subtrees.filter(col("wave") == wave).withColumn(
            "region", col("region").cast("long")
        )
        group_keys = ["region"]
        if row_count > max_rows:
            slice_counts_df = routed_df.groupBy("region").agg(
                ceil(F.sum("rows") / max_rows).alias("slices")
            )
            skewed_regions = Lookup.store(
                slice_counts_df.filter("slices > 1"), ["region"]
            )
            num_slices = coalesce("slices", lit(1))
            routed_df = (
                skewed_regions.attach(routed_df)
                .withColumn("slice", pmod(xxhash64("salt"), num_slices))
                .drop("slices")
            )
            chunks_df = skewed_regions.attach(chunks_df).withColumn(
                "slice", explode(sequence(lit(0), num_slices - 1))
            )
            group_keys.append("slice")
        partial_sums_df = (
            routed_df.groupBy(*group_keys)
            .cogroup(chunks_df.groupBy(*group_keys))
            .applyInArrow(sum_tree_predictions, PARTS_SCHEMA)
        )
        return partial_sums_df.groupBy("bucket").applyInArrow(
            _merge_partial_sums, f"{ROW_ID} long, part long"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the subtrees as Parquet and the rest of the model as JSON."""
        self.subtrees.write.parquet(f"{folder}/subtrees")
        arrays = {
            name: [array.tolist() for array in getattr(self, name)]
            for name in ("edges", "crowns")
        }
        write_json(
            spark,
            f"{folder}/forest.json",
            {"scale": self.scale, "trees": self.trees, **arrays},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DeepForest":
        """Load a saved forest from ``folder``."""
        metadata = read_json(spark, f"{folder}/forest.json")
        top_trees = [
            np.array(list(map(tuple, nodes)), TOP_TREE_NODE)
            for nodes in metadata["crowns"]
        ]
        subtrees_df = spark.read.schema(f"{SUBTREES_SCHEMA}, wave int").parquet(
            f"{folder}/subtrees"
        )
        return cls(
            list(map(np.array, metadata["edges"])),
            LabelScale(*metadata["scale"]),
            metadata["trees"],
            top_trees,
            subtrees_df,
        )


def compute_gains_by_tree(
    binned: BinnedRows, scale: LabelScale, trees: int, growth: GrowthParams
) -> np.ndarray:
    """Return the squared-error reduction per tree and feature. Subtrees are never shuffled or stored."""

    def get_region_gains(region: LeafRegion) -> pa.Table:
        tree, feature = np.nonzero(region.gains)
        return pa.table(
            {
                "tree": region.leaf["tree"] + tree,
                "feature": feature,
                "gain": region.gains[tree, feature],
            }
        )

    def concat_gains(batches: Iterator[LeafRegion]) -> pa.Table:
        return pa.concat_tables(map(get_region_gains, batches))

    sample = Sample(scale, NO_FOLD)
    gains = np.zeros((trees, len(binned.edges)))
    for top_trees in grow_top_trees(binned, sample, trees, growth, keeps_trees=False):
        subtree_gains_df = _grow_subtrees(
            binned,
            sample,
            growth,
            top_trees,
            concat_gains,
            "tree long, feature long, gain double",
        )
        for splits in (
            top_trees,
            subtree_gains_df.groupBy("tree", "feature")
            .agg(F.sum("gain").alias("gain"))
            .toArrow(),
        ):
            np.add.at(
                gains,
                (np.asarray(splits["tree"]), np.asarray(splits["feature"])),
                np.asarray(splits["gain"]),
            )
    return gains


def held_out_errors(
    binned: BinnedRows,
    sample: Sample,
    growth: GrowthParams,
    cuts: Sequence[tuple[int, int | None]],
) -> list[float]:
    """Return the sum of squared errors on the held-out fold for each (tree count, depth) pair in ``cuts``.

    A smaller forest is a prefix of a larger one, and a shallower tree is a truncated deeper one, so one
    forest covers all pairs. Subtrees score their held-out rows right after training and are then discarded.
    """
    part_cols = [f"part_{i}" for i in range(len(cuts))]

    def score_wave(crowns: np.ndarray) -> DataFrame:
        def compute_partial_sums(region: LeafRegion) -> np.ndarray:
            leaf = region.leaf
            held_out_rows = region.held
            predictions_by_depth = {}
            for depth in {depth for _, depth in cuts}:
                if depth is not None and depth < leaf["depth"]:
                    reached_nodes = crowns[
                        subtrees.leaves(
                            crowns, held_out_rows["bins"][:1], depth
                        ).ravel()
                    ]
                    predictions_by_depth[depth] = np.tile(
                        reached_nodes["value"][reached_nodes["tree"] == leaf["tree"]],
                        (1, len(held_out_rows)),
                    )
                else:
                    predictions_by_depth[depth] = _predict_per_tree(
                        leaf,
                        region.nodes,
                        held_out_rows,
                        depth and depth - leaf["depth"],
                    )
            partial_sums = [
                predictions_by_depth[depth][get_tree_ids(leaf) < trees].sum(
                    axis=0, dtype=np.int64
                )
                for trees, depth in cuts
            ]
            return np.array(partial_sums)

        def accumulate_partial_sums(batches: Iterator[LeafRegion]) -> pa.Table:
            partial_sums = 0
            for region in batches:
                held_out_rows = region.held
                partial_sums = partial_sums + compute_partial_sums(region)
            return pa.table(
                [
                    held_out_rows[ROW_ID].copy(),
                    held_out_rows[LABEL].copy(),
                    *partial_sums,
                ],
                [ROW_ID, LABEL, *part_cols],
            )

        schema = ", ".join(
            [f"{ROW_ID} long, {LABEL} double", *(f"{name} long" for name in part_cols)]
        )
        return sum_by_row(
            _grow_subtrees(
                binned, sample, growth, crowns, accumulate_partial_sums, schema
            )
        )

    def sum_by_row(parts: DataFrame) -> DataFrame:
        return parts.groupBy(ROW_ID, LABEL).agg(
            *(expr(f"sum({name}) AS {name}") for name in part_cols)
        )

    baseline, unit = sample.scale
    error_exprs = [
        F.sum((baseline + unit * col(name) / cut[0] - col(LABEL)) ** 2)
        for name, cut in zip(part_cols, cuts)
    ]
    with scratch_scope(binned.blocks.sparkSession):
        waves = grow_top_trees(
            binned, sample, max(trees for trees, _ in cuts), growth, keeps_trees=False
        )
        return list(
            sum_by_row(_materialize_waves(map(score_wave, waves)))
            .agg(*error_exprs)
            .first()
        )
