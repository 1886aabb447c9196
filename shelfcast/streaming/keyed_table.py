"""A merge-on-read table that supports upserts and deletes by key.

The table is plain Parquet, hash-partitioned on its first key column and sorted by key. Each version adds
change files to the affected partitions, and readers merge them with the partition's snapshot. A partition
that accumulates enough change files is compacted into a new snapshot. Unaffected partitions are neither
read nor written, because each version's index lists the files of every partition.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by, pmod, struct
from pyspark.sql.types import StructType

from shelfcast.sources.files import list_names, read_json, write_json
from shelfcast.sources.versions import Versions
from shelfcast.streaming.runs import publish_once

REMOVED, PART = "_removed", "key_part"
SNAPSHOT_EVERY = 20


def _upsert(rows: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply upserts and deletes using null-safe key matching. ``changes`` must have one row per key."""
    changed_keys_df = changes.select(
        *(col(name).alias(f"_changed_{name}") for name in key)
    )
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(f"_changed_{name}")) for name in key)
    )
    unchanged_df = rows.join(changed_keys_df, join_condition, "left_anti")
    return unchanged_df.unionByName(changes.filter(~col(REMOVED)).select(*rows.columns))


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table stored at ``location``, with one row per ``key``."""

    spark: SparkSession
    location: str
    key: Sequence[str]

    @property
    def versions(self) -> Versions:
        """The table's version store. Version numbers are consecutive."""
        return Versions(self.spark, self.location)

    def create(self, rows: DataFrame) -> None:
        """Write the initial rows, unless the table already exists.

        As with streaming state, the partition count is fixed to ``spark.sql.shuffle.partitions`` at creation.
        """

        def write_version(folder: str) -> None:
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            snapshot_paths = self._write(rows, num_partitions, f"{folder}/snapshot")
            parts = [
                {"snapshot": snapshot_paths.get(part_id), "changes": []}
                for part_id in range(num_partitions)
            ]
            write_json(
                self.spark,
                f"{folder}/index.json",
                {"schema": rows.schema.jsonValue(), "parts": parts},
            )

        publish_once(self.versions, 0, write_version)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version of the table, or the version preceding ``before``.

        ``matching`` filters the result to the given values of the first key column. The scan is pruned
        to the partitions of those values, and to the row groups within their min/max range.
        """
        schema, parts = self._index(before)
        if matching is None:
            return self._current(schema, parts)
        key_col = col(self.key[0])
        part_ids, min_key, max_key = matching.agg(
            collect_set(self._part(len(parts))), F.min(key_col), F.max(key_col)
        ).first()
        df = self._current(schema, [parts[part_id] for part_id in part_ids]).filter(
            key_col.between(min_key, max_key)
        )
        return df.join(matching, self.key[0], "left_semi").select(*df.columns)

    def merge(self, changes: DataFrame, version: int) -> None:
        """Upsert ``changes`` (one row per key) as the given version. Keys with ``_removed`` true are deleted."""
        if REMOVED not in changes.columns:
            changes = changes.withColumn(REMOVED, lit(False))

        def write_version(folder: str) -> None:
            schema, parts = self._index(version)
            for part_id, path in self._write(
                changes, len(parts), f"{folder}/changes"
            ).items():
                parts[part_id]["changes"].append(path)
            if to_compact := [
                part_id
                for part_id, part in enumerate(parts)
                if len(part["changes"]) >= SNAPSHOT_EVERY
            ]:
                compacted_df = self._current(
                    schema, [parts[part_id] for part_id in to_compact]
                )
                snapshot_paths = self._write(
                    compacted_df, len(parts), f"{folder}/snapshot"
                )
                for part_id in to_compact:
                    parts[part_id] = {
                        "snapshot": snapshot_paths.get(part_id),
                        "changes": [],
                    }
            write_json(
                self.spark,
                f"{folder}/index.json",
                {"schema": schema.jsonValue(), "parts": parts},
            )

        publish_once(self.versions, version, write_version)

    def _part(self, num_partitions: int) -> Column:
        return pmod(F.hash(self.key[0]), lit(num_partitions))

    def _index(self, before: int | None) -> tuple[StructType, list[dict]]:
        version_dir = (
            self.versions.latest() if before is None else self.versions.find(before - 1)
        )
        if version_dir is None:
            raise FileNotFoundError(
                f"The table at {self.location} has no version {before - 1}"
            )
        index = read_json(self.spark, f"{version_dir}/index.json")
        return StructType.fromJson(index["schema"]), index["parts"]

    def _write(
        self, rows: DataFrame, num_partitions: int, folder: str
    ) -> dict[int, str]:
        """Write the rows and return the path of each non-empty partition, relative to the table location."""
        partitioned_df = rows.withColumn(PART, self._part(num_partitions)).hint(
            "rebalance", PART
        )
        partitioned_df.sortWithinPartitions(PART, *self.key).write.partitionBy(
            PART
        ).parquet(folder)
        names = [
            name for name in list_names(self.spark, folder) if name.startswith(PART)
        ]
        return {
            int(name.partition("=")[2]): f"{folder}/{name}".removeprefix(
                f"{self.location}/"
            )
            for name in names
        }

    def _current(self, schema: StructType, parts: Sequence[Mapping]) -> DataFrame:
        """Read the snapshots of the given partitions and apply their change files."""

        def scan(paths: list[str], read_schema: StructType) -> DataFrame:
            reader = self.spark.read.schema(read_schema).option(
                "recursiveFileLookup", True
            )
            return reader.parquet(*(f"{self.location}/{path}" for path in paths))

        snapshot_df = scan(
            [part["snapshot"] for part in parts if part["snapshot"]], schema
        )
        layer_paths = defaultdict(list)
        for part in parts:
            for layer, path in enumerate(part["changes"]):
                layer_paths[layer].append(path)
        if not layer_paths:
            return snapshot_df
        change_schema = snapshot_df.withColumn(
            REMOVED, lit(None).cast("boolean")
        ).schema
        layer_dfs = [
            scan(paths, change_schema).withColumn("_layer", lit(layer))
            for layer, paths in layer_paths.items()
        ]
        changes_df = reduce(DataFrame.unionByName, layer_dfs)
        if len(layer_paths) > 1:
            value_struct = struct(
                *(name for name in change_schema.names if name not in self.key)
            )
            changes_df = changes_df.groupBy(*self.key).agg(
                max_by(value_struct, "_layer").alias("newest")
            )
            changes_df = changes_df.select(*self.key, "newest.*")
        return _upsert(snapshot_df, changes_df, self.key)
