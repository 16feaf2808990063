"""Parquet tables updated incrementally in numbered batches.

Each batch is written to its own directory and is visible only once it has a commit marker. Write
cost is therefore proportional to batch size, interrupted writes cannot corrupt the table, and
replayed batches are detected by ID. Concurrent writers are not supported.

Directories superseded by compaction or a snapshot are no longer read. A table instance deletes
only those it wrote itself; cleanup of directories from earlier runs is left to their owner.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetmart.operators.dedup import last_per_key
from fleetmart.operators.key_filter import probe_bloom_filter, build_bloom_filter
from fleetmart.operators.rows import no_rows, union_all
from fleetmart.sources import filesystem

BATCH = "batch"
_BATCH_FOLDER = re.compile(rf"{BATCH}=([0-9]+)")


class BatchTable:
    """An append-only table that commits each batch exactly once.

    If `schema` is omitted, it is inferred from the latest batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._schema = schema
        self._written: set[str] = set()
        self._known_merges: dict[str, list[int]] = {}
        self._merged_into: dict[int, str] = {}

    def has(self, batch_id: int) -> bool:
        """Check whether the batch is committed, in either its own or a compacted directory."""
        return self._is_complete(self._path(batch_id)) or batch_id in self._merges()

    def batches(self, after: int = -1, through: int | None = None) -> list[int]:
        """Return the committed batch IDs in `(after, through]`, in ascending order."""
        compacted_paths = self._merges()
        batch_ids = sorted({*self._listed(), *compacted_paths})
        ids_in_range = [
            n for n in batch_ids if n > after and (through is None or n <= through)
        ]
        return [
            n
            for n in ids_in_range
            if n in compacted_paths or self._is_complete(self._path(n))
        ]

    def last_batch(self, through: int | None = None) -> int:
        """Return the latest committed batch ID up to and including `through`, or -1 if none."""
        descending_ids = sorted({*self._listed(), *self._merges()}, reverse=True)
        ids_in_range = (n for n in descending_ids if through is None or n <= through)
        return next(filter(self.has, ids_in_range), -1)

    def schema(self) -> StructType:
        """Return the table schema, which is empty if there is no declared schema and no batch."""
        if self._schema is not None:
            return self._schema
        last_batch_id = self.last_batch()
        if last_batch_id < 0:
            return StructType()
        return self.spark.read.parquet(self._location(last_batch_id)).drop(BATCH).schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless already committed, overwriting any output from a failed attempt."""
        if not self.has(batch_id):
            df.write.mode("overwrite").parquet(self._path(batch_id))
            self._complete(self._path(batch_id))

    def append_numbered(self, df: DataFrame) -> None:
        """Append all new batches in a single write, partitioned by the `batch` column."""
        incoming_ids = {row[BATCH] for row in df.select(BATCH).distinct().collect()}
        new_ids = sorted(incoming_ids - set(self.batches()))
        if new_ids:
            writer = (
                df.filter(F.col(BATCH).isin(new_ids)).hint("rebalance", BATCH).write
            )
            writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.folder, "overwrite", partitionBy=BATCH)
        for batch_id in new_ids:
            self._complete(self._path(batch_id))

    def compact(self, group_key_fn: Callable[[int], Hashable]) -> None:
        """Compact each group of batches into one directory and release the superseded directories.

        Rows retain their batch IDs. Compacted output is visible only once committed, so each row
        is still read exactly once after an interruption. Previously compacted batches stay
        together and are grouped by their first batch ID.
        """
        ids_by_location = defaultdict(list)
        locations_by_group = defaultdict(list)
        for batch_id in self.batches():
            ids_by_location[self._location(batch_id)].append(batch_id)
        for location, batch_ids in ids_by_location.items():
            locations_by_group[group_key_fn(batch_ids[0])].append(location)
        for locations in locations_by_group.values():
            if len(locations) > 1:
                batch_ids = sorted(
                    batch_id
                    for location in locations
                    for batch_id in ids_by_location[location]
                )
                compacted_path = f"{self.folder}/merged/{batch_ids[0]}-{batch_ids[-1]}-{len(batch_ids)}"
                df = self.read_numbered(batch_ids).hint("rebalance", BATCH)
                df.sortWithinPartitions(BATCH).write.parquet(
                    compacted_path, "overwrite"
                )
                filesystem.write_text(
                    self.spark, f"{compacted_path}/_BATCHES", json.dumps(batch_ids)
                )
                self._complete(compacted_path, "_MERGED")
                self._release(locations)

    def release(self, before: int) -> None:
        """Delete uncompacted batches with IDs below `before` that this instance wrote."""
        self._release(
            self._path(batch_id) for batch_id in self._listed() if batch_id < before
        )

    def read_numbered(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given committed batches (all by default), including the `batch` column."""
        schema = StructType([*self.schema(), StructField(BATCH, LongType())])
        requested_ids = list(self.batches() if batch_ids is None else batch_ids)
        compacted_paths = self._merges()
        dfs = []
        if uncompacted_paths := [
            self._path(batch_id)
            for batch_id in requested_ids
            if batch_id not in compacted_paths
        ]:
            reader = self.spark.read.schema(schema).option("basePath", self.folder)
            dfs.append(reader.parquet(*uncompacted_paths))
        if compacted_ids := [
            batch_id for batch_id in requested_ids if batch_id in compacted_paths
        ]:
            df = self.spark.read.schema(schema).parquet(
                *{compacted_paths[batch_id] for batch_id in compacted_ids}
            )
            dfs.append(
                df if batch_ids is None else df.filter(F.col(BATCH).isin(compacted_ids))
            )
        return union_all(dfs) if dfs else no_rows(self.spark, schema)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given committed batches (all by default)."""
        return self.read_numbered(batch_ids).drop(BATCH)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it is not committed."""
        return self.read(filter(self.has, [batch_id]))

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{BATCH}={batch_id}"

    def _location(self, batch_id: int) -> str:
        return self._merged_into.get(batch_id) or self._path(batch_id)

    def _listed(self) -> list[int]:
        names = filesystem.list_names(self.spark, self.folder)
        return [int(match[1]) for match in map(_BATCH_FOLDER.fullmatch, names) if match]

    def _merges(self) -> dict[int, str]:
        """Map each compacted batch ID to its directory, preferring the one with the most batches."""
        for name in filesystem.list_names(self.spark, f"{self.folder}/merged"):
            compacted_path = f"{self.folder}/merged/{name}"
            if compacted_path not in self._known_merges and self._is_complete(
                compacted_path, "_MERGED"
            ):
                batch_ids = json.loads(
                    filesystem.read_text(self.spark, f"{compacted_path}/_BATCHES")
                )
                for batch_id in batch_ids:
                    if len(self._known_merges.get(self._location(batch_id), ())) < len(
                        batch_ids
                    ):
                        self._merged_into[batch_id] = compacted_path
                self._known_merges[compacted_path] = batch_ids
        return self._merged_into

    def _is_complete(self, location: str, marker: str = "_SUCCESS") -> bool:
        return filesystem.exists(self.spark, f"{location}/{marker}")

    def _complete(self, location: str, marker: str = "_SUCCESS") -> None:
        filesystem.touch(self.spark, f"{location}/{marker}")
        self._written.add(location)

    def _release(self, locations: Iterable[str]) -> None:
        for location in self._written.intersection(locations):
            # Delete the marker first so that a partially deleted batch never appears committed.
            for target in (f"{location}/_SUCCESS", location):
                fs, path = filesystem.locate(self.spark, target)
                fs.delete(path, True)
            self._written.remove(location)


class KeyedTable:
    """A merge-on-read table with one current row per key, updated by batch upserts.

    The current row has the highest `version` column values, with ties broken by the latest batch.
    Reads merge the latest snapshot with subsequent batches. A new snapshot is written every
    `snapshot_every` batches to bound the read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str] = (),
        snapshot_every: int = 100,
    ):
        self.keys = list(keys)
        self._precedence = [*version, BATCH]
        self._snapshot_every = snapshot_every
        self._changes = BatchTable(spark, f"{folder}/changes", schema)
        self._snapshots = BatchTable(spark, f"{folder}/snapshots", schema)
        # This instance is the only writer, so it lists batches once and then tracks them in memory.
        self._snapshot: int | None = None
        self._since_snapshot: set[int] = set()

    def has(self, batch_id: int) -> bool:
        """Check whether the batch has been applied."""
        return self._changes.has(batch_id)

    def last_batch(self) -> int:
        """Return the latest applied batch ID, or -1 for a new table."""
        return max(self._changes.last_batch(), self._snapshots.last_batch())

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key. Replaying an applied batch is a no-op."""
        if self._snapshot is None:
            self._snapshot = self._snapshots.last_batch()
            self._since_snapshot = set(self._changes.batches(after=self._snapshot))
        if batch_id > self._snapshot:
            self._changes.append(df, batch_id)
            self._since_snapshot.add(batch_id)
        elif not self.has(batch_id):
            raise ValueError(
                f"Batch {batch_id} is older than the snapshot of batch {self._snapshot}."
            )
        if len(self._since_snapshot) >= self._snapshot_every:
            change_batch_ids = sorted(self._since_snapshot)
            self._snapshots.append(
                self._current(self._snapshot, change_batch_ids), change_batch_ids[-1]
            )
            # Retain the previous snapshot for in-flight readers.
            self._snapshots.release(before=self._snapshot)
            self._snapshot, self._since_snapshot = change_batch_ids[-1], set()

    def changes(self, after: int) -> DataFrame:
        """Read the change records from all batches with IDs greater than `after`."""
        return self._changes.read(self._changes.batches(after))

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current table state, or the state as of batch `through`."""
        snapshot_id = self._snapshots.last_batch(through)
        return self._current(snapshot_id, self._changes.batches(snapshot_id, through))

    def _current(self, snapshot_id: int, change_batch_ids: list[int]) -> DataFrame:
        """Merge changes into the snapshot or first batch, shuffling only possibly changed rows."""
        if snapshot_id >= 0:
            base_df = self._snapshots.read_numbered([snapshot_id])
        else:
            base_df = self._changes.read_numbered(change_batch_ids[:1])
            change_batch_ids = change_batch_ids[1:]
        if not change_batch_ids:
            return base_df.drop(BATCH)
        changes_df = self._changes.read_numbered(change_batch_ids)
        key = F.struct(*self.keys)
        base_df = probe_bloom_filter(
            base_df, key, build_bloom_filter(changes_df, key), "_touched"
        )
        versions_df = base_df.filter("_touched").drop("_touched").union(changes_df)
        latest_df = last_per_key(versions_df, self.keys, F.struct(*self._precedence))
        return (
            base_df.filter(~F.col("_touched"))
            .drop("_touched")
            .union(latest_df)
            .drop(BATCH)
        )
