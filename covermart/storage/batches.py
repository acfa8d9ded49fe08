"""Parquet tables written in streaming micro-batches.

After a failure, Spark replays the last batch with the same batch ID. Writes are idempotent: each
batch has its own directory, which the replay overwrites, so no rows are lost or duplicated.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StructField, StructType

from covermart.operators.joins import semi_join
from covermart.storage.parquet import table_writer
from covermart.storage.scratch import resolve_hadoop_path

_MAX_CHECKS_PER_SNAPSHOT = 8


class BatchLog:
    """An append-only table. Readers see only committed batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._made: set[int] = set()

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return it as read back from storage."""
        folder = self._batch_folder(batch_id)
        writer = table_writer(df)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder
        )
        self._made.add(batch_id)
        return self._spark.read.schema(self._schema).parquet(folder)

    def discard_own(self, before: int) -> None:
        """Delete this instance's batches with IDs below ``before``, keeping those of other runs."""
        for batch_id in [
            written_id for written_id in self._made if written_id < before
        ]:
            fs, path = resolve_hadoop_path(self._spark, self._batch_folder(batch_id))
            fs.delete(path, True)
            self._made.remove(batch_id)

    def batch_ids(self, before: float = math.inf) -> list[int]:
        """Return the committed batch IDs below ``before``, in ascending order."""
        fs, pattern = resolve_hadoop_path(
            self._spark, f"{self._folder}/batch=*/_SUCCESS"
        )
        success_markers = fs.globStatus(pattern)
        dir_names = [
            marker.getPath().getParent().getName() for marker in success_markers or []
        ]
        committed_ids = [int(name.removeprefix("batch=")) for name in dir_names]
        return sorted(batch_id for batch_id in committed_ids if batch_id < before)

    def stored_bytes(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches on disk, in bytes."""
        resolved_paths = [
            resolve_hadoop_path(self._spark, self._batch_folder(batch_id))
            for batch_id in batch_ids
        ]
        return sum(
            fs.getContentSummary(path).getLength() for fs, path in resolved_paths
        )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch ID in the ``batch`` column."""
        read_schema = StructType([*self._schema, StructField("batch", LongType())])
        if not batch_ids:
            null_exprs = [
                f"cast(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in read_schema
            ]
            return self._spark.range(0).selectExpr(*null_exprs)
        reader = self._spark.read.schema(read_schema).option("basePath", self._folder)
        return reader.parquet(*map(self._batch_folder, batch_ids))

    def read(self, before: float = math.inf) -> DataFrame:
        """Read all committed batches, or only those with IDs below ``before``."""
        return self.read_batches(self.batch_ids(before)).drop("batch")

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self._folder}/batch={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, upserted in batches. Null is a valid key value.

    An upsert writes only the changed rows, so its cost scales with batch size, not table size.
    Reads return the latest row per key. The table is compacted into a new full snapshot once the
    changes exceed the last snapshot in size or too many change batches accumulate. This run's
    directories superseded by the previous snapshot are then deleted, which keeps the directory
    count bounded for a long-running job.

    Args:
        keep: SQL predicate on each key's latest row; keys that fail it are treated as deleted.
        compact_after: Number of batches between compaction checks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        keep: str = "true",
        compact_after: int = 32,
    ):
        self._changes = BatchLog(spark, f"{folder}/changes", schema)
        self._snapshots = BatchLog(spark, f"{folder}/snapshots", schema)
        self._columns = schema.names
        self._keys = keys
        self._keep = keep
        self._compact_after = compact_after

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the rows as stored."""
        written_df = self._changes.append(df, batch_id)
        if (batch_id + 1) % self._compact_after == 0:
            self._compact(batch_id)
        return written_df

    def read(
        self, before: float = math.inf, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state prior to batch ID ``before``.

        ``among`` filters on a subset of key columns; only matching rows are shuffled and returned.
        """
        snapshot_ids, change_ids = self._parts(before)
        versions_df = self._versions(snapshot_ids, change_ids)
        if among is not None and (snapshot_ids or change_ids):
            versions_df = semi_join(versions_df, among)
        return self.newest(versions_df)

    def versions(self, before: float = math.inf) -> DataFrame:
        """Return the rows ``read`` merges, including superseded versions, with their ``batch``."""
        return self._versions(*self._parts(before))

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Given all versions of some keys, return each key's latest row if it passes ``keep``."""
        value_cols_sql = ", ".join(
            column for column in self._columns if column not in self._keys
        )
        return (
            versions_df.groupBy(*self._keys)
            .agg(expr(f"max_by(struct({value_cols_sql}), batch) AS newest"))
            .selectExpr(
                *[c if c in self._keys else f"newest.{c}" for c in self._columns]
            )
            .filter(self._keep)
        )

    def _compact(self, batch_id: int) -> None:
        snapshot_ids, change_ids = self._parts(before=batch_id + 1)
        too_many_batches = (
            len(change_ids) >= _MAX_CHECKS_PER_SNAPSHOT * self._compact_after
        )
        if too_many_batches or self._changes.stored_bytes(
            change_ids
        ) > self._snapshots.stored_bytes(snapshot_ids):
            self._snapshots.append(
                self.newest(self._versions(snapshot_ids, change_ids)), batch_id
            )
            if snapshot_ids:
                self._snapshots.discard_own(before=snapshot_ids[0])
                self._changes.discard_own(before=snapshot_ids[0] + 1)

    def _parts(self, before: float) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self._snapshots.batch_ids(before)[-1:]
        last_compacted_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batch_ids(before)
            if batch_id > last_compacted_id
        ]

    def _versions(self, snapshot_ids: list[int], change_ids: list[int]) -> DataFrame:
        versions_df = self._changes.read_batches(change_ids)
        if snapshot_ids:
            versions_df = versions_df.unionByName(
                self._snapshots.read_batches(snapshot_ids)
            )
        return versions_df
