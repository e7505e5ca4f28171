"""Keyed Parquet tables maintained by streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from zonetide.operators.grouping import deduplicate_by_key
from zonetide.operators.joins import broadcast_if_small
from zonetide.runtime import files
from zonetide.runtime.session import create_literal_table

_BATCH_COLUMN = "batch"
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, updated by batches of upserts.

    Each batch writes only its changed rows to its own partition, and readers take the latest row
    per key. Write cost therefore scales with the changes rather than the table size, retrying a
    failed batch is idempotent, and a crash can't corrupt earlier rows.

    Every `snapshot_every` batches a full snapshot is written instead, which bounds the number of
    partitions a reader must merge. A batch locates those partitions by batch id, so its cost
    doesn't grow with the stream's history. Partitions older than the previous snapshot are no
    longer needed and may be expired.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 16

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write and commit a batch, which must have at most one row per key. Ids start at 0."""
        path = self._path(batch_id)
        changes_path = self._changes_path(batch_id)
        changes.write.parquet(changes_path, mode="overwrite")
        if path != changes_path:
            batch_df = self.written_by(batch_id).withColumn(
                _BATCH_COLUMN, lit(batch_id)
            )
            snapshot = self._merged(
                self._versions(before=batch_id).unionByName(batch_df)
            )
            snapshot.write.parquet(path, mode="overwrite")
        files.write_text(self.spark, f"{path}/{_COMMIT_MARKER}", "")

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows that the given batch passed to `upsert`."""
        return self.spark.read.schema(self.schema).parquet(self._changes_path(batch_id))

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        names = files.list_names(self.spark, self.folder)
        batch_ids = [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{_BATCH_COLUMN}=")
        ]
        return self._merged(self._versions(before=max(batch_ids, default=0) + 1))

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the rows matching the keys in `keys_df`, as they were prior to batch `before`."""
        return self.matching(broadcast_if_small(keys_df), before)

    def matching(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Like `lookup`, but leave the decision to broadcast `keys_df` to the caller."""
        return self._merged(self.unmerged(keys_df, before))

    def unmerged(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the row versions that `matching` merges: one per key and `batch` that wrote it."""
        versions = self._versions(before)
        return versions.join(keys_df, keys_df.columns, "left_semi").select(
            *versions.columns
        )

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{_BATCH_COLUMN}={batch_id}"

    def _changes_path(self, batch_id: int) -> str:
        if batch_id > 0 and self._is_snapshot(batch_id):
            return f"{self.folder}/_changes/{batch_id}"
        return self._path(batch_id)

    def _is_snapshot(self, batch_id: int) -> bool:
        return batch_id % self.snapshot_every == 0

    def _versions(self, before: int) -> DataFrame:
        """Read the committed batches prior to `before`, starting from their latest snapshot."""
        paths = []
        for batch_id in reversed(range(before)):
            path = self._path(batch_id)
            if files.exists(self.spark, f"{path}/{_COMMIT_MARKER}"):
                paths.append(path)
                if self._is_snapshot(batch_id):
                    break
        schema = f"{self.schema}, {_BATCH_COLUMN} bigint"
        if not paths:
            return create_literal_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _merged(self, versions: DataFrame) -> DataFrame:
        return deduplicate_by_key(versions, self.keys, -col(_BATCH_COLUMN)).drop(
            _BATCH_COLUMN
        )


class AdditiveUpsertTable(UpsertTable):
    """An `UpsertTable` that sums each key's values across batches instead of replacing them."""

    def _merged(self, versions: DataFrame) -> DataFrame:
        df = versions.drop(_BATCH_COLUMN)
        sums = (F.sum(name).alias(name) for name in df.columns if name not in self.keys)
        return df.groupBy(*self.keys).agg(*sums).select(*df.columns)
