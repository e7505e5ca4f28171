"""Checkpoint and stage intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from zonetide.runtime import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured in `spark.checkpoint.dir`.

    It may be unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="zonetide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/zonetide/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint `table` and truncate its lineage, for results that are read more than once."""
    get_shared_folder(table.sparkSession)
    # toDF assigns new expression IDs to the columns. Without them, joining the result back to
    # its source can fail with ambiguous column references.
    return table.toDF(*table.columns).checkpoint()


def stage(table: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like `materialize`, but write Parquet so that later reads prune partitions and columns."""
    spark = table.sparkSession
    folder = new_scratch_path(spark, "staged")
    files.make_temporary_folder(spark, folder)
    table.write.parquet(folder, mode="append", partitionBy=partition_by)
    return spark.read.schema(table.schema).parquet(folder)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist `table` within the context. Lost partitions are recomputed, and no files remain."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()
