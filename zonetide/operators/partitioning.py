"""Helpers for choosing partition counts."""

from pyspark.sql import DataFrame


def get_task_count(df: DataFrame) -> int:
    """Return the task count for expensive work: one per input partition, at least one per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return n_cores if df.isStreaming else max(n_cores, df.rdd.getNumPartitions())
