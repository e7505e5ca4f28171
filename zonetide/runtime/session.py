"""Helpers for creating Spark sessions and running concurrent jobs."""

import json
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10

# Performance tuning only: none of these affect results.
SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. The master and resources are left to `spark-submit`."""
    builder = SparkSession.builder.appName("zonetide")
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of `spark` plus `overrides`, leaving `spark` unchanged."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **overrides}.items():
        # Non-modifiable Spark configs are application-wide; filesystem configs are per session.
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    return new_session


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a case-sensitive clone, for data-derived column names that may differ only in case."""
    return clone_session(spark, {"spark.sql.caseSensitive": "true"})


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so it needs no Python worker."""
    rows_array = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
