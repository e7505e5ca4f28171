"""Incrementally sync the source tables after the publisher adds, corrects or withdraws files."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
)

from zonetide.functions.quoting import sql_constant
from zonetide.operators.joins import broadcast_if_small
from zonetide.operators.partitioning import get_task_count
from zonetide.runtime.scratch import stage
from zonetide.runtime.session import run_concurrently
from zonetide.sinks.guard import check_safe_to_overwrite
from zonetide.sinks.source_tables import SourceTableStore
from zonetide.sources.landing import FILES_PARTITION, load_sources

# Files with consecutive ids share a partition, so that an update rewrites few partitions.
FILES_PER_PARTITION = 1000

# Each partition adds a folder and a file, so the count scales with source size, not file ids.
SOURCE_BYTES_PER_PARTITION = 32 << 20
MIN_PARTITIONS = 4
MAX_PARTITIONS = 1024

_FILE_KEY_COLUMNS = ["id_fichero", "fuente"]


def _detect_file_changes(store: SourceTableStore, landing: DataFrame) -> DataFrame:
    """Return the change status of every file in `landing` or in the store.

    A file is `intact` if it is unchanged and its stored row count matches the manifest.
    """
    digest_expr = "concat(codificacion, ':', sha2(contenido, 256)) AS digest"
    incoming_df = landing.selectExpr(
        *_FILE_KEY_COLUMNS, "ruta", digest_expr, "octet_length(contenido) AS n_bytes"
    )
    manifest_df = store.files().selectExpr(
        *_FILE_KEY_COLUMNS, "binding", "digest AS old_digest", "n_rows AS noted"
    )
    status_expr = """
        CASE WHEN digest IS NULL THEN 'withdrawn' WHEN old_digest IS NULL THEN 'added'
             WHEN digest != old_digest THEN 'corrected' ELSE 'unchanged' END"""
    return (
        incoming_df.join(manifest_df, _FILE_KEY_COLUMNS, "full")
        .join(store.row_counts("rows_before"), _FILE_KEY_COLUMNS, "full")
        .fillna(0, "rows_before")
        .withColumn("file_status", expr(status_expr))
        .withColumn("intact", expr("file_status = 'unchanged' AND rows_before = noted"))
    )


def _assign_partition(files: DataFrame) -> Column:
    """Return the partition for a file's newly loaded records. Retained records are not moved."""
    partition_counts = {
        name: min(
            max((n_bytes or 0) // SOURCE_BYTES_PER_PARTITION, MIN_PARTITIONS),
            MAX_PARTITIONS,
        )
        for name, n_bytes in files.groupBy("fuente").sum("n_bytes").collect()
    }
    n_partitions_expr = f"{sql_constant(partition_counts, 'map<string, int>')}[fuente]"
    return expr(f"int(pmod(id_fichero DIV {FILES_PER_PARTITION}, {n_partitions_expr}))")


def _overwrite_partitions(
    store: SourceTableStore, name: str, partitions: list[int], df: DataFrame
) -> None:
    path = store.path(name)
    observation = Observation()
    check_safe_to_overwrite(store.spark, path)
    # Rebalance by the partition column, or every task would write a file to every partition.
    rebalanced_df = df.hint("rebalance", "part").observe(
        observation, collect_set("part").alias("parts")
    )
    # A dynamic overwrite replaces partitions only after all rows have been read and written.
    rebalanced_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "part"
    )
    for empty_partition in set(partitions) - set(observation.get["parts"]):
        df.drop("part").limit(0).write.parquet(
            f"{path}/part={empty_partition}", "overwrite"
        )


def sync_sources(store: SourceTableStore, landing: DataFrame) -> DataFrame:
    """Sync the stored records to match a full load of `landing`, parsing only changed files.

    Returns one row per file with its `file_status` (added, corrected, withdrawn or unchanged) and
    its stored row counts, `rows_before` and `rows_after`. The file manifest is written last and
    files with incomplete records are reloaded, so an interrupted sync is safe to retry.
    """
    landing = landing.filter(
        col("fuente").isin([source.name for source in store.sources])
    )
    files = stage(_detect_file_changes(store, landing))
    stale_files = files.filter("NOT intact")
    new_partition = _assign_partition(files)
    partition_col = explode(array_append(coalesce("parts", array()), new_partition))
    affected_partitions = dict(
        stale_files.withColumn("part", partition_col)
        .groupBy("fuente")
        .agg(collect_set("part"))
        .collect()
    )
    # If the keys are too large to broadcast, a shuffle hash join avoids sorting the file contents.
    stale_keys = broadcast_if_small(
        stale_files.select(*_FILE_KEY_COLUMNS).hint("shuffle_hash")
    )
    loaded = load_sources(
        landing.join(stale_keys, _FILE_KEY_COLUMNS, "semi"),
        store.sources,
        get_task_count(landing),
    )

    def update_source(name: str) -> None:
        stale_ids = broadcast_if_small(
            stale_files.filter(col("fuente") == name).select("id_fichero")
        )
        retained_df = store.records(name).filter(
            col("part").isin(affected_partitions[name])
        )
        retained_df = retained_df.join(stale_ids, "id_fichero", "anti").withColumn(
            "fuente", lit(name)
        )
        new_df = loaded.records(name).withColumn("part", new_partition)
        _overwrite_partitions(
            store,
            name,
            affected_partitions[name],
            new_df.unionByName(retained_df).drop("fuente"),
        )

    run_concurrently(store.spark, update_source, affected_partitions)
    files = stage(
        files.join(
            loaded.files().selectExpr(*_FILE_KEY_COLUMNS, "binding AS new_binding"),
            _FILE_KEY_COLUMNS,
            "left",
        )
        .join(store.row_counts("rows_after").drop("parts"), _FILE_KEY_COLUMNS, "left")
        .fillna(0, "rows_after")
    )
    if affected_partitions:
        manifest_df = files.filter("digest IS NOT NULL").selectExpr(
            *_FILE_KEY_COLUMNS,
            "ruta",
            "coalesce(new_binding, binding) binding",
            "digest",
            "rows_after n_rows",
        )
        check_safe_to_overwrite(store.spark, store.path(FILES_PARTITION))
        manifest_df.write.parquet(store.path(FILES_PARTITION), "overwrite")
    return files.select(*_FILE_KEY_COLUMNS, "file_status", "rows_before", "rows_after")


def summarize_sync(changes: DataFrame) -> DataFrame:
    """Aggregate the output of `sync_sources` into file and row counts per source and status."""
    row_totals = (F.sum(name).alias(name) for name in ("rows_before", "rows_after"))
    return changes.groupBy("fuente", "file_status").agg(
        count("*").alias("n_files"), *row_totals
    )
