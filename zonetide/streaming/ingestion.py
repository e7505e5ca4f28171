"""Streaming ingestion of CSV files into source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonetide.runtime.scratch import cached
from zonetide.runtime.session import run_concurrently
from zonetide.sinks.source_tables import SourceTableStore
from zonetide.sources.catalog import SOURCES, CsvSource
from zonetide.sources.delimited import CsvFiles
from zonetide.sources.landing import (
    FILES_PARTITION,
    LoadedSources,
    with_partition_column,
)
from zonetide.streaming.arrivals import StreamingView


def ingest_source_tables(
    files: DataFrame, folder: str, sources: Sequence[CsvSource] = SOURCES
) -> StreamingView[SourceTableStore]:
    """Append each incoming file's typed records to its source's table, exactly once.

    Each source has a table with its own schema, and a separate metadata table lists all files,
    including rejected ones. Each micro-batch is parsed once and written to its own partition in
    each table, so retries are idempotent: a replayed batch overwrites its previous output.
    """
    store = SourceTableStore(files.sparkSession, f"{folder}/sources", sources)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_partition(name: str, df: DataFrame) -> None:
            df.write.parquet(f"{store.path(name)}/part={batch_id}", "overwrite")

        with cached(
            with_partition_column(CsvFiles(batch_df, sources).raw_rows())
        ) as raw_rows:
            loaded_sources = LoadedSources(raw_rows, sources)
            source_names = [
                row.fuente for row in raw_rows.select("fuente").distinct().collect()
            ]
            run_concurrently(
                store.spark,
                lambda name: write_partition(
                    name, loaded_sources.records(name).drop("fuente")
                ),
                source_names,
            )
            write_partition(FILES_PARTITION, loaded_sources.files())

    writer = files.writeStream.foreachBatch(process_batch)
    return StreamingView(
        writer.option("checkpointLocation", f"{folder}/checkpoint"), lambda: store
    )
