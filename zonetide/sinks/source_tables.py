"""Ingested data: one typed Parquet table per source, plus a table of the loaded files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, expr, lit

from zonetide.operators.joins import union_tables
from zonetide.runtime import files as storage
from zonetide.runtime.session import create_literal_table
from zonetide.sources.catalog import SOURCES, CsvSource
from zonetide.sources.delimited import REJECTED
from zonetide.sources.landing import FILES_PARTITION

_FILES_SCHEMA = "id_fichero bigint, fuente string, ruta string, binding string, digest string, n_rows bigint"


@dataclass(frozen=True)
class SourceTableStore:
    """A folder with one table per source. Each record carries its file id and record number."""

    spark: SparkSession
    folder: str
    sources: Sequence[CsvSource] = SOURCES

    def path(self, name: str) -> str:
        """Return the path of a source's table, or of `FILES_PARTITION`."""
        return f"{self.folder}/{name}"

    def _read(self, name: str, schema: str) -> DataFrame:
        if not storage.exists(self.spark, self.path(name)):
            return create_literal_table(self.spark, [], f"{schema}, part int")
        return self.spark.read.schema(f"{schema}, part int").parquet(self.path(name))

    def records(self, name: str) -> DataFrame:
        """Read a source's records with their lineage columns and the `part` partition column."""
        source = {source.name: source for source in self.sources}[name]
        return self._read(name, f"id_fichero bigint, record_no bigint, {source.schema}")

    def table(self, name: str) -> DataFrame:
        """Read a source's records without the lineage and partition columns."""
        return self.records(name).drop("id_fichero", "record_no", "part")

    def files(self) -> DataFrame:
        """Return all loaded and rejected files. Only a sync populates `digest` and `n_rows`."""
        return self._read(FILES_PARTITION, _FILES_SCHEMA).drop("part")

    def rejected_files(self) -> DataFrame:
        """Return the files that produced no records because their columns couldn't be resolved."""
        rejected_df = self.files().filter(col("binding") == REJECTED)
        return rejected_df.select("id_fichero", "fuente", "ruta")

    def row_counts(self, count_column: str = "n_rows") -> DataFrame:
        """Count saved records per file that has any, and list their partitions in `parts`."""
        lineage_df = union_tables(
            self.records(source.name).select(
                "id_fichero", lit(source.name).alias("fuente"), "part"
            )
            for source in self.sources
        )
        by_file = (
            lineage_df.groupBy(*lineage_df.columns)
            .count()
            .groupBy("id_fichero", "fuente")
        )
        return by_file.agg(
            F.sum("count").alias(count_column), collect_list("part").alias("parts")
        )

    def summary(self) -> DataFrame:
        """Count files, rejected files and saved records for each source with at least one file."""
        files_with_counts = self.files().join(
            self.row_counts("saved"), ["id_fichero", "fuente"], "left"
        )
        return files_with_counts.groupBy("fuente").agg(
            count("*").alias("n_files"),
            count_if(col("binding") == REJECTED).alias("n_rejected"),
            expr("coalesce(sum(saved), 0) AS n_rows"),
        )
