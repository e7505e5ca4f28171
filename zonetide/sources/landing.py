"""Build a landing table from a folder and load all of its sources in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from zonetide.functions.predicates import all_in_allowed
from zonetide.functions.quoting import quote_literals
from zonetide.operators.joins import broadcast_if_small
from zonetide.operators.ranking import rank_within_groups
from zonetide.runtime import files as storage
from zonetide.runtime.scratch import stage
from zonetide.sources.catalog import (
    REGISTER_SOURCES,
    REGISTERS,
    SHAPES,
    SOURCES,
    CsvSource,
)
from zonetide.sources.delimited import (
    FILE,
    REJECTED,
    CsvFiles,
    passes_filters,
    typed_columns,
)
from zonetide.sources.tables import PLACE_REGISTERS

# Loaded rows are partitioned by source, with an extra partition for file metadata.
PARTITION_COLUMN = "tabla"
FILES_PARTITION = "files"

_RECORD_LINEAGE_COLUMNS = ("id_fichero", "fuente", "record_no")


def read_landing_folder(
    spark: SparkSession, folder: str, sources: Sequence[CsvSource] = SOURCES
) -> DataFrame:
    """Read a folder of CSV and GeoJSON files into a landing table.

    A file's source is the name of its parent folder, at any depth, as in `2021/renta/2018.csv`.
    File IDs follow path order within each source. Each file must fit in a single binary value, and
    zero-byte files are skipped; `load_folder` has neither limitation.
    """
    encodings = {
        SHAPES: "utf-8",
        **{source.name: source.encoding for source in sources},
    }
    source_files = (
        spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
        .withColumn("fuente", expr("split_part(path, '/', -2)"))
        .withColumn(
            "source_no",
            expr(f"array_position(array({quote_literals(encodings)}), fuente)"),
        )
        .filter("source_no > 0")
    )
    file_ranks = rank_within_groups(
        source_files.select("fuente", "path"), ["fuente"], ["path"]
    )
    prefix = storage.qualify_path(spark, folder)
    return source_files.join(
        broadcast_if_small(file_ranks), ["fuente", "path"]
    ).selectExpr(
        f"position * {len(encodings)} + source_no AS id_fichero",
        "fuente",
        f"substring(path, {len(prefix) + 2}) AS ruta",
        f"elt(int(source_no), {quote_literals(encodings.values())}) AS codificacion",
        "content AS contenido",
    )


def with_partition_column(raw_rows: DataFrame) -> DataFrame:
    """Add `PARTITION_COLUMN`: the source name for records, `FILES_PARTITION` for metadata rows."""
    return raw_rows.withColumn(
        PARTITION_COLUMN, expr(f"if(record_no = 0, '{FILES_PARTITION}', fuente)")
    )


@dataclass(frozen=True)
class LoadedSources:
    """Materialized raw rows. Each table reads only its partition and casts only its own columns."""

    rows: DataFrame
    sources: Sequence[CsvSource] = SOURCES

    @classmethod
    def of(cls, raw_rows: DataFrame, sources: Sequence[CsvSource]) -> "LoadedSources":
        """Stage raw rows so that the files are parsed once instead of once per source."""
        return cls(stage(with_partition_column(raw_rows), PARTITION_COLUMN), sources)

    def _partitions(self, *names: str) -> DataFrame:
        return self.rows.filter(f"{PARTITION_COLUMN} IN ({quote_literals(names)})")

    def records(self, name: str) -> DataFrame:
        """Return a source's typed records that pass its `keep` filter.

        The leading columns are `id_fichero`, `fuente` and `record_no`.
        """
        source = {source.name: source for source in self.sources}[name]
        records = self._partitions(name).select(
            *_RECORD_LINEAGE_COLUMNS, *typed_columns(source)
        )
        return records.filter(all_in_allowed(source.keep)) if source.keep else records

    def table(self, name: str) -> DataFrame:
        """Return one source's records, or those of all place registers for `PLACE_REGISTERS`."""
        if name != PLACE_REGISTERS:
            return self.records(name).drop(*_RECORD_LINEAGE_COLUMNS)
        listings = self._partitions(*REGISTERS).select(
            struct("id_fichero", "record_no").alias("fila"),
            col(PARTITION_COLUMN).alias("registro"),
            *typed_columns(REGISTER_SOURCES[0]),
        )
        register_sources = [
            source for source in self.sources if source.name in REGISTERS
        ]
        return listings.filter(passes_filters(register_sources, "registro"))

    def files(self) -> DataFrame:
        """Return one row per file, with its header binding status."""
        return self._partitions(FILES_PARTITION).select(*FILE)

    def rejected_files(self) -> DataFrame:
        """Return the files that were rejected because their columns couldn't be resolved."""
        return self.files().filter(col("binding") == REJECTED).drop("binding")


def load_sources(
    files: DataFrame, sources: Sequence[CsvSource] = SOURCES, n_tasks: int | None = None
) -> LoadedSources:
    """Parse all sources in a landing table in a single pass. See `CsvFiles` for `n_tasks`."""
    return LoadedSources.of(CsvFiles(files, sources, n_tasks).raw_rows(), sources)
