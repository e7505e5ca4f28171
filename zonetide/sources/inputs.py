"""Input backends for a study. Each exposes the same source tables under the same names."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonetide.sources.catalog import (
    BIRTHS,
    IMMIGRATION,
    SOURCES,
    VEHICLE_AGES,
    CsvSource,
)
from zonetide.sources.folder import load_folder
from zonetide.sources.geojson import Shapes, read_shapes
from zonetide.sources.landing import LoadedSources, load_sources, read_landing_folder
from zonetide.sources.tables import SCHEMAS, TableLoader, read_label_lists, read_table

_RATE_SOURCES = {source.name: source for source in (BIRTHS, IMMIGRATION)}


def get_typed_source(tables: TableLoader, name: str) -> DataFrame:
    """Return a source's rows from the typed tables. Births and immigration share one table."""
    if name in _RATE_SOURCES:
        rates = tables("tasas").filter(col("fuente") == name)
        return rates.drop("fuente").toDF(*_RATE_SOURCES[name].types)
    return tables(name)


class TableInputs:
    """Inputs read from typed Parquet tables in a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def source(self, name: str) -> DataFrame:
        """Return a source's typed, uncleaned rows. Place registers are combined in one table."""
        return get_typed_source(partial(read_table, self.spark, self.data_dir), name)

    def rejected_files(self) -> DataFrame | None:
        """Return the source files that failed to load, or None if the inputs aren't raw files."""
        return None

    @cached_property
    def label_lists(self) -> DataFrame:
        """The lookup table that maps labels to categories."""
        return read_label_lists(self.spark, self.data_dir)

    @cached_property
    def landing(self) -> DataFrame:
        """The landing table, with one row per input file."""
        return read_table(self.spark, self.data_dir, "ficheros")

    @cached_property
    def shapes(self) -> Shapes:
        """The zone shapes parsed from the landing table."""
        return read_shapes(self.landing)


class LandingInputs(TableInputs):
    """Inputs parsed from raw CSV files in the data folder's landing table."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        sources: Sequence[CsvSource] = (*SOURCES, VEHICLE_AGES),
    ):
        super().__init__(spark, data_dir)
        self.sources = sources

    @cached_property
    def _loaded(self) -> LoadedSources:
        return load_sources(self.landing, self.sources)

    def source(self, name: str) -> DataFrame:
        return self._loaded.table(name)

    def rejected_files(self) -> DataFrame:
        return self._loaded.rejected_files()


class FolderInputs(LandingInputs):
    """Inputs read from raw files in one folder per source, plus a top-level `categorias.csv`."""

    @cached_property
    def _loaded(self) -> LoadedSources:
        return load_folder(self.spark, self.data_dir, self.sources)

    @cached_property
    def landing(self) -> DataFrame:
        """A landing table of only the GeoJSON files, each of which is a single JSON document."""
        return read_landing_folder(self.spark, self.data_dir, sources=())

    @cached_property
    def label_lists(self) -> DataFrame:
        path = f"{self.data_dir}/categorias.csv"
        return self.spark.read.csv(path, SCHEMAS["categorias"], header=True, escape='"')
