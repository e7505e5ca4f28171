"""The layout of an output folder."""

import logging

from pyspark.sql import DataFrame, SparkSession

from zonetide.columns import YEAR
from zonetide.runtime.scratch import new_scratch_path
from zonetide.runtime.session import case_sensitive_session
from zonetide.sinks.geojson import write_feature_collections
from zonetide.sinks.layer import Layer, PartitionedTables
from zonetide.study import DEFAULT_STUDY, Study

logger = logging.getLogger(__name__)

PANEL_TABLE = "dataset"


class Workspace:
    """An output folder and the study whose results it holds.

    If `folder` is omitted, a new one is created under the cluster's shared folder. Tables that
    depend on the study's years are tagged with the year range, so that a step can't read tables
    built for other years. With `compress_layers`, the CSV files of the first and second layers are
    gzipped; all other outputs stay uncompressed.

    Attributes:
        spark: The session for reading inputs. Case-sensitive if column names come from the data.
        first_layer: The cleaned sources at yearly grain.
        second_layer: The conformed tables.
        results: The panel and the tables derived from it.
        analysis: Rankings and model diagnostics.
        reports: Rejected files and rows, and the first layer's column statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        study: Study = DEFAULT_STUDY,
        compress_layers: bool = False,
    ):
        spark = case_sensitive_session(spark) if study.categories_from_data else spark
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")
        self.study = study
        period_tag = f"the years {study.min_year}-{study.max_year}"
        self.first_layer = Layer(
            spark, f"{self.folder}/l1", period_tag, compress_layers
        )
        self.second_layer = Layer(
            spark, f"{self.folder}/l2", period_tag, compress_layers
        )
        self.results = Layer(spark, f"{self.folder}/results", period_tag)
        self.analysis = Layer(spark, f"{self.folder}/analysis", period_tag)
        self.reports = Layer(spark, f"{self.folder}/reports")

    @property
    def model_path(self) -> str:
        """The path of the saved clustering model."""
        return f"{self.folder}/models/change_clusters.json"

    def map_path(self, name: str) -> str:
        """Return the folder for a map's GeoJSON files."""
        return f"{self.folder}/maps/{name}"

    def save_map(self, name: str, features: DataFrame) -> int:
        """Write a table with a `geometry` column as GeoJSON, and return the feature count."""
        return write_feature_collections(features, self.map_path(name))

    def save_panel(self, panel: DataFrame) -> int:
        """Save the panel partitioned by year, and return its row count."""
        partitioned_panel = PartitionedTables(
            panel, YEAR, self.study.years, keep_column=True
        )
        return self.results.save({PANEL_TABLE: partitioned_panel})[PANEL_TABLE].n_rows

    def load_panel(self) -> DataFrame:
        """Load the saved panel."""
        return self.results.load(PANEL_TABLE)

    def set_aside(self, name: str, rejected_df: DataFrame | None) -> None:
        """Save a step's rejected records as a report, and log a warning if there are any."""
        if rejected_df is not None and (
            n_rows := self.reports.save({name: rejected_df})[name].n_rows
        ):
            logger.warning("%d rows set aside in %s", n_rows, self.reports.path(name))
