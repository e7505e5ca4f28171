"""Jobs that ingest and validate the raw source files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from zonetide.operators.profiling import compute_control_totals, union_table_reports
from zonetide.plans import file_checks
from zonetide.sources import catalog, landing
from zonetide.sources.delimited import REJECTED, CsvFiles
from zonetide.sources.folder import load_folder
from zonetide.sources.geojson import read_shapes
from zonetide.sources.tables import read_table
from zonetide.workflow import Workspace


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ficheros")


def _scan_source(
    files_df: DataFrame, source: catalog.CsvSource, *metadata_cols: str
) -> DataFrame:
    return (
        CsvFiles(files_df, [source])
        .records()
        .select("id_fichero", *metadata_cols, *source.types)
    )


def _control_totals(loaded: landing.LoadedSources, output_dir: str | None) -> DataFrame:
    workspace = Workspace(loaded.rows.sparkSession, output_dir)
    workspace.set_aside("rejected_files", loaded.rejected_files())
    tables = {source.name: loaded.table(source.name) for source in loaded.sources}
    return union_table_reports(
        tables, lambda df: compute_control_totals(df, measure_text=True), "fuente"
    )


def load_sources(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load all CSV sources and return control totals for each column.

    The total of a string column is the sum of its lengths. Rejected files are saved as a report.
    """
    return _control_totals(landing.load_sources(_files(spark, data_dir)), output_dir)


def scan_csv_folder(
    spark: SparkSession,
    folder: str,
    *,
    encodings: Mapping[str, str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load CSV files from one directory per source and return control totals and file counts."""
    loaded = load_folder(spark, folder, encodings=encodings)
    n_rejected = count_if(col("binding") == REJECTED).alias("n_rejected")
    file_counts_df = (
        loaded.files().groupBy("fuente").agg(count("*").alias("n_files"), n_rejected)
    )
    totals_df = _control_totals(loaded, output_dir).join(
        file_counts_df, "fuente", "left"
    )
    return totals_df.fillna(0, ["n_files", "n_rejected"])


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the business census files, preserving quoted commas and line breaks."""
    return _scan_source(_files(spark, data_dir), catalog.BUSINESS_CENSUS)


def scan_csv_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the UTF-16 place registers, numbering the records in file order."""
    sources = catalog.REGISTER_SOURCES
    records_df = CsvFiles(_files(spark, data_dir), sources).records()
    return records_df.selectExpr(
        "id_fichero", "record_no", "fuente AS registro", *sources[0].types
    )


def scan_csv_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yearly income files into one table, ignoring header case and column order."""
    return _scan_source(_files(spark, data_dir), catalog.INCOME)


def scan_positional_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yearly incident files into one table, mapping by position if headers differ."""
    return _scan_source(_files(spark, data_dir), catalog.INCIDENTS, "binding")


def stack_sale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yearly and quarterly sale price files. Yearly rows have a null quarter."""
    return _scan_source(_files(spark, data_dir), catalog.SALE_PRICES_WITH_QUARTER)


def scan_geojson(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read the GeoJSON files as one row per feature. Unreadable files are saved as a report."""
    shapes = read_shapes(_files(spark, data_dir))
    Workspace(spark, output_dir).set_aside("unreadable_shapes", shapes.unreadable_files)
    return shapes.features


def source_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV file is mapped by header name, mapped by position or rejected."""
    return file_checks.audit_headers(CsvFiles(_files(spark, data_dir)))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that fail to cast to their numeric type and would silently become null."""
    return file_checks.find_cast_failures(CsvFiles(_files(spark, data_dir)))


def infer_source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV file to detect schema drift between files."""
    return file_checks.infer_column_types(CsvFiles(_files(spark, data_dir)))
