"""Helpers for reading corpus tables from a data directory and splitting them into folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from zonetide.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following corpus tables, including any extra columns:

    - `documents`: doc_id, text, lang, source, n_chars
    - `embeddings`: vec_id, embedding, label
    - `benchmark`: item_id, text
    - `labels`: doc_id, toxic
    """
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, num_folds: int, id_col: str = "doc_id") -> Column:
    """Return whether the id string's CRC-32 modulo `num_folds` is `fold`; false for null ids."""
    return (crc32(col(id_col).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
