"""Storage layers: folders of named CSV tables whose schemas and values round-trip."""

import json
import logging
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from zonetide.functions.quoting import quote_identifier, quote_literal
from zonetide.operators.cleaning import replace_nan_with_null
from zonetide.runtime import files
from zonetide.runtime.session import run_concurrently
from zonetide.sinks.guard import check_safe_to_overwrite

logger = logging.getLogger(__name__)

MANIFEST = "_tables.json"

# Schema of the rows in `Saved.columns`.
COLUMNS_SCHEMA = (
    "table_name string, column_name string, data_type string, "
    "n_rows bigint, n_null bigint, total double"
)

# Strings may contain line breaks, so files aren't splittable; this caps the size of a read task.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_PRESERVE_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class TableNotReadyError(RuntimeError):
    """Raised when a saved table is missing, incomplete or was written with different settings."""


@dataclass(frozen=True)
class PartitionedTables:
    """A group of tables with the same schema, written in one pass with one partition per table.

    Attributes:
        rows: The combined rows of all tables.
        by: The partition column, which identifies the table each row belongs to.
        values: Partition values to write even if empty. Other values also get a partition.
        keep_column: Whether to store `by` in the data files as well as in the folder names.
        named: Whether each of `values` is also registered as a table that can be loaded by name.
    """

    rows: DataFrame
    by: str
    values: Sequence[str | int]
    keep_column: bool = False
    named: bool = False

    @property
    def folder_column(self) -> str:
        """The column name used in the `column=value` partition folders."""
        return f"by_{self.by}" if self.keep_column else self.by


@dataclass(frozen=True)
class Saved:
    """Metrics for a completed write.

    Attributes:
        n_rows: The total row count.
        parts: The row count for each value in `PartitionedTables.values`.
        columns: If requested, the type, row count, null count and sum of each table's columns.
    """

    n_rows: int
    parts: Mapping[str | int, int]
    columns: Sequence[dict] = ()


def _control_totals_sql(schema: Sequence[StructField], condition: str) -> str:
    """Build SQL for the count of matching rows, then each column's non-null count and sum."""
    aggregates = [f"count_if({condition})"]
    for field in schema:
        value_sql = f"if({condition}, {quote_identifier(field.name)}, NULL)"
        is_numeric = isinstance(field.dataType, NumericType)
        sum_sql = (
            f"coalesce(sum(double({value_sql})), 0)" if is_numeric else "double(NULL)"
        )
        aggregates += [f"count({value_sql})", sum_sql]
    return f"struct({', '.join(aggregates)})"


def _build_column_stats(
    name: str | int, schema: Sequence[StructField], metrics: Sequence
) -> list[dict]:
    n_rows, *column_metrics = metrics
    return [
        {
            "table_name": name,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "n_rows": n_rows,
            "n_null": n_rows - n_non_null,
            "total": total,
        }
        for field, n_non_null, total in zip(
            schema, column_metrics[::2], column_metrics[1::2]
        )
    ]


def _write_csv(rows: DataFrame, path: str, *partition_by: str, compress: bool) -> None:
    # In a single-column file, an empty field must be quoted or readers skip it as a blank line.
    is_single_column = len(rows.columns) - len(partition_by) == 1
    writer = rows.write.options(
        **_CSV_OPTIONS, **_PRESERVE_TEXT_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    # Override the session config: dynamic overwrite would keep partitions that get no new rows.
    writer = writer.options(
        partitionOverwriteMode="static", **(_GZIP_OPTIONS if compress else {})
    )
    writer.partitionBy(*partition_by).csv(
        path, mode="overwrite", quoteAll=is_single_column
    )


class Layer:
    """Named tables in standard CSV: UTF-8, a header, and quotes doubled inside quoted fields.

    All values round-trip, except that empty strings and NaN become null. With `compress`, files
    are written as `.csv.gz`; both compressed and uncompressed files can be loaded.

    A manifest lists the committed tables and their schemas. A table's entry is removed before it
    is overwritten and restored only after every table in that save is complete, so an interrupted
    run can't expose a partially written table or a mix of old and new tables. The manifest also
    records the `stamp`, a fingerprint of the settings that the tables depend on; loading with a
    different stamp fails. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stamp: str | None = None,
        compress: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.stamp = stamp
        self._write_csv = partial(_write_csv, compress=compress)

    def path(self, name: str) -> str:
        """Validate a table name and return the table's path."""
        if not re.fullmatch(r"[^\W_][\w-]*", name):
            raise ValueError(f"{name!r} can't be the name of a table")
        return f"{self.folder}/{name}"

    def save(
        self,
        tables: Mapping[str, DataFrame | PartitionedTables],
        describe: bool = False,
    ) -> dict[str, Saved]:
        """Write the tables concurrently, overwriting existing tables with the same names.

        With `describe`, statistics for every column are collected during the write.
        """
        for name in tables:
            check_safe_to_overwrite(self.spark, self.path(name))
        manifest = self._read_manifest()
        other_entries = {
            name: entry for name, entry in manifest.items() if name not in tables
        }
        if other_entries != manifest:
            self._write_manifest(other_entries)
        results = run_concurrently(
            self.spark, lambda name: self._write(name, tables[name], describe), tables
        )
        self._write_manifest(
            other_entries | {name: self._entry(table) for name, table in tables.items()}
        )
        return dict(zip(tables, results))

    def replace_part(self, name: str, value: str | int, rows: DataFrame) -> None:
        """Overwrite one partition of a saved `PartitionedTables`, leaving the others untouched.

        `rows` must not read from that partition. If the write is interrupted, the table can't be
        loaded until the same partition is overwritten again or the whole table is saved.
        """
        entry = self._finished_entry(name, ignoring=[value])
        if value not in entry["values"]:
            raise ValueError(
                f"{self.path(name)} has no part {value!r}, only {entry['values']}"
            )
        schema = StructType.fromJson(entry["schema"])
        if rows.dtypes != [
            (field.name, field.dataType.simpleString()) for field in schema
        ]:
            raise ValueError(
                f"The new rows don't have the columns of {self.path(name)}"
            )
        rows = rows.filter(col(entry["by"]) == value).drop(entry["folder_column"])
        partition_path = f"{self.path(name)}/{entry['folder_column']}={value}"
        check_safe_to_overwrite(self.spark, partition_path)
        manifest = self._read_manifest()
        self._write_manifest(manifest | {name: entry | {"unfinished": [value]}})
        self._write_csv(replace_nan_with_null(rows), partition_path)
        self._write_manifest(manifest | {name: entry | {"unfinished": []}})

    def load(self, name: str, unfinished_ok: Collection[str | int] = ()) -> DataFrame:
        """Load a table with its saved schema; for `PartitionedTables`, load all partitions.

        Filters on the partition column benefit from partition pruning. Partitions listed in
        `unfinished_ok` are read as is, even after an interrupted `replace_part`.
        """
        for group, entry in self._read_manifest().items():
            if name in entry.get("tables", ()):
                return self.load_parts(group)[name]
        entry = self._finished_entry(name, ignoring=unfinished_ok)
        schema = StructType.fromJson(entry["schema"])
        partition_column = entry["by"]
        folder_column = entry["folder_column"]
        partition_fields = (
            [StructField(folder_column, schema[partition_column].dataType)]
            if partition_column
            else []
        )
        stored_fields = [
            field for field in schema if field.name != folder_column
        ] + partition_fields
        has_strings = any(isinstance(field.dataType, StringType) for field in schema)
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=has_strings, mode="FAILFAST"
        )
        reader = reader.option("maxColumns", len(stored_fields) + 1)
        select_exprs = [
            f"{quote_identifier(folder_column if column == partition_column else column)} AS {quote_identifier(column)}"
            for column in schema.names
        ]
        return (
            reader.schema(StructType(stored_fields))
            .csv(self.path(name))
            .selectExpr(*select_exprs)
        )

    def load_parts(self, name: str) -> dict[str | int, DataFrame]:
        """Load a saved `PartitionedTables` as one DataFrame for each of its `values`."""
        entry = self._finished_entry(name)
        df = self.load(name)
        return {
            value: df.filter(col(entry["by"]) == value).drop(entry["folder_column"])
            for value in entry["values"]
        }

    def _write(
        self, name: str, table: DataFrame | PartitionedTables, describe: bool
    ) -> Saved:
        path = self.path(name)
        partitioned = table if isinstance(table, PartitionedTables) else None
        df, partition_columns, predicates = (
            replace_nan_with_null(partitioned.rows if partitioned else table),
            [],
            {name: "true"},
        )
        if partitioned:
            df = df.withColumn(partitioned.folder_column, col(partitioned.by))
            partition_columns = [partitioned.folder_column]
            predicates = {
                value: f"{quote_identifier(partitioned.by)} = {quote_literal(str(value))}"
                for value in partitioned.values
            }
        empty_df = df.drop(*partition_columns).limit(0)
        fields = empty_df.schema.fields if describe else []
        metric_exprs = [
            _control_totals_sql([], "true"),
            *(
                _control_totals_sql(fields, condition)
                for condition in predicates.values()
            ),
        ]
        observation = Observation()
        metric_columns = (
            F.expr(f"{expr} AS tally_{index}")
            for index, expr in enumerate(metric_exprs)
        )
        self._write_csv(
            df.observe(observation, *metric_columns), path, *partition_columns
        )
        (n_rows,), *partition_metrics = observation.get.values()
        partition_metrics = dict(zip(predicates, partition_metrics))
        counts = (
            {value: metrics[0] for value, metrics in partition_metrics.items()}
            if partitioned
            else {}
        )
        run_concurrently(
            self.spark,
            lambda value: self._write_csv(
                empty_df, f"{path}/{partitioned.folder_column}={value}"
            ),
            [value for value, count in counts.items() if count == 0],
        )
        logger.info("Saved %d rows to %s", n_rows, path)
        column_stats = [
            row
            for partition, metrics in partition_metrics.items()
            for row in _build_column_stats(partition, fields, metrics)
        ]
        return Saved(n_rows, counts, column_stats)

    def _entry(self, table: DataFrame | PartitionedTables) -> dict:
        partitioned = table if isinstance(table, PartitionedTables) else None
        return {
            "schema": (partitioned.rows if partitioned else table).schema.jsonValue(),
            "stamp": self.stamp,
            "by": partitioned and partitioned.by,
            "folder_column": partitioned and partitioned.folder_column,
            "values": list(partitioned.values) if partitioned else [],
            "tables": (
                list(partitioned.values) if partitioned and partitioned.named else []
            ),
            "unfinished": [],
        }

    def _finished_entry(self, name: str, ignoring: Collection[str | int] = ()) -> dict:
        path = self.path(name)
        entry = self._read_manifest().get(name)
        if not files.exists(self.spark, path):
            raise TableNotReadyError(f"{path} is missing: run the step that saves it")
        if entry is None or set(entry["unfinished"]) - set(ignoring):
            raise TableNotReadyError(
                f"{path} is unfinished: run the step that saves it again"
            )
        if self.stamp and entry["stamp"] != self.stamp:
            raise TableNotReadyError(
                f"{path} was saved for {entry['stamp']}, not {self.stamp}"
            )
        return entry

    def _read_manifest(self) -> dict[str, dict]:
        path = f"{self.folder}/{MANIFEST}"
        if not files.exists(self.spark, path):
            return {}
        try:
            return json.loads(files.read_text(self.spark, path))
        except json.JSONDecodeError:
            logger.warning(
                "%s is cut off, so no table beside it counts as finished", path
            )
            return {}

    def _write_manifest(self, entries: Mapping[str, dict]) -> None:
        files.write_text(self.spark, f"{self.folder}/{MANIFEST}", json.dumps(entries))
