"""Parse the CSV files in a landing table into typed records.

The input is a landing table with one row per file: `id_fichero`, `fuente` (source name), `ruta`,
`codificacion` and `contenido` (raw bytes). Column positions are resolved from each file's header
during the scan, so a single JVM-only query plan handles any number of files, sources and layouts,
in both batch and streaming jobs.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, size, when

from zonetide.functions.missing import tokens_as_null
from zonetide.functions.numbers import parse_number
from zonetide.functions.predicates import all_in_allowed
from zonetide.functions.quoting import sql_constant
from zonetide.functions.text import split_csv_fields, split_csv_records, decode_text
from zonetide.operators.partitioning import get_task_count
from zonetide.sources.catalog import SOURCES, CsvSource

FILE = ("id_fichero", "fuente", "ruta", "binding")

# Record lineage. `record_no` is 1-based; 0 marks the file's metadata row.
LINEAGE_COLUMNS = (*FILE, "record_no")

REJECTED = "rejected"

# Files are split into chunks of this many records, which are distributed evenly across tasks.
RECORDS_PER_CHUNK = 4096

_LAYOUTS_TYPE = (
    "map<string, array<struct<pattern: string, required: boolean, position: int>>>"
)


def _build_column_layout(source: CsvSource) -> list[dict]:
    """Return the header regex, required flag and fallback position of each source column."""
    flags = "(?iu)" if source.ignore_case else ""
    positions = source.positions or [None] * len(source.headers)
    return [
        {
            "pattern": flags + r"\A\Q" + header.replace(r"\E", r"\E\\E\Q") + r"\E\z",
            "required": header not in source.optional,
            "position": position,
        }
        for header, position in zip(source.headers, positions)
    ]


def _split_by_source_separator(
    sources: Sequence[CsvSource], split_fn: Callable[[str], Column]
) -> Column:
    default_separator = sources[0].separator
    result = split_fn(default_separator)
    for source in sources:
        if source.separator != default_separator:
            source_case = when(col("fuente") == source.name, split_fn(source.separator))
            result = source_case.otherwise(result)
    return result


def split_fields(record_column: str, sources: Sequence[CsvSource]) -> Column:
    """Split a record into fields using its source's separator. Null yields an empty array."""
    return coalesce(
        _split_by_source_separator(sources, partial(split_csv_fields, record_column)),
        array(),
    )


def bind_headers(files: DataFrame, sources: Sequence[CsvSource]) -> DataFrame:
    """Map each file's `header` fields to the columns of the source named in `fuente`.

    Adds `n_missing` (the number of missing required headers), `positions` (the field index of each
    source column) and `binding`. The binding is `name` if no required header is missing, otherwise
    `position` if the header has enough fields for the fallback positions, otherwise `rejected`.
    """
    layouts = {source.name: _build_column_layout(source) for source in sources}
    header_positions_sql = """
        transform(layout, wanted ->
            int(array_position(transform(header, text -> text RLIKE wanted.pattern), true)) - 1)"""
    missing_headers_sql = (
        "filter(arrays_zip(layout, found), it -> it.layout.required AND it.found < 0)"
    )
    binding_sql = f"""
        CASE WHEN n_missing = 0 THEN 'name'
             WHEN array_max(layout.position) < size(header) THEN 'position'
             ELSE '{REJECTED}' END"""
    return (
        files.withColumn(
            "layout", expr(f"{sql_constant(layouts, _LAYOUTS_TYPE)}[fuente]")
        )
        .withColumn("found", expr(header_positions_sql))
        .withColumn("n_missing", size(expr(missing_headers_sql)))
        .withColumn("binding", expr(binding_sql))
        .withColumn("positions", expr("if(n_missing = 0, found, layout.position)"))
        .drop("layout", "found")
    )


def value_columns(sources: Sequence[CsvSource]) -> list[str]:
    """Return the positional value column names of raw rows, enough for the widest source."""
    return [
        f"value_{index}"
        for index in range(max(len(source.types) for source in sources))
    ]


def extract_raw_values(records: DataFrame, sources: Sequence[CsvSource]) -> DataFrame:
    """Build raw rows by selecting each record's `fields` at its file's `positions`."""
    indexed_columns = enumerate(value_columns(sources))
    value_exprs = (
        f"get(fields, get(positions, {index})) AS {name}"
        for index, name in indexed_columns
    )
    return records.selectExpr(*LINEAGE_COLUMNS, *value_exprs)


def typed_columns(source: CsvSource) -> list[Column]:
    """Return expressions that cast raw values to the source schema. Invalid values become null."""
    return [
        (
            tokens_as_null(raw_column)
            if sql_type == "string"
            else parse_number(raw_column, sql_type)
        ).alias(name)
        for raw_column, (name, sql_type) in zip(
            value_columns([source]), source.types.items()
        )
    ]


class CsvFiles:
    """CSV parser for the given sources in a landing table, from raw bytes to typed records.

    Records are repartitioned across `n_tasks` tasks. Pass it explicitly when the landing table is
    the output of a shuffle; otherwise Spark reruns the shuffle just to count its partitions.
    """

    def __init__(
        self,
        landing: DataFrame,
        sources: Sequence[CsvSource] = SOURCES,
        n_tasks: int | None = None,
    ):
        self.sources = sources
        self._n_tasks = n_tasks
        self._files = landing.filter(
            col("fuente").isin([source.name for source in sources])
        )

    def split(self) -> DataFrame:
        """Split each file into `records` (header first) and parse its `header` into fields.

        Both are empty for a file that is empty or can't be decoded.
        """
        text = decode_text("contenido", "codificacion")
        records = _split_by_source_separator(
            self.sources, partial(split_csv_records, text)
        )
        return (
            self._files.select("id_fichero", "fuente", "ruta", records.alias("records"))
            .withColumn("header", expr("get(records, 0)"))
            .withColumn("header", split_fields("header", self.sources))
        )

    def bound(self) -> DataFrame:
        """Return the output of `split` with the columns added by `bind_headers`."""
        return bind_headers(self.split(), self.sources)

    def explode(
        self, files: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Explode the output of `split` into one row per record.

        Returns `passthrough_columns`, `record_no` and `fields`. Every file gets a row with
        `record_no` 0, which contains its header if it has one.
        """
        offsets_sql = (
            f"sequence(0, greatest(array_size(records) - 1, 0), {RECORDS_PER_CHUNK})"
        )
        chunks_sql = f"transform({offsets_sql}, start -> slice(records, start + 1, {RECORDS_PER_CHUNK}))"
        return (
            files.selectExpr(
                *passthrough_columns, f"posexplode_outer({chunks_sql}) AS (run_no, run)"
            )
            .repartition(
                self._n_tasks or get_task_count(self._files), "id_fichero", "run_no"
            )
            .selectExpr(
                *passthrough_columns,
                "run_no",
                "posexplode_outer(run) AS (place, record)",
            )
            .select(
                *passthrough_columns,
                expr(
                    f"run_no * {RECORDS_PER_CHUNK}L + coalesce(place, 0) AS record_no"
                ),
                split_fields("record", self.sources).alias("fields"),
            )
        )

    def raw_rows(self) -> DataFrame:
        """Return `LINEAGE_COLUMNS` and the unparsed `value_columns` per record of accepted files.

        Every file, including rejected ones, also gets a metadata row with `record_no` 0 and null
        values.
        """
        bound_files = self.bound().withColumn(
            "records", expr(f"CASE WHEN binding != '{REJECTED}' THEN records END")
        )
        records = self.explode(bound_files, [*FILE, "positions"])
        data_fields = expr("CASE WHEN record_no > 0 THEN fields END")
        return extract_raw_values(
            records.withColumn("fields", data_fields), self.sources
        )

    def records(self) -> DataFrame:
        """Return typed records with `LINEAGE_COLUMNS`, without applying the `keep` filters."""
        if len({source.schema for source in self.sources}) > 1:
            raise ValueError(
                "Only sources with the same columns form one table of records"
            )
        typed_exprs = typed_columns(self.sources[0])
        return (
            self.raw_rows()
            .filter("record_no > 0")
            .select(*LINEAGE_COLUMNS, *typed_exprs)
        )


def passes_filters(sources: Sequence[CsvSource], source_column: str) -> Column:
    """Build a predicate that applies the `keep` filter of the source named in `source_column`."""
    predicate = lit(True)
    for source in sources:
        if source.keep:
            predicate &= (col(source_column) != source.name) | all_in_allowed(
                source.keep
            )
    return predicate
