"""Load CSV sources from files of any size, stored in one folder per source.

The folder is listed once. Small files are read whole, many per task, and parsed as a landing table.
The rest are streamed through Spark's CSV reader, which decodes them and splits them into records,
so large files never have to fit in memory. Files that may contain multiline values aren't
splittable, so a single task finds each file's record boundaries. Fields and values are then parsed
in parallel, using the same rules as for small files.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    isnull,
    lit,
    lower,
    ltrim,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    substr,
    when,
)

from zonetide.functions.quoting import sql_constant
from zonetide.functions.text import BYTE_ORDER_MARK, SUPPORTED_ENCODINGS
from zonetide.operators.joins import broadcast_if_small, union_tables
from zonetide.operators.ranking import rank_within_groups
from zonetide.runtime import files as storage
from zonetide.runtime.scratch import stage
from zonetide.runtime.session import clone_session
from zonetide.sources.catalog import SOURCES, CsvSource
from zonetide.sources.delimited import (
    REJECTED,
    CsvFiles,
    bind_headers,
    split_fields,
    extract_raw_values,
)
from zonetide.sources.landing import LoadedSources

# Up to this size, reading a file into memory is cheaper than initializing a CSV reader for it.
MAX_WHOLE_FILE_BYTES = 1 << 20
WHOLE_FILES_PER_TASK = 5000

# Spark's default open cost of 4 MB per file limits a task to 32 files, however small they are.
_SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.sources.ignoreDataLocality": "true",
}

# File extensions that Spark's text readers decompress automatically.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"

# Decoders substitute this character for invalid byte sequences.
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

_SCHEME_PATTERN = "^[^/]*/+"


def _input_file_id() -> Column:
    """Return the path of the row's input file, without the URI scheme."""
    return regexp_replace("_metadata.file_path", _SCHEME_PATTERN, "")


def _to_reader_paths(uris: Iterable[str]) -> list[str]:
    """Convert URIs to Spark reader paths by URL-decoding them and escaping glob characters."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]


def _list_files(
    spark: SparkSession,
    folder: str,
    binary_files: DataFrame,
    sources: Sequence[CsvSource],
    encodings: Mapping[str, str],
) -> DataFrame:
    """List the `binary_files` that belong to `sources`, with their IDs, encodings and separators."""
    root = re.sub(_SCHEME_PATTERN, "", storage.qualify_path(spark, folder)) + "/"
    options_by_source = {
        source.name: [source.encoding, source.separator] for source in sources
    }
    read_options = expr(
        f"{sql_constant(options_by_source, 'map<string, array<string>>')}[fuente]"
    )
    source_files = (
        storage.list_file_uris(binary_files, spark)
        .withColumn("file", regexp_replace("address", _SCHEME_PATTERN, ""))
        .withColumn("path", expr("url_decode(replace(file, '+', '%2B'))"))
        .withColumn("fuente", expr("split_part(path, '/', -2)"))
        .filter(col("fuente").isin(*options_by_source))
    )
    schema = pa.schema({"ruta": pa.string(), "encoding": pa.string()})
    encoding_overrides = pa.table(
        [list(encodings), list(encodings.values())], schema=schema
    )
    path = col("path")
    relative_path = when(
        path.startswith(root), substr(path, lit(len(root) + 1))
    ).otherwise(path)
    return (
        rank_within_groups(
            source_files.withColumn("all", lit(0)), ["all"], ["path"], few_groups=True
        )
        .withColumn("ruta", relative_path)
        .join(spark.createDataFrame(encoding_overrides), "ruta", "left")
        .select(
            expr("position - 1 AS id_fichero"),
            "fuente",
            "ruta",
            "address",
            "file",
            coalesce("encoding", read_options[0]).alias("codificacion"),
            read_options[1].alias("sep"),
        )
    )


def _read_records(
    spark: SparkSession, encoding: str, sep: str, uris: list[str]
) -> DataFrame:
    """Read each non-blank `record` as unparsed text, along with its input `file`."""
    # Records with more fields than the schema keep their raw text in the corrupt record column.
    rows = spark.read.csv(
        _to_reader_paths(uris),
        "only_field string, original string",
        columnNameOfCorruptRecord="original",
        sep=sep,
        encoding=encoding,
        escape='"',
        lineSep="\n",
        multiLine=True,
        recursiveFileLookup=True,
    )
    single_field = regexp_replace(coalesce("only_field", lit("")), r"\r\z", "")
    quoted_field = concat(
        lit('"'), replace(single_field, lit('"'), lit('""')), lit('"')
    )
    is_blank = isnull("original") & col("only_field").rlike(
        rf"\A[{BYTE_ORDER_MARK} \t\r]+\z"
    )
    record = when(is_blank, None).otherwise(coalesce("original", quoted_field))
    return rows.select(_input_file_id().alias("file"), record.alias("record")).filter(
        "record IS NOT NULL"
    )


def _count_occurrences(text: Column, substring: str | bytes) -> Column:
    remainder = replace(text, lit(substring).cast("string"), lit(""))
    return (octet_length(text) - octet_length(remainder)) / octet_length(lit(substring))


def _find_undecodable_files(spark: SparkSession, files: DataFrame) -> list[str]:
    """Return files whose decoded text has more replacement characters than their bytes encode."""
    columns = ("address", "file", "codificacion AS encoding", "replaced")
    candidates = files.filter("replaced > 0").selectExpr(*columns).collect()
    if not candidates:
        return []
    lines = spark.read.text(
        _to_reader_paths(row.address for row in candidates), recursiveFileLookup=True
    )
    lines = lines.withColumns(
        {"file": _input_file_id(), "size": col("_metadata.file_size")}
    )
    utf8_count, utf16le_count, utf16be_count = (
        F.sum(_count_occurrences(col("value"), _REPLACEMENT_CHAR.encode(encoding)))
        for encoding in ("utf-8", "utf-16le", "utf-16be")
    )
    lines_by_file = lines.filter(
        col("file").isin([row.file for row in candidates])
    ).groupBy("file")
    # A UTF-16 file with an odd byte count ends in a truncated character, so it is always invalid.
    utf16_count = when(
        F.max("size") % 2 == 0, greatest(utf16le_count, utf16be_count)
    ).otherwise(0)
    literal_counts = {
        file: counts
        for file, *counts in lines_by_file.agg(utf8_count, utf16_count).collect()
    }
    return [
        row.file
        for row in candidates
        if row.replaced > literal_counts[row.file]["16" in row.encoding]
    ]


def _read_raw_rows(file_listing: DataFrame, sources: Sequence[CsvSource]) -> DataFrame:
    """Read the listed files into raw rows, using one CSV reader per encoding and separator."""
    spark = file_listing.sparkSession
    file_groups = (
        file_listing.groupBy("codificacion", "sep")
        .agg(collect_list("address"))
        .collect()
    )
    records = union_tables(_read_records(spark, *group) for group in file_groups)
    records = stage(records.withColumn("place", monotonically_increasing_id()))

    file_summaries = records.groupBy("file").agg(
        F.min("place").alias("first_place"),
        ltrim(min_by("record", "place"), lit(BYTE_ORDER_MARK)).alias("header"),
        F.sum(_count_occurrences(col("record"), _REPLACEMENT_CHAR)).alias("replaced"),
    )
    files = stage(file_listing.join(file_summaries, "file", "left"))
    is_decodable = ~col("file").isin(_find_undecodable_files(spark, files))
    header = when(is_decodable, split_fields("header", sources)).otherwise(array())
    files = bind_headers(files.withColumn("header", header), sources)

    accepted_files = broadcast_if_small(
        files.filter(col("binding") != REJECTED).drop("header")
    )
    rows = records.join(accepted_files, "file").withColumns(
        {
            "record_no": expr("place - first_place"),
            "fields": split_fields("record", sources),
        }
    )
    rows = union_tables(
        [rows.filter("record_no > 0"), files.withColumn("record_no", lit(0))]
    )
    return extract_raw_values(rows, sources)


def load_folder(
    spark: SparkSession,
    folder: str,
    sources: Sequence[CsvSource] = SOURCES,
    encodings: Mapping[str, str] | None = None,
) -> LoadedSources:
    """Recursively load every file under `folder` whose parent folder is named after a source.

    Files use their source's encoding unless `encodings` overrides it for their relative path. File
    IDs are assigned in path order. Files that are empty, can't be decoded or lack required headers
    are rejected. Like all Spark readers, this skips names that start with `_` or `.`.
    """
    reader = clone_session(spark, _SMALL_FILE_SETTINGS).read
    binary_files = reader.load(folder, format="binaryFile", recursiveFileLookup=True)
    is_large = col("_metadata.file_size") > MAX_WHOLE_FILE_BYTES
    large_files = binary_files.filter(is_large).select(
        _input_file_id().alias("file"), lit(True).alias("streamed")
    )
    needs_csv_reader = col("ruta").rlike(_COMPRESSED_SUFFIX_PATTERN) | ~lower(
        "codificacion"
    ).isin(*SUPPORTED_ENCODINGS)
    files = stage(
        _list_files(spark, folder, binary_files, sources, encodings or {})
        .join(large_files, "file", "left")
        .withColumn("streamed", coalesce("streamed", needs_csv_reader))
    )

    small_files = files.filter("NOT streamed")
    contents = binary_files.filter(~is_large).select(
        _input_file_id().alias("file"), expr("content AS contenido")
    )
    # Spark readers skip zero-byte files. The left join keeps them so they are reported as rejected.
    landing = small_files.hint("shuffle_hash").join(contents, "file", "left")
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        small_files.count() // WHOLE_FILES_PER_TASK,
    )
    raw_dfs = [CsvFiles(landing, sources, n_tasks).raw_rows()]
    if not (streamed_files := files.filter("streamed")).isEmpty():
        raw_dfs.append(_read_raw_rows(streamed_files, sources))
    return LoadedSources.of(union_tables(raw_dfs), sources)
