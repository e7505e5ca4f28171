"""Sharding by extendible hashing.

Each document is assigned to a bucket by its hash prefix. The corpus starts as a single bucket, and
a bucket is split on the next bit only when it exceeds the byte limit. As the corpus grows, shards
that are still within the limit therefore keep their names and their documents.

Bucket ids use binary heap numbering: a leading 1 followed by the prefix bits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from zonetide.llm.frames import column, unique_column_name
from zonetide.llm.skew import skew_aware_lookup
from zonetide.operators.joins import union_tables
from zonetide.runtime.scratch import stage

MAX_SHARD_BYTES = 64 << 20

# Added to each row's text size so that shards of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 8

# Each directory entry is only a few numbers. Above this many buckets, use a shuffle join.
MAX_BROADCAST_BUCKETS = 1 << 21

HASH_BITS = 60
_BITS_PER_PASS = 12


def _hash_address(id_col: str, text_col: str) -> Column:
    """Return the row's bucket id at the maximum depth."""
    digest = xxhash64(column(id_col), column(text_col))
    return shiftrightunsigned(digest, 64 - HASH_BITS) + (1 << HASH_BITS)


def _row_size(text_col: str) -> Column:
    return (
        coalesce(octet_length(column(text_col)), lit(0)).cast("long")
        + ROW_OVERHEAD_BYTES
    )


def _prefix_at_depth(address_col: str, depth: int) -> Column:
    return shiftright(address_col, HASH_BITS - depth)


def _totals(df: DataFrame, bucket: Column) -> DataFrame:
    return (
        df.withColumn("target", bucket)
        .groupBy(col("target").alias("bucket"))
        .agg(
            F.sum("bytes").alias("bytes"),
            F.max("largest").alias("largest"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def _build_shard_directory(addresses: DataFrame, max_bytes: int) -> DataFrame:
    """Return the non-empty leaf buckets: those that need no split although their parents did.

    Each pass aggregates the buckets that are still oversized by the next `_BITS_PER_PASS` bits,
    then rolls up the totals to derive all intermediate splits. Only addresses and sizes are read.
    """
    needs_split = (col("bytes") > max_bytes) & (col("lowest") < col("highest"))
    pending = addresses.selectExpr(
        "bytes", "bytes AS largest", "address AS lowest", "address AS highest"
    )
    leaves = []
    for depth in range(_BITS_PER_PASS, HASH_BITS + 1, _BITS_PER_PASS):
        ancestors = array(
            *(shiftright("bucket", shift) for shift in range(_BITS_PER_PASS + 1))
        )
        buckets = stage(
            _totals(
                _totals(pending, _prefix_at_depth("lowest", depth)), explode(ancestors)
            )
        )
        parents = buckets.filter(needs_split).select(col("bucket").alias("parent"))
        leaf_candidates = buckets.filter(~needs_split).withColumn(
            "parent", shiftright("bucket", 1)
        )
        leaves += [
            leaf_candidates.filter("bucket = 1"),
            leaf_candidates.join(parents, "parent", "semi"),
        ]
        oversized = parents.filter(col("parent") >= 1 << depth)
        if not oversized.count():
            break
        pending = pending.withColumn("parent", _prefix_at_depth("lowest", depth))
        pending = stage(pending.join(oversized, "parent", "semi").drop("parent"))
    depth = length(F.bin("bucket")) - 1
    return stage(
        union_tables(leaves).select("bucket", depth.alias("depth"), "bytes", "largest")
    )


def _lookup_shard(
    df: DataFrame, address_col: str, directory: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's directory entry by joining on its hash prefix at every depth in use."""
    depths = [row.depth for row in directory.select("depth").distinct().collect()] or [
        0
    ]
    prefix_col = unique_column_name("tried", df)
    prefixes = explode(
        array(*(_prefix_at_depth(address_col, depth) for depth in sorted(depths)))
    )
    entries = directory.select(
        col("bucket").alias(prefix_col), struct("*").alias(output_col)
    )
    return (
        df.withColumn(prefix_col, prefixes).join(entries, prefix_col).drop(prefix_col)
    )


def assign_shards(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    max_broadcast_buckets: int = MAX_BROADCAST_BUCKETS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's `shard`, that shard's `depth` in bits, and the row's size as `n_bytes`.

    Row size is the UTF-8 byte length of the text (zero if null) plus `ROW_OVERHEAD_BYTES`. No shard
    exceeds `max_bytes` unless it holds a single oversized row. Shard names are `s` followed by the
    prefix bits.

    Rows with the same id and text, including nulls, have the same hash and cannot be split by
    prefix. If they exceed the limit, they go to overflow shards with suffixed names; only these
    shards depend on input partitioning. Empty input returns no rows, and existing columns with the
    output names are overwritten.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    row_address = _hash_address(id_col, text_col)
    row_size = _row_size(text_col)
    addresses = stage(
        docs.select(row_address.alias("address"), row_size.alias("bytes"))
    )
    directory = _build_shard_directory(addresses, max_bytes)
    overflows = col("bytes") > greatest("largest", lit(max_bytes))
    num_buckets, num_overflowing = directory.agg(
        count("*"), count_if(overflows)
    ).first()
    directory = directory.withColumn("overflows", overflows)

    address_col, entry_col, partition_col = (
        unique_column_name(name, docs) for name in ("address", "entry", "task")
    )
    rows = docs.withColumn(address_col, row_address)
    if num_buckets <= max_broadcast_buckets:
        rows = _lookup_shard(rows, address_col, broadcast(directory), entry_col)
    else:
        address_counts = addresses.groupBy(col("address").alias("key")).agg(
            count("*").alias("weight")
        )
        shard_lookup = stage(_lookup_shard(address_counts, "key", directory, "value"))
        rows = skew_aware_lookup(rows, col(address_col), shard_lookup, entry_col)

    def add_shard_columns(df: DataFrame, *suffixes: Column) -> DataFrame:
        prefix = concat(
            lit("s"), substring(F.bin(col(entry_col)["bucket"]), 2, HASH_BITS)
        )
        shard = concat_ws("-", prefix, *suffixes)
        output_cols = {
            "shard": shard,
            "depth": col(entry_col)["depth"],
            "n_bytes": row_size,
        }
        return df.withColumns(output_cols).drop(address_col, entry_col, partition_col)

    if not num_overflowing:
        return add_shard_columns(rows)
    duplicates = rows.filter(col(entry_col)["overflows"]).withColumn(
        partition_col, spark_partition_id()
    )
    row_idx = (
        row_number().over(
            Window.partitionBy(address_col, partition_col).orderBy(address_col)
        )
        - 1
    )
    rows_per_shard = greatest(floor(max_bytes / col(entry_col)["largest"]), lit(1))
    overflow_rows = add_shard_columns(
        duplicates, col(partition_col), floor(row_idx / rows_per_shard)
    )
    return add_shard_columns(rows.filter(~col(entry_col)["overflows"])).union(
        overflow_rows
    )


def write_shards(assigned: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of `assign_shards` to a new directory, one Parquet file per shard.

    Returns the rows read back from `output_dir`.
    """
    assigned.repartition("shard").write.parquet(
        output_dir, partitionBy="shard", compression="zstd"
    )
    saved = assigned.sparkSession.read.schema(assigned.schema).parquet(output_dir)
    return saved.select(*map(column, assigned.columns))
