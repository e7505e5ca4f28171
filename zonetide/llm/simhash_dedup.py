"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Identical fingerprints are deduplicated first. The 64 bits are then split into `max_distance + 2`
blocks, so matching fingerprints share at least two, and each pair of blocks maps a fingerprint to
one shard. Each shard is indexed by a BK-tree of bounded size. An oversized shard is split into a
few trees, each probed by all of the shard's fingerprints. If that would take too many trees, the
shard is recursively partitioned on its remaining bits, so no match is missed and the cost stays
linear even for a very large cluster of near-duplicates.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from zonetide.functions.quoting import sql_constant
from zonetide.llm import bk_tree
from zonetide.llm.components import union_pairs, with_component_leaders
from zonetide.llm.frames import with_text_metrics, column, unique_column_name
from zonetide.llm.skew import skew_aware_lookup
from zonetide.operators.joins import union_tables
from zonetide.runtime.scratch import stage
from zonetide.runtime.shipping import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
TREE_SIZE = 4096

# Each node takes 13 bytes. Above this total node count, use a shuffle join instead of a broadcast.
MAX_BROADCAST_NODES = 1 << 20

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text: the bits set in more than half of its word shingle hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add a `fingerprint` column with the SimHash of the full text as a signed 64-bit integer."""

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        values = [
            simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return {"fingerprint": np.array(values, np.uint64).view(np.int64)}

    return with_text_metrics(docs, text_col, compute_fingerprints, "fingerprint long")


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Extend `mask` with each pair of blocks from the remaining bits.

    Any two fingerprints within `max_distance` that agree under `mask` also agree under at least
    one of the returned masks.
    """
    bits = np.int64(1) << np.arange(64)
    blocks = np.array_split(bits[bits & mask == 0], max_distance + 2)
    return [
        mask | int(left.sum()) | int(right.sum())
        for left, right in combinations(blocks, 2)
    ]


def partition_into_trees(
    nodes: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Return (`node`, `shard`, `tree`) rows such that any two matching nodes share a shard.

    A shard is split again when probing all of its trees would cost more than the replication a
    split introduces. Only one count per active mask is collected to the driver.
    """
    replication_factor = math.comb(max_distance + 2, 2)
    num_trees = coalesce("trees", lit(1))
    needs_split = (num_trees > 2 * replication_factor) & (
        64 - bit_count("mask") >= max_distance + 2
    )
    pending = nodes.selectExpr("node", "0L AS mask")
    shard_offset = 0
    assignments = []
    while True:
        mask_counts = dict(pending.groupBy("mask").count().collect())
        masks = {mask: _refine_masks(mask, max_distance) for mask in mask_counts}
        refined_mask = expr(
            f"explode({sql_constant(masks, 'map<string, array<long>>')}[string(mask)])"
        )
        # Keep shards half full on average so that random variation alone doesn't split them.
        num_shards = 2 * replication_factor * sum(mask_counts.values()) // tree_size + 1
        shard = expr(
            f"{shard_offset}L + pmod(xxhash64(mask, node & mask), {num_shards}L)"
        )
        entries = pending.withColumn("mask", refined_mask).withColumn("shard", shard)
        shard_sizes = entries.groupBy(col("shard").alias("key")).agg(
            count("*").alias("weight")
        )
        shard_sizes = shard_sizes.withColumn("value", ceil(col("weight") / tree_size))
        oversized_shards = stage(shard_sizes.filter("value > 1"))
        entries = skew_aware_lookup(entries, col("shard"), oversized_shards, "trees")
        assignments.append(entries.filter(~needs_split))
        if oversized_shards.filter(col("value") > 2 * replication_factor).isEmpty():
            tree = pmod(xxhash64("node"), num_trees)
            return union_tables(assignments).select("node", "shard", tree.alias("tree"))
        pending = stage(entries.filter(needs_split).select("node", "mask").distinct())
        shard_offset += num_shards


def _as_uint64(fingerprints: pa.ListScalar) -> np.ndarray:
    return fingerprints.values.to_numpy().view(np.uint64)


def _build_trees(entries: DataFrame) -> DataFrame:
    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents, distances = zip(
                *(bk_tree.build_tree(_as_uint64(row)) for row in batch["nodes"])
            )
            batch = batch.append_column("parents", pa.array(parents))
            yield batch.append_column("distances", pa.array(distances))

    schema = "shard long, tree long, nodes array<long>, parents array<int>, distances array<byte>"
    return (
        entries.groupBy("shard", "tree")
        .agg(sort_array(collect_set("node")).alias("nodes"))
        .mapInArrow(build_partition_trees, schema)
    )


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges (`left`, `right`) transitively connecting nodes within `max_distance` bits.

    `nodes` must be a materialized table with distinct fingerprints in its `node` column. Each tree
    search emits a spanning forest of its matches rather than every matching pair.
    """

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, members, *edges in zip(*batch.columns):
                probes = _as_uint64(probes)
                members = _as_uint64(members)
                edges = [values.values.to_numpy() for values in edges]
                values, inverse = np.unique(np.r_[probes, members], return_inverse=True)
                roots = np.arange(len(values))
                for probe_idx, member_idx in bk_tree.search(
                    members, *edges, probes, max_distance
                ):
                    union_pairs(
                        roots, inverse[probe_idx], inverse[len(probes) + member_idx]
                    )
                values = values.view(np.int64)
                non_root = values != values[roots]
                yield pa.record_batch(
                    {"left": values[non_root], "right": values[roots[non_root]]}
                )

    ship_package(nodes.sparkSession)
    trees = stage(_build_trees(partition_into_trees(nodes, max_distance, tree_size)))
    total_nodes = trees.agg(F.sum(array_size("distances"))).first()[0] or 0
    probes = trees.selectExpr(
        "shard", "explode(sequence(0, tree)) AS tree", "nodes AS probes"
    )
    if total_nodes <= max_broadcast_nodes:
        trees = broadcast(trees)
    searches = probes.join(trees, ["shard", "tree"]).select(
        "probes", "nodes", "parents", "distances"
    )
    return searches.mapInArrow(search_trees, "left long, right long")


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Return each distinct fingerprint's `first` member, `weight` and component `leader`."""
    nodes = fingerprints.groupBy(col("fingerprint").alias("node"))
    nodes = stage(nodes.agg(F.min("member").alias("first"), count("*").alias("weight")))
    return with_component_leaders(
        nodes, link_fingerprints(nodes, max_distance, tree_size)
    )


def _stage_fingerprints(
    docs: DataFrame, member: Column, shingle_words: int, text_col: str
) -> DataFrame:
    texts = docs.select(member.alias("member"), column(text_col).alias("text"))
    return stage(with_fingerprints(texts, shingle_words).drop("text"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its component).

    Fingerprints match when their Hamming distance is at most `max_distance`. Null and blank texts
    have fingerprint 0 and are matched like any other. Duplicate rows are preserved, and sharing an
    id does not by itself connect rows. `component_id` is null only if all ids in the component are
    null. Empty input returns no rows, and other columns are ignored. Each text is read once and
    never shuffled.
    """
    fingerprints = _stage_fingerprints(docs, column(id_col), shingle_words, text_col)
    groups = _group_fingerprints(fingerprints, max_distance, tree_size)
    leaders = stage(groups.selectExpr("node AS key", "leader AS value", "weight"))
    labelled = skew_aware_lookup(
        fingerprints, col("fingerprint"), leaders, "component_id"
    )
    return labelled.select(col("member").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `group_near_duplicates`.

    The row with the smallest id is kept (nulls last). Ties are broken by hashing the other columns.
    """
    ids = column(id_col)
    member = struct(
        ids.isNull().alias("unnamed"),
        ids.alias("id"),
        xxhash64(column(text_col)).alias("text"),
    )
    fingerprints = _stage_fingerprints(docs, member, shingle_words, text_col)
    key_col = unique_column_name("member", docs)
    rank_col = unique_column_name("rank", docs)
    groups = _group_fingerprints(fingerprints, max_distance, tree_size)
    leaders = stage(
        groups.filter("first = leader").select(col("leader").alias(key_col))
    )
    # Spark keeps only the first row per key in each task before shuffling, avoiding duplicate skew.
    non_text_cols = struct(*(column(name) for name in docs.columns if name != text_col))
    dedup_window = Window.partitionBy(key_col).orderBy(xxhash64(to_json(non_text_cols)))
    # Cast to the staged key's exact type so the join below can reuse the window's shuffle.
    keyed = docs.withColumn(key_col, member.cast(leaders.schema[key_col].dataType))
    ranked = keyed.withColumn(rank_col, row_number().over(dedup_window))
    return (
        ranked.filter(col(rank_col) == 1).join(leaders, key_col).drop(key_col, rank_col)
    )
