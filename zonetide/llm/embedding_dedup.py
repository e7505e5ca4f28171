"""Near-duplicate vector detection using an inverted multi-index and exact cosine verification.

Identical vectors are deduplicated first. Each distinct vector is assigned to one home cell of the
index and probes its nearest cells, where it is compared with the same-label vectors assigned to
them. Oversized cells are split into blocks, and block pairs are compared in separate tasks. Tasks
emit link counts and a spanning forest rather than every matching pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode_outer,
    flatten,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from zonetide.llm.components import union_pairs, with_component_leaders
from zonetide.llm.frames import bounded_sample, column, flatten_struct
from zonetide.llm.multi_index import NO_CLIQUE, MultiIndex, fit_index, l2_normalize
from zonetide.llm.skew import skew_aware_lookup
from zonetide.runtime.scratch import stage
from zonetide.runtime.shipping import ship_package

COSINE_THRESHOLD = 0.93

# Codebooks are sized so that each cell holds about this many vectors of the most frequent label.
CELL_SIZE = 256
_MIN_CENTROIDS = 8
_SAMPLE_PER_CENTROID = 16

_COSINE_BATCH_SIZE = 1 << 20


def _with_vector_key(
    df: DataFrame, id_col: str, vector_col: str, label_col: str
) -> DataFrame:
    """Select id, label, vector and `key`, a 128-bit hash of the last two (null if invalid)."""
    vector = column(vector_col)
    if df.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    rows = df.select(
        column(id_col).alias("id"),
        column(label_col).alias("label"),
        vector.alias("vector"),
    )
    # NaN sorts above infinity in Spark, so the upper bound on max_abs also rejects NaN.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = ~exists("vector", lambda value: value.isNull())
    is_valid = isnotnull("label") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    hashes = (
        xxhash64(lit(salt), "label", "vector").alias(salt) for salt in ("high", "low")
    )
    return rows.withColumn("key", when(is_valid, struct(*hashes)))


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, l2_normalize(
            vectors.take(indices).flatten().to_numpy().reshape(-1, dim)
        )


def _fit_indexes(
    nodes: DataFrame, threshold: float, target_recall: float, sample_size: int
) -> dict[int, MultiIndex]:
    total, max_label_count = (
        nodes.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    )
    target_centroids = math.ceil(math.sqrt((max_label_count or 0) / CELL_SIZE))
    num_centroids = max(
        min(target_centroids, sample_size // _SAMPLE_PER_CENTROID), _MIN_CENTROIDS
    )
    sample = (
        bounded_sample(nodes, sample_size, total or 0, "key").select("vector").toArrow()
    )
    return {
        unit_vectors.shape[1]: fit_index(
            unit_vectors, num_centroids, threshold, target_recall
        )
        for _, unit_vectors in _group_by_dimension(sample["vector"].combine_chunks())
    }


def _assign_cells(nodes: DataFrame, indexes: dict[int, MultiIndex]) -> DataFrame:
    """Add each vector's `cells` and `clique`. Dimensions missing from the sample use one cell."""
    broadcast_indexes = nodes.sparkSession.sparkContext.broadcast(indexes)

    @arrow_udf("cells array<long>, clique long")
    def assign(vectors: pa.Array) -> pa.Array:
        cells = [np.zeros(1, np.int64)] * len(vectors)
        cliques = np.full(len(vectors), NO_CLIQUE)
        for indices, unit_vectors in _group_by_dimension(vectors):
            if index := broadcast_indexes.value.get(unit_vectors.shape[1]):
                cliques[indices] = index.cliques(unit_vectors)
                for position, nearest in zip(
                    indices, index.nearest_cells(unit_vectors)
                ):
                    cells[position] = nearest
        return pa.StructArray.from_arrays(
            [pa.array(cells), cliques], ["cells", "clique"]
        )

    return flatten_struct(nodes.withColumn("place", assign("vector")), "place")


def _build_block_pairs(assigned: DataFrame, block_size: int) -> DataFrame:
    """Return one row per vector, probed `cell` and block pair (the `meeting` column).

    Most cells are a single block. Oversized cells are split into blocks by clique, and blocks of
    the same clique are never paired, so the cost of a large near-duplicate cluster stays linear.
    """
    probes = assigned.select(
        "*", posexplode("cells").alias("rank", "visited")
    ).selectExpr(
        "struct(label, array_size(vector) AS length, visited) AS cell",
        "if(rank = 0, cells, NULL) AS resident_visits",
        "cells[0] AS home",
        *("node", "weight", "clique", "vector"),
    )
    block_counts = struct("clique", ceil(col("count") / block_size))
    layouts = (
        probes.groupBy("cell", "clique")
        .count()
        .groupBy(col("cell").alias("key"))
        .agg(F.sum("count").alias("weight"), collect_list(block_counts).alias("blocks"))
        .filter(col("weight") > block_size)
        .select("key", "weight", map_from_entries("blocks").alias("value"))
    )
    layout = col("layout")
    own_clique = col("clique")

    def make_block_id(clique: Column, block_idx: Column) -> Column:
        return shiftleft(clique, 32) + block_idx

    def list_block_ids(clique: Column) -> Column:
        return sequence(
            make_block_id(clique, lit(0)), make_block_id(clique, layout[clique] - 1)
        )

    candidate_cliques = F.filter(
        map_keys(layout),
        lambda other: (other != own_clique) | (own_clique == NO_CLIQUE),
    )
    return (
        skew_aware_lookup(probes, col("cell"), stage(layouts), "layout")
        .withColumn(
            "block",
            make_block_id(own_clique, pmod(xxhash64("node"), layout[own_clique])),
        )
        .withColumn(
            "other",
            explode_outer(flatten(transform(candidate_cliques, list_block_ids))),
        )
        .fillna(0, ["block", "other"])
        .withColumn("meeting", sort_array(array("block", "other")))
        .drop("layout")
    )


def _compare_block_pair(threshold: float, table: pa.Table) -> pa.Table:
    """Compare vectors assigned to this cell with the paired block, counting each pair once."""
    col_names = ("node", "weight", "home", "clique", "block", "other")
    nodes, weights, home_cells, cliques, blocks, other_blocks = (
        table[name].to_numpy() for name in col_names
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    probed_cells = table["resident_visits"].combine_chunks()
    cell_members = np.flatnonzero(
        probed_cells.is_valid().to_numpy(zero_copy_only=False)
    )
    ((_, unit_vectors),) = _group_by_dimension(table["vector"].combine_chunks())
    batch_size = _COSINE_BATCH_SIZE // len(nodes) + 1
    for start in range(0, len(cell_members), batch_size):
        batch = cell_members[start : start + batch_size]
        is_match = unit_vectors[batch] @ unit_vectors.T >= threshold
        is_match &= (cliques[batch, None] != cliques) | (cliques == NO_CLIQUE)
        is_match[np.arange(len(batch)), batch] = False
        for row in np.flatnonzero(is_match.any(axis=1)):
            member = batch[row]
            matches = np.flatnonzero(is_match[row] & (blocks == other_blocks[member]))
            # Vectors that probe each other's home cells are compared twice, so count the pair
            # only from the smaller node id.
            is_mutual = np.isin(
                home_cells[matches], probed_cells[member].values.to_numpy()
            )
            matches = matches[~is_mutual | (nodes[member] < nodes[matches])]
            link_counts[matches] += weights[member]
            link_counts[member] += weights[matches].sum()
            union_pairs(roots, np.full(len(matches), member), matches)
    has_links = link_counts > 0
    return pa.table(
        {
            "left": nodes[has_links],
            "right": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _clique_links(assigned: DataFrame) -> DataFrame:
    members = assigned.filter(col("clique") != NO_CLIQUE).selectExpr(
        "struct(label, array_size(vector) AS length, clique) AS key", "node", "weight"
    )
    cliques = members.groupBy("key").agg(
        struct(F.min("node").alias("node"), F.sum("weight").alias("weight")).alias(
            "value"
        ),
        count("*").alias("weight"),
    )
    return skew_aware_lookup(members, col("key"), stage(cliques), "whole").selectExpr(
        "node AS left", "whole.node AS right", "whole.weight - weight AS links"
    )


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    target_recall: float = 0.99,
    sample_size: int = 32_768,
    block_size: int = 32_768,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (smallest reachable id) and `kept` flag.

    Two rows are linked only if they have the same label and their double-precision cosine
    similarity is at least `threshold`. The index is trained on at most `sample_size` distinct
    vectors but covers every vector. Recall is about `target_recall` at the threshold and higher for
    more similar pairs; use `link_recall` to measure it. Each task holds about two blocks of
    `block_size` vectors.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other and all returned. A null id is never `kept`, and is never the
    `component_id` of a component that has a non-null id. Empty input gives empty output, and other
    columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError("threshold and target_recall must be above 0 and at most 1")
    ship_package(vectors.sparkSession)
    rows = _with_vector_key(vectors, id_col, vector_col, label_col)
    distinct = rows.filter("key IS NOT NULL").groupBy("key", "label", "vector")
    distinct = distinct.agg(F.min("id").alias("first"), count("*").alias("weight"))
    nodes = stage(distinct.withColumn("node", monotonically_increasing_id()))
    assigned = stage(
        _assign_cells(nodes, _fit_indexes(nodes, threshold, target_recall, sample_size))
    )

    block_pairs = _build_block_pairs(assigned, block_size).groupBy("cell", "meeting")
    verified = block_pairs.applyInArrow(
        lambda table: _compare_block_pair(threshold, table),
        "left long, right long, links long",
    )
    links = stage(verified.unionByName(_clique_links(assigned)))
    degrees = links.groupBy(col("left").alias("node")).agg(
        F.sum("links").alias("links")
    )
    groups = with_component_leaders(nodes, links).join(degrees, "node", "left")
    value_expr = "struct(weight - 1 + coalesce(links, 0) AS links, leader) AS value"
    joined = skew_aware_lookup(
        rows, col("key"), stage(groups.selectExpr("key", "weight", value_expr)), "found"
    )
    component_id = coalesce("found.leader", "id")
    return joined.select(
        col("id").alias(id_col),
        coalesce("found.links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def link_recall(
    vectors: DataFrame,
    groups: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    max_queries: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> float:
    """Estimate the fraction of true links counted in `groups`, returning 1 if there are none.

    Up to `max_queries` rows of `groups` are broadcast and compared with all vectors by brute force.
    The ids in `groups` must be unique.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = _with_vector_key(vectors, id_col, vector_col, label_col).filter(
        "key IS NOT NULL"
    )
    rows = rows.select("id", xxhash64("label").alias("label"), "vector")
    query_pool = rows.join(groups.select(column(id_col).alias("id"), "n_links"), "id")
    queries = bounded_sample(
        query_pool, max_queries, query_pool.count(), "id"
    ).toArrow()
    broadcast_queries = spark.sparkContext.broadcast(
        {
            unit_vectors.shape[1]: (unit_vectors, queries["label"].to_numpy()[indices])
            for indices, unit_vectors in _group_by_dimension(
                queries["vector"].combine_chunks()
            )
        }
    )

    @arrow_udf("long")
    def count_matches(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        counts = np.zeros(len(vectors), np.int64)
        for indices, unit_vectors in _group_by_dimension(vectors):
            row_labels = labels.to_numpy()[indices]
            for query, label in zip(
                *broadcast_queries.value.get(unit_vectors.shape[1], ())
            ):
                counts[indices] += (unit_vectors @ query >= threshold) & (
                    row_labels == label
                )
        return pa.array(counts)

    true_links = (
        rows.agg(F.sum(count_matches("label", "vector"))).first()[0] or 0
    ) - len(queries)
    return sum(queries["n_links"].to_pylist()) / true_links if true_links else 1.0
