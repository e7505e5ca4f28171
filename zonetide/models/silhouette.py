"""Euclidean silhouette scores. MLlib's evaluator uses squared distance, which scores higher.

A point's silhouette is (b - a) / max(a, b), where a is its mean distance to the other points of
its cluster and b is its smallest mean distance to the points of another cluster. This requires
only the sum of its distances to each cluster. Tasks compute those sums from blocks of points, for
all fits at once, so point pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    expr,
    greatest,
    least,
    lit,
    pmod,
    var_pop,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from zonetide.models.kernels import (
    as_matrix,
    iter_distance_tiles,
    one_hot_encode_labels,
)
from zonetide.models.kmeans import FitsByK, relabel_clusters
from zonetide.models.scaling import Points
from zonetide.operators.partitioning import get_task_count
from zonetide.runtime.scratch import materialize
from zonetide.runtime.session import create_literal_table

# Points per block. A task holds two blocks in memory; larger blocks mean fewer copies to shuffle.
MIN_BLOCK_POINTS = 900
MAX_BLOCK_POINTS = 50_000
MAX_TASKS_PER_CORE = 16

INITIAL_SAMPLE_POINTS = 2048
# An estimate is accepted once this many standard errors fit within the allowed error.
CONFIDENCE_Z_SCORE = 4


@dataclass(frozen=True)
class _Labelled:
    """Points with one label column per fit, along with each fit's cluster sizes."""

    table: DataFrame
    keys: Sequence[str]
    features: Sequence[str]
    sizes: dict[int, list[int]]

    @classmethod
    def of(cls, points: Points, fits: FitsByK) -> "_Labelled":
        labels_by_k = relabel_clusters(points, fits)
        labelled_df = points.table.withColumns(
            {f"_in_{k}": labels.label for k, labels in labels_by_k.items()}
        )
        sizes = {k: labels.sizes for k, labels in labels_by_k.items()}
        return cls(labelled_df, points.keys, points.features, sizes)

    @property
    def labels(self) -> list[str]:
        return [f"_in_{k}" for k in self.sizes]

    @property
    def n_clusters(self) -> list[int]:
        return [len(sizes) for sizes in self.sizes.values()]

    @property
    def partial_schema(self) -> StructType:
        """Schema of a partial result: a point's keys, labels and per-cluster distance sums."""
        fields = self.table.select(*self.keys, *self.labels).schema.fields
        return StructType(list(fields)).add("_sums", ArrayType(DoubleType()))

    def silhouettes(self, partial_sums_df: DataFrame) -> DataFrame:
        """Merge `partial_schema` rows covering all clusters into a silhouette per point and fit."""
        fit_structs, slice_start = [], 1
        for (k, sizes), label_col in zip(self.sizes.items(), self.labels):
            fit_structs.append(
                f"struct({k} AS k, {label_col} AS cluster, slice(_sums, {slice_start}, {len(sizes)}) AS _to, "
                f"array({', '.join(f'{size}L' for size in sizes)}) AS _sizes)"
            )
            slice_start += len(sizes)
        sums_sql = ", ".join(f"sum(_sums[{i}])" for i in range(sum(self.n_clusters)))
        other_means_sql = (
            "transform(_to, (_sum, _at) -> if(_at = cluster, NULL, _sum / _sizes[_at]))"
        )
        score_sql = (
            "if(_b IS NULL, NULL, coalesce(try_divide(_b - _a, greatest(_a, _b)), 0))"
        )
        return (
            partial_sums_df.groupBy(*self.keys, *self.labels)
            .agg(expr(f"array({sums_sql}) AS _sums"))
            .select(*self.keys, expr(f"inline(array({', '.join(fit_structs)}))"))
            .withColumn("_a", expr("try_divide(_to[cluster], _sizes[cluster] - 1)"))
            .withColumn("_b", expr(f"array_min({other_means_sql})"))
            .select("k", *self.keys, "cluster", expr(f"{score_sql} AS silhouette"))
        )


def _blockwise_distance_sums(labelled: _Labelled, n_blocks: int) -> DataFrame:
    """Compute partial distance sums for all points, one pair of blocks at a time.

    Points are assigned to blocks by key hash, so duplicate points don't cause skew.
    """
    features = labelled.features
    label_cols = labelled.labels
    n_clusters = labelled.n_clusters
    passthrough_cols = [*labelled.keys, *label_cols]

    def sum_block_pair(
        block_ids: tuple[pa.Scalar, pa.Scalar], group: pa.Table
    ) -> pa.Table:
        left_idx, right_idx = (
            np.flatnonzero(group["_block"].to_numpy() == block_id.as_py())
            for block_id in block_ids
        )
        points = as_matrix(group, features)
        membership = one_hot_encode_labels(as_matrix(group, label_cols), n_clusters)
        sums = np.zeros_like(membership)
        for rows, cols, distances in iter_distance_tiles(
            points[left_idx], points[right_idx]
        ):
            sums[left_idx[rows]] += distances @ membership[right_idx[cols]]
            if block_ids[0] != block_ids[1]:
                sums[right_idx[cols]] += distances.T @ membership[left_idx[rows]]
        return group.select(passthrough_cols).append_column(
            "_sums", pa.array(list(sums))
        )

    n_cores = labelled.table.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_blocks * (n_blocks + 1) // 2, MAX_TASKS_PER_CORE * n_cores)
    return (
        labelled.table.select(*passthrough_cols, *features)
        .withColumn("_block", pmod(xxhash64(*labelled.keys), n_blocks))
        .withColumn("_other", expr(f"explode(sequence(0, {n_blocks - 1}))"))
        .withColumns(
            {"_low": least("_block", "_other"), "_high": greatest("_block", "_other")}
        )
        # Set the partition count explicitly, or AQE would coalesce these small but costly groups.
        .repartition(n_tasks, "_low", "_high")
        .groupBy("_low", "_high")
        .applyInArrow(sum_block_pair, labelled.partial_schema)
    )


def _sampled_distance_sums(
    labelled: _Labelled, sample_size: int, seed: int
) -> DataFrame:
    """Compute partial distance sums from a hash sample of `sample_size` points to all points."""
    features = labelled.features
    label_cols = labelled.labels
    n_clusters = labelled.n_clusters
    sample = (
        labelled.table.orderBy(xxhash64(*labelled.keys, lit(seed)))
        .limit(sample_size)
        .toArrow()
    )
    broadcast_sample = labelled.table.sparkSession.sparkContext.broadcast(
        (as_matrix(sample, features), sample.select([*labelled.keys, *label_cols]))
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_points, keys_and_labels = broadcast_sample.value
        sums = np.zeros((len(sample_points), sum(n_clusters)))
        for batch in batches:
            membership = one_hot_encode_labels(as_matrix(batch, label_cols), n_clusters)
            for rows, cols, distances in iter_distance_tiles(
                sample_points, as_matrix(batch, features)
            ):
                sums[rows] += distances @ membership[cols]
        yield from keys_and_labels.append_column(
            "_sums", pa.array(list(sums))
        ).to_batches()

    repartitioned_df = labelled.table.repartition(
        get_task_count(labelled.table), *labelled.keys
    )
    all_points_df = repartitioned_df.select(*features, *label_cols)
    return all_points_df.mapInArrow(sum_partition, labelled.partial_schema)


def compute_exact_silhouettes(
    points: Points, fits: FitsByK, max_block_points: int = MAX_BLOCK_POINTS
) -> DataFrame:
    """Return one row per fit and point, with `cluster`, `silhouette` and the fit's mean `score`.

    Memory per task is bounded and the load is balanced, but the cost is quadratic in the number
    of points. Beyond a few million points, use `estimate_silhouette_scores`.
    """
    if not fits:
        return points.table.limit(0).selectExpr(
            "0 AS k", *points.keys, "0 AS cluster", "0D AS silhouette", "0D AS score"
        )
    n_cores = points.table.sparkSession.sparkContext.defaultParallelism
    # Aim for about four block pairs per core, unless the blocks would be too small to be efficient.
    target_blocks = min(math.isqrt(8 * n_cores), points.n_rows // MIN_BLOCK_POINTS)
    n_blocks = max(math.ceil(points.n_rows / max_block_points), target_blocks, 1)
    labelled = _Labelled.of(points, fits)
    silhouettes_df = materialize(
        labelled.silhouettes(_blockwise_distance_sums(labelled, n_blocks))
    )
    fit_scores_df = silhouettes_df.groupBy("k").agg(avg("silhouette").alias("score"))
    return silhouettes_df.join(broadcast(fit_scores_df), "k")


def estimate_silhouette_scores(
    points: Points,
    fits: FitsByK,
    seed: int,
    max_error: float = 0.02,
    first_sample_points: int = INITIAL_SAMPLE_POINTS,
) -> DataFrame:
    """Return each fit's point count and mean silhouette, estimated to within `max_error`.

    Averages the exact silhouettes of a sample, so the cost is linear in the number of points. The
    sample grows until its standard error is small enough. Silhouettes lie in [-1, 1], which bounds
    the sample size for any input: usually a few thousand, and at most 50,000 by default.
    """
    spark, scores = points.table.sparkSession, []
    if fits:
        labelled = _Labelled.of(points, fits)
        sample_size = first_sample_points
        while True:
            scores = (
                labelled.silhouettes(
                    _sampled_distance_sums(labelled, sample_size, seed)
                )
                .groupBy("k")
                .agg(
                    avg("silhouette").alias("score"),
                    var_pop("silhouette").alias("variance"),
                )
                .collect()
            )
            required_size = (
                max(row.variance or 0 for row in scores)
                * (CONFIDENCE_Z_SCORE / max_error) ** 2
            )
            if sample_size >= min(required_size, points.n_rows):
                break
            sample_size = math.ceil(1.25 * required_size)
    rows = [
        {"k": row.k, "n_points": points.n_rows, "score": row.score} for row in scores
    ]
    return create_literal_table(spark, rows, "k int, n_points bigint, score double")
