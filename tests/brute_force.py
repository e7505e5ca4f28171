"""Naive single-machine reference implementations of logic that can't be expressed in SQL."""

import csv
import io
import math
import re
from decimal import Decimal

import numpy as np

from zonetide.functions.missing import NULL_TOKENS
from zonetide.sources.catalog import CsvSource

_NUMBER = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def parse_file_records(file: dict) -> list[list[str]]:
    """Parse the file in one landing-table row into CSV records, header first."""
    try:
        text = file["contenido"].decode(file["codificacion"]).lstrip("\N{BOM}")
    except UnicodeDecodeError:
        return []
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def bind_header(
    header: list[str], source: CsvSource
) -> tuple[str, int, list[int | None]]:
    """Return the binding mode, the number of missing required headers and each column's index."""
    normalize = str.lower if source.ignore_case else str
    actual = list(map(normalize, header))
    indices = [
        actual.index(normalize(name)) if normalize(name) in actual else None
        for name in source.headers
    ]
    n_missing = sum(
        idx is None and name not in source.optional
        for idx, name in zip(indices, source.headers)
    )
    if not n_missing:
        return "name", 0, indices
    if source.positions and max(source.positions) < len(header):
        return "position", n_missing, list(source.positions)
    return "rejected", n_missing, []


def parse_raw_records(file: dict, source: CsvSource) -> list[dict[str, str | None]]:
    """Parse a file into dicts keyed by column name, converting null tokens to None."""
    header, *records = parse_file_records(file) or [[]]
    binding, _, positions = bind_header(header, source)

    def get_field(record: list[str], idx: int | None) -> str | None:
        return (
            None
            if idx is None or idx >= len(record) or record[idx] in NULL_TOKENS
            else record[idx]
        )

    return [
        {name: get_field(record, idx) for name, idx in zip(source.types, positions)}
        for record in records
        if binding != "rejected"
    ]


def cast_value(text: str | None, sql_type: str) -> str | int | float | None:
    if text is None or sql_type == "string":
        return text
    if not _NUMBER.fullmatch(text) or math.isinf(float(text)):
        return None
    if sql_type == "double":
        return float(text)
    int_value = int(Decimal(text.strip()))
    limit = 2 ** (31 if sql_type == "int" else 63)
    return int_value if -limit <= int_value < limit else None


def parse_typed_records(file: dict, source: CsvSource) -> list[tuple]:
    return [
        tuple(
            cast_value(record[name], sql_type)
            for name, sql_type in source.types.items()
        )
        for record in parse_raw_records(file, source)
    ]


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, max_iterations: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's k-means algorithm and return the final labels and centroids."""
    centroids, labels = centroids.copy(), None
    for _ in range(max_iterations):
        prev_labels = labels
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
        if np.array_equal(prev_labels, labels):
            break
    return labels, centroids


def within_cluster_error(points: np.ndarray, labels: np.ndarray) -> float:
    groups = (points[labels == cluster] for cluster in set(labels))
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def best_kmeans_error(points: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster sum of squares over ten converged k-means++ runs."""
    rng, errors = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        errors.append(within_cluster_error(points, lloyd_kmeans(points, centroids)[0]))
    return min(errors)


def nearest_centroid_agreement(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = sorted(set(labels))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in clusters]
    )
    return np.mean(
        np.take(clusters, pairwise_distances(points, centroids).argmin(axis=1))
        == labels
    )


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for label, distances in zip(labels, pairwise_distances(points, points)):
        n_peers = (labels == label).sum() - 1
        a = distances[labels == label].sum() / max(n_peers, 1)
        b = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append((b - a) / max(a, b) if n_peers and max(a, b) else 0.0)
    return np.array(scores)
