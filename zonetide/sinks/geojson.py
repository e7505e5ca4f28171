"""Write DataFrames as GeoJSON."""

import logging

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    parse_json,
    spark_partition_id,
    struct,
    to_json,
)

from zonetide.runtime import files
from zonetide.sinks.guard import check_safe_to_overwrite

logger = logging.getLogger(__name__)

MAX_COLLECTION_CHARS = 16 << 20

_FEATURE_ENVELOPE = '{"type":"Feature","properties":,"geometry":null},'
_EMPTY_COLLECTION = '{"type":"FeatureCollection","features":[]}'


def point_geometry(lon: str, lat: str) -> Column:
    """Build a GeoJSON Point. GeoJSON coordinates are ordered longitude, latitude."""
    return to_json(
        struct(lit("Point").alias("type"), array(lon, lat).alias("coordinates"))
    )


def build_feature_collections(
    features: DataFrame, max_chars: int = MAX_COLLECTION_CHARS
) -> DataFrame:
    """Group rows of `properties` and `geometry` (a JSON string) into FeatureCollection rows.

    A collection is a single JSON document that readers must hold in memory, so each partition's
    features are chunked by cumulative size. No collection exceeds `max_chars` unless a single
    feature is larger than half that limit.
    """
    properties_json = to_json("properties", {"ignoreNullFields": "false"})
    size = (
        length(properties_json)
        + coalesce(length("geometry"), lit(0))
        + len(_FEATURE_ENVELOPE)
    )
    sized_df = features.withColumns(
        {
            "size": size,
            "task": spark_partition_id(),
            "place": monotonically_increasing_id(),
        }
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("task").orderBy("place"))
    feature = struct(
        lit("Feature").alias("type"),
        "properties",
        parse_json("geometry").alias("geometry"),
    )
    return (
        sized_df.withColumn("collection", floor(2 * cumulative_size / max_chars))
        .groupBy("task", "collection")
        .agg(collect_list(feature).alias("features"))
        .select(lit("FeatureCollection").alias("type"), "features")
    )


def write_feature_collections(
    df: DataFrame, folder: str, max_chars: int = MAX_COLLECTION_CHARS
) -> int:
    """Write one feature per row, overwriting previous output, and return the feature count.

    The `geometry` column holds a JSON string. Properties come from the `properties` map column
    if present, otherwise from all other columns. Nulls are written explicitly. Each file is a
    complete FeatureCollection.
    """
    spark = df.sparkSession
    check_safe_to_overwrite(spark, folder)
    if "properties" not in df.columns:
        df = df.withColumn("properties", struct("*").dropFields("geometry"))
    observation = Observation()
    features = df.select("properties", "geometry")
    collections = build_feature_collections(features, max_chars).observe(
        observation, expr("coalesce(sum(size(features)), 0) AS n_features")
    )
    writer = collections.write.options(maxRecordsPerFile=1, ignoreNullFields=False)
    writer.json(folder, mode="overwrite", compression="none")
    # Spark's first task writes a file even if it has no rows; make that file valid GeoJSON.
    for part_file in files.matching(spark, folder, "part-00000-*-c000.json"):
        if files.size_in_bytes(spark, part_file) == 0:
            files.write_text(spark, part_file, _EMPTY_COLLECTION)
    n_features = observation.get["n_features"]
    logger.info("Saved %d features to %s", n_features, folder)
    return n_features
