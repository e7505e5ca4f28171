"""GeoJSON readers. Geometries are passed through as JSON strings, with no spatial processing."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, md5

from zonetide.functions.text import decode_text
from zonetide.runtime.scratch import materialize
from zonetide.sources.catalog import SHAPES

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Schema for arbitrary feature properties, mapping each name to its JSON value.
VARIANT_PROPERTIES_TYPE = "map<string, variant>"


class Shapes(NamedTuple):
    """Features parsed from the GeoJSON input files, and the files that failed to parse.

    Attributes:
        features: One row per feature, with its code, name and district as strings.
        with_all_properties: The same features with their code and a map of all `properties`.
    """

    features: DataFrame
    with_all_properties: DataFrame
    unreadable_files: DataFrame


def _explode_features(
    documents: DataFrame, text: Column, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode documents into one row per feature.

    A document without features yields one row with a null `feature_no`. A document is `readable`
    if it is valid JSON and has an array of features.
    """
    # The parser ignores trailing content after a document, but not after an array element, so wrap
    # the text in an array. The sentinel element holds the text's own hash, so it can't be forged.
    wrapped_json = expr("""concat('[', text, ', {"seal": "', seal, '"}]')""")
    schema = "array<struct<features: array<string>, seal: string>>"
    is_fully_parsed = "size(parsed) = 2 AND get(parsed, 1).seal = seal"
    return (
        documents.select(*passthrough_columns, text.alias("text"))
        .withColumn("seal", md5("text"))
        .withColumn("parsed", from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS))
        .selectExpr(
            *passthrough_columns,
            f"CASE WHEN {is_fully_parsed} THEN parsed[0].features END AS features",
        )
        .selectExpr(
            *passthrough_columns, "features IS NOT NULL AS readable", "features"
        )
        .selectExpr(
            *passthrough_columns,
            "readable",
            "posexplode_outer(features) AS (feature_no, feature)",
        )
    )


def _parse_features(
    features: DataFrame, properties_type: str, passthrough_columns: Sequence[str]
) -> DataFrame:
    return (
        features.filter("feature_no IS NOT NULL")
        .withColumn(
            "parts",
            from_json("feature", f"properties {properties_type}, geometry string"),
        )
        .selectExpr(
            *passthrough_columns,
            (
                "parts.properties"
                if properties_type == VARIANT_PROPERTIES_TYPE
                else "parts.properties.*"
            ),
            "get_json_object(parts.geometry, '$.type') AS geometry_type",
            "CASE WHEN startswith(parts.geometry, '{') THEN parts.geometry END AS geometry",
        )
    )


def read_shapes(files: DataFrame) -> Shapes:
    """Read zone shapes from a landing table, one row per feature, numbered from 1 in each file."""
    file_columns = ["id_fichero", "fuente", "ruta"]
    feature_keys = ["id_fichero", "feature_no + 1 AS feature_no"]
    documents = files.filter(col("fuente") == SHAPES)
    exploded = _explode_features(
        documents, decode_text("contenido", "codificacion"), file_columns
    )
    # Rebalance to avoid skew: all shapes may be in a few input splits, or even in a single file.
    raw_features = materialize(exploded.hint("rebalance", "id_fichero", "feature_no"))
    features = _parse_features(
        raw_features, "struct<BARRI string, NOM string, DISTRICTE string>", feature_keys
    )
    zone_code_sql = "from_json(feature, 'properties struct<BARRI string>').properties.BARRI AS barri"
    return Shapes(
        features.toDF(*map(str.lower, features.columns)),
        _parse_features(
            raw_features, VARIANT_PROPERTIES_TYPE, [*feature_keys, zone_code_sql]
        ),
        raw_features.filter("NOT readable").select(*file_columns),
    )


def read_feature_collections(
    spark: SparkSession, path: str, properties_schema: str | None = None
) -> DataFrame:
    """Read the GeoJSON files at `path` into one row per feature.

    Properties declared in `properties_schema`, such as `a int, b string`, become columns. Without
    a schema, all properties are returned in a single map column.
    """
    features = _explode_features(
        spark.read.text(path, wholetext=True), col("value"), []
    )
    return _parse_features(
        features,
        (
            f"struct<{properties_schema}>"
            if properties_schema
            else VARIANT_PROPERTIES_TYPE
        ),
        [],
    )
