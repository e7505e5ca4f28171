"""Build tables with a geometry column for publishing as maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    transform,
    when,
)

from zonetide.columns import CATEGORY, NAMED_ZONE, YEAR, ZONE
from zonetide.functions.quoting import sql_constant, quote_identifier
from zonetide.operators.joins import union_tables
from zonetide.sinks.geojson import point_geometry

# Feature property that holds the zone code in the shape files.
CODE_PROPERTY = "BARRI"


def with_zone_code(features: DataFrame) -> DataFrame:
    """Cast `barri` to bigint: `07` becomes 7, and invalid codes such as `s/n` become null."""
    return features.withColumn("barri", col("barri").try_cast("bigint"))


def join_to_shapes(features: DataFrame, df: DataFrame) -> DataFrame:
    """Left join the features to `df` on zone code, without any spatial matching.

    Unmatched features are kept, with nulls. Unmatched rows of `df` are dropped.
    """
    parsed_features = with_zone_code(features)
    zone_code = col("barri")
    joined = parsed_features.filter(zone_code.isNotNull()).join(
        df, zone_code == col(ZONE), "left"
    )
    # Null join keys bypass the join to avoid skew: they would all be shuffled to one task.
    return union_tables([joined, parsed_features.filter(zone_code.isNull())])


def get_property_names(features: DataFrame) -> list[str]:
    """Return the sorted, distinct property names across all features."""
    rows = features.select(explode(map_keys("properties"))).distinct().collect()
    return sorted(name for (name,) in rows)


def resolve_name_collisions(
    property_names: Sequence[str], columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return output names for properties and columns, suffixing collisions with `_x` and `_y`."""
    used_names = {*property_names, *columns}

    def make_unique(name: str, suffix: str) -> str:
        return make_unique(name + suffix, suffix) if name in used_names else name

    return (
        [
            make_unique(name, "_x") if name in columns else name
            for name in property_names
        ],
        [
            make_unique(name, "_y") if name in property_names else name
            for name in columns
        ],
    )


def get_joined_columns(joined: DataFrame) -> list[str]:
    """Return the names of the joined columns to publish alongside the shape properties."""
    return joined.drop("barri", "properties", "geometry").columns


def merge_properties(joined: DataFrame, property_names: Sequence[str]) -> DataFrame:
    """Merge the given shape properties and the joined columns into a single `properties` map.

    JSON values are preserved, and missing properties are null. Only the zone code is replaced,
    with its parsed integer value.
    """
    columns = get_joined_columns(joined)
    property_keys, column_keys = resolve_name_collisions(property_names, columns)
    property_values = transform(
        expr(sql_constant(property_names, "array<string>")),
        lambda name: when(
            name == CODE_PROPERTY, col("barri").cast("variant")
        ).otherwise(col("properties")[name]),
    )
    column_values = array(
        *(col(quote_identifier(name)).cast("variant") for name in columns)
    )
    keys = expr(sql_constant(property_keys + column_keys, "array<string>"))
    properties = map_from_arrays(keys, concat(property_values, column_values))
    return joined.select(properties.alias("properties"), "geometry")


def explode_properties(
    published_features: DataFrame, property_names: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per published feature and shape property, with the value's JSON type."""
    property_keys, column_keys = resolve_name_collisions(property_names, columns)
    key_by_column = dict(zip(columns, column_keys))
    id_column_types = {
        "id_fichero": "bigint",
        "feature_no": "int",
        ZONE: "bigint",
        YEAR: "int",
    }
    properties = col("properties")
    json_type_sql = """
        CASE left(coalesce(to_json(value), 'null'), 1)
            WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{' THEN 'object'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number'
        END AS json_type"""
    return published_features.select(
        *(
            properties[lit(key_by_column.get(name)).cast("string")]
            .cast(sql_type)
            .alias(name)
            for name, sql_type in id_column_types.items()
        ),
        explode(map_filter(properties, lambda name, _: name.isin(property_keys))),
    ).selectExpr(
        *id_column_types,
        "key AS property",
        json_type_sql,
        "CASE json_type WHEN 'string' THEN string(value) END AS text_value",
        "CASE json_type WHEN 'number' THEN double(value) END AS number_value",
    )


def build_place_points(places: DataFrame) -> DataFrame:
    """Convert categorized places to point features with the properties for a time slider map."""
    geometry = point_geometry("lon", "lat").alias("geometry")
    return places.select("fila", YEAR, "anyo_date", ZONE, "nombre", CATEGORY, geometry)


def audit_shape_coverage(features: DataFrame, zones: DataFrame) -> DataFrame:
    """Report the feature count and coverage status of each zone code in the shapes or zone list.

    Features without a numeric code are grouped into one row with a null zone.
    """
    feature_counts = with_zone_code(features).groupBy(col("barri").alias(ZONE)).count()
    status = (
        when(col(ZONE).isNull(), "no_code")
        .when(col("listed").isNull(), "not_listed")
        .when(col("count").isNull(), "no_shape")
        .when(col("count") > 1, "several_shapes")
        .otherwise("ok")
    )
    return feature_counts.join(
        zones.withColumn("listed", lit(True)), ZONE, "full"
    ).select(
        *NAMED_ZONE,
        coalesce("count", lit(0)).alias("n_features"),
        status.alias("status"),
    )
