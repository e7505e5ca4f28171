"""Read the Parquet tables in a data folder using explicit schemas."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from zonetide.runtime import files

# Resolves a table name to a DataFrame, whether it is persisted or lazily computed.
TableLoader = Callable[[str], DataFrame]

PLACE_REGISTERS = "registros_lugares"

MAX_BROADCAST_LABEL_BYTES = 1 << 20

_ZONE_SCHEMA = "id_barrio bigint, nom_barrio string"

LISTING_SCHEMA = (
    f"id string, created string, modified string, nombre string, {_ZONE_SCHEMA}, tipo_lugar string, "
    "geo_epgs_25831_x double, geo_epgs_25831_y double, "
    "geo_epgs_4326_x double, geo_epgs_4326_y double"
)

SCHEMAS = {
    "superficie": f"{_ZONE_SCHEMA}, superficie_ha double",
    "renta": (
        f"anyo int, cod_dist bigint, nom_dist string, {_ZONE_SCHEMA}, "
        "seccion_censal int, importe_eur_anyo bigint"
    ),
    "precio_alquiler": f"anyo int, trimestre int, {_ZONE_SCHEMA}, tipo_valor string, precio_mes double",
    "precio_compra_venta": f"anyo int, {_ZONE_SCHEMA}, tipo_valor string, euros double",
    "incidentes": (
        "anyo int, mes int, cod_incidente int, nom_incidente string, "
        f"{_ZONE_SCHEMA}, num_incidentes bigint"
    ),
    "tasas": f"fuente string, anyo int, {_ZONE_SCHEMA}, tasa_mil_habitantes double",
    "ocupacion_media_piso": (
        f"anyo int, {_ZONE_SCHEMA}, "
        "poblacion bigint, num_domicilios bigint, num_personas_por_domicilio double"
    ),
    "antiguedad_vehiculos": f"anyo int, {_ZONE_SCHEMA}, antiguedad string, num_turismos bigint",
    PLACE_REGISTERS: f"fila bigint, registro string, {LISTING_SCHEMA}",
    "censo_negocios": (
        "grupo_actividad string, nom_actividad string, nombre string, "
        f"lat double, lon double, {_ZONE_SCHEMA}"
    ),
    "categorias": "lista string, etiqueta string, categoria string",
    "ficheros": (
        "id_fichero bigint, fuente string, ruta string, codificacion string, contenido binary"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data folder, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder with its declared schema and no transformations."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_label_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the label lookup table, with a broadcast hint if it is small enough on disk."""
    label_lists = read_table(spark, data_dir, "categorias")
    size_bytes = files.size_in_bytes(spark, table_path(data_dir, "categorias"))
    return (
        broadcast(label_lists)
        if size_bytes <= MAX_BROADCAST_LABEL_BYTES
        else label_lists
    )
