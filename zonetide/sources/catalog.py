"""CSV source definitions: source names, schemas and header-to-column mappings."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from zonetide.sources.tables import LISTING_SCHEMA, SCHEMAS

COLUMN_TYPES = ("string", "int", "bigint", "double")


@dataclass(frozen=True)
class CsvSource:
    """Configuration for loading one CSV source.

    Attributes:
        name: The source name, used to identify its input files.
        headers: The expected headers, in the same order as the schema's columns.
        schema: The output schema as a DDL string, such as `anyo int, nom_barrio string`.
        ignore_case: Whether header matching is case-insensitive. Whitespace is always significant.
        positions: Zero-based fallback column positions for files missing a required header.
            If unset, such files are rejected.
        optional: Headers that may be missing, in which case their columns are null.
        keep: Allowed values by column. Only records that match on every listed column are loaded.
        encoding: The default encoding for files that don't specify one.
        separator: The field delimiter.
    """

    name: str
    headers: tuple[str, ...]
    schema: str
    ignore_case: bool = False
    positions: tuple[int, ...] | None = None
    optional: tuple[str, ...] = ()
    keep: Mapping[str, tuple] = field(default_factory=dict)
    encoding: str = "utf-8"
    separator: str = ","

    def __post_init__(self) -> None:
        counts = {"headers": len(self.headers), "columns": len(self.types)}
        if self.positions is not None:
            counts["positions"] = len(self.positions)
        if len(set(counts.values())) > 1:
            raise ValueError(f"{self.name}: these must be equal in number: {counts}")
        if unknown := set(self.types.values()) - set(COLUMN_TYPES):
            raise ValueError(f"{self.name}: unsupported types {sorted(unknown)}")
        if unknown := set(self.keep) - set(self.types):
            raise ValueError(
                f"{self.name}: filter on unknown columns {sorted(unknown)}"
            )
        if unknown := set(self.optional) - set(self.headers):
            raise ValueError(f"{self.name}: unknown optional headers {sorted(unknown)}")
        if self.positions and min(self.positions) < 0:
            raise ValueError(f"{self.name}: positions count from 0")
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(f"{self.name}: {self.separator!r} can't separate fields")

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to SQL type, in schema order."""
        return dict(column.split() for column in self.schema.split(","))


REGISTERS = (
    "bibliotecas_museos",
    "centros_comerciales",
    "cines_teatros_auditorios",
    "espacios_musica_copas",
    "hospitales",
    "hoteles",
    "instalaciones_deportivas",
    "lugares_culto",
    "parques_jardines",
    "restaurantes",
    "roba_amiga",
)

# The headers, fallback positions and encodings below match the files published by the city.

REGISTER_SOURCES = tuple(
    CsvSource(
        name,
        (
            "register_id",
            "created",
            "modified",
            "name",
            "addresses_neighborhood_id",
            "addresses_neighborhood_name",
            "secondary_filters_name",
            "geo_epgs_25831_x",
            "geo_epgs_25831_y",
            "geo_epgs_4326_x",
            "geo_epgs_4326_y",
        ),
        LISTING_SCHEMA,
        keep={"tipo_lugar": ("Restaurants",)} if name == "restaurantes" else {},
        encoding="utf-16" if name == "cines_teatros_auditorios" else "utf-16le",
    )
    for name in REGISTERS
)

AREA = CsvSource(
    "superficie", ("Codi_Barri", "Nom_Barri", "Superfície (ha)"), SCHEMAS["superficie"]
)

BUSINESS_CENSUS = CsvSource(
    "censo_negocios",
    (
        "Nom_Grup_Activitat",
        "Nom_Activitat",
        "Nom_Local",
        "Latitud",
        "Longitud",
        "Codi_Barri",
        "Nom_Barri",
    ),
    SCHEMAS["censo_negocios"],
)

INCOME = CsvSource(
    "renta",
    (
        "Any",
        "Codi_Districte",
        "Nom_Districte",
        "Codi_Barri",
        "Nom_Barri",
        "Seccio_Censal",
        "Import_Euros ",
    ),
    SCHEMAS["renta"],
    ignore_case=True,
)

RENT = CsvSource(
    "precio_alquiler",
    ("Any", "Trimestre", "Codi_Barri", "Nom_Barri", "Lloguer_mitja", "Preu"),
    SCHEMAS["precio_alquiler"],
    ignore_case=True,
)

SALE_PRICES = CsvSource(
    "precio_compra_venta",
    ("Any", "Codi_Barri", "Nom_Barri", "Preu_mitja_habitatge", "Valor"),
    SCHEMAS["precio_compra_venta"],
    ignore_case=True,
)

INCIDENTS = CsvSource(
    "incidentes",
    (
        "NK_Any",
        "Mes_any",
        "Codi_Incident",
        "Descripcio_Incident",
        "Codi_Barri",
        "Nom_Barri",
        "Numero_incidents_GUB",
    ),
    SCHEMAS["incidentes"],
    ignore_case=True,
    positions=(6, 7, 0, 1, 4, 5, 9),
)

IMMIGRATION = CsvSource(
    "inmigracion",
    ("Any", "Codi_Barri", "Nom_Barri", "Nombre"),
    "anyo int, id_barrio bigint, nom_barrio string, tasa_mil_habitantes double",
    ignore_case=True,
    positions=(0, 3, 4, 5),
)

BIRTHS = replace(
    IMMIGRATION,
    name="natalidad",
    schema="anyo int, id_barrio bigint, nom_barrio string, tasa_natalidad_mil_habitantes double",
)

OCCUPANCY = CsvSource(
    "ocupacion_media_piso",
    (
        "Any",
        "Codi_Barri",
        "Nom_Barri",
        "Poblacio",
        "Domicilis",
        "Ocupacio_mitjana_persones_per_domicili",
    ),
    SCHEMAS["ocupacion_media_piso"],
    ignore_case=True,
    positions=(0, 3, 4, 5, 6, 7),
)

# Default sources, loaded by every study.
SOURCES = (
    AREA,
    BUSINESS_CENSUS,
    INCOME,
    RENT,
    SALE_PRICES,
    INCIDENTS,
    IMMIGRATION,
    BIRTHS,
    OCCUPANCY,
    *REGISTER_SOURCES,
)

VEHICLE_AGES = CsvSource(
    "antiguedad_vehiculos",
    ("Any", "Codi_Barri", "Nom_Barri", "Antiguitat", "Nombre_turismes"),
    SCHEMAS["antiguedad_vehiculos"],
    ignore_case=True,
)

# Sale prices with an optional quarter column, which is only present in newer files.
SALE_PRICES_WITH_QUARTER = replace(
    SALE_PRICES,
    headers=("Any", "Trimestre", *SALE_PRICES.headers[1:]),
    schema=SALE_PRICES.schema.replace("anyo int", "anyo int, trimestre int"),
    optional=("Trimestre",),
)

# Source name of the GeoJSON files that contain the zone shapes.
SHAPES = "formas"
