"""Column names and category lists shared across modules."""

YEAR = "anyo"
ZONE = "id_barrio"
ZONE_NAME = "nom_barrio"
CATEGORY = "categoria_lugar"

# Keep the keys in this order so that a join can reuse the preceding aggregation's shuffle.
ZONE_YEAR = (YEAR, ZONE)
NAMED_ZONE = (ZONE, ZONE_NAME)

COUNT_PREFIX = "num_ubic_"

# The panel's indicators, in column order.
KPIS = (
    "num_incidentes",
    "inmigracion_mil_hab",
    "tasa_natalidad_mil_habitantes",
    "poblacion",
    "num_domicilios",
    "num_personas_por_domicilio",
    "precio_alquiler_mes_m2",
    "precio_compra_venta_m2",
    "renta",
)

# The change analysis uses population and household counts only through their ratio.
CHANGE_KPIS = tuple(kpi for kpi in KPIS if kpi not in ("poblacion", "num_domicilios"))

# Clustering excludes immigration by default as redundant. Use the correlation matrix to check this.
CLUSTER_FEATURES = tuple(kpi for kpi in CHANGE_KPIS if kpi != "inmigracion_mil_hab")

# The categories in each label list that are pivoted into columns, in alphabetical order.
PLACE_CATEGORIES = (
    "centros_comerciales",
    "cultura",
    "deporte",
    "gastronomia",
    "hoteles",
    "lugares_culto",
    "ocio",
    "parques_jardines",
    "sanidad",
)
BUSINESS_CATEGORIES = (
    "alojamiento",
    "culto",
    "deporte",
    "educacion",
    "estetica_peluquerias",
    "minoristas_alimentacion_supermercado",
    "negocios_tradicionales",
    "ocio_cultura",
    "restaurantes",
    "ropa_cc",
    "sanidad",
)
AGE_BANDS = ("0005_anyos", "0611_anyos", "1120_anyos", "20_anyos")
