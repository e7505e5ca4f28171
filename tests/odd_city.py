"""A small synthetic city dataset with a high rate of invalid and edge-case values."""

import random
from itertools import product

from zonetide.plans.indicators import RENT_PER_HOME, RENT_PER_M2, SALE_PRICE_PER_M2

NAN = float("nan")
LISTED_ZONES = [1, 2, 3, 4, 5, 6, 7, 8, 2**40, 99, -1]
YEARS = [2014, 2015, 2016, 2017, 2018, 2019]

LABELS = [
    ("lugares", "Museus", "cultura"),
    ("lugares", "Restaurants", "gastronomia"),
    ("lugares", "Hotels 1 estr.", "hoteles"),
    ("negocios", "Vestir", "ropa_cc"),
    ("negocios", "Restaurants", "restaurantes"),
    ("negocios", "Esports", "deporte"),
    ("incidentes", "BARALLES", "contado"),
    ("incidentes", "VANDALISME", "contado"),
    ("incidentes", "AGRESSIONS", "opcional"),
    ("antiguedad", "1 any", "0005_anyos"),
    ("antiguedad", "2 anys", "0005_anyos"),
    ("antiguedad", "6 anys", "0611_anyos"),
]

_NAMES = [
    "Nord",
    "Sud",
    " Nord\t",
    'el "Vell", 2',
    "a\nb\r\nc",
    "\\",
    "🏠",
    "Desconegut",
    "",
    None,
]
_TIMESTAMPS = [
    "2012-05-01",
    "2015-01-01T00:30:00+01:00",
    "2016-12-31 23:45:00-03:00",
    "2018-06-01T10:00:00.250",
    "2021-02-03T04:05:06Z",
    "2017-02-30",
    "pendent",
    None,
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return rows by table name. Prices are multiples of 1/4, so sums are exact in any order."""
    choice = random.Random(7).choice

    def generate_rows(count: int, *column_values: list) -> list[tuple]:
        rows = [tuple(map(choice, column_values)) for _ in range(count)]
        return rows + rows[: count // 10]

    zones = [1, 1, 1, 1, *LISTED_ZONES, 500, None]
    years = [*YEARS, 2015, 2018, -1, None]
    amounts = [0.0, 0.25, 7.5, 12.75, 800.0, -3.0, -1.0, NAN, None]
    counts = [0, 1, 2, 40, 700, 1500, -1, -1, None]
    lats = [41.25, 41.5, 41.5, 41.75, 41.75, 41.0, 2.25, -1.0, NAN, None]
    lons = [2.125, 2.25, 2.25, 2.375, 2.375, 2.5, NAN, None]
    registers = ["hoteles", "restaurantes", "roba_amiga", "hospitales", "unheard_of"]
    unmapped_labels = ["Altres", "ocio", "OCIO", "a.`b`", None]
    place_labels = ["Museus", "Restaurants", "Hotels 1 estr.\xa0", *unmapped_labels]
    activities = [
        "Vestir",
        " Vestir",
        "Restaurants",
        "Esports",
        "deporte",
        "vestir",
        "",
        None,
    ]
    incident_types = [
        "BARALLES",
        "BARALLES  ",
        "VANDALISME",
        "AGRESSIONS",
        "baralles",
        " ",
        None,
    ]
    ids = [f"{i:03}" for i in range(60)] + [None] * 10
    listings = generate_rows(
        900,
        *(
            registers,
            ids,
            _TIMESTAMPS[:2] + _TIMESTAMPS,
            _TIMESTAMPS[3:5] + _TIMESTAMPS,
        ),
        *(_NAMES, zones, _NAMES, place_labels, amounts, amounts, lats, lons),
    )
    zone_years = list(product(YEARS, LISTED_ZONES[1:]))
    return {
        "categorias": LABELS,
        "superficie": [
            (zone, name, choice(amounts))
            for zone, name in zip(LISTED_ZONES, ["Sud", *_NAMES])
        ],
        "renta": generate_rows(
            300, years, [1, 2, -1, None], _NAMES, zones, _NAMES, [1, 2, None], counts
        ),
        "precio_alquiler": generate_rows(
            600,
            years,
            [1, 2],
            zones,
            _NAMES,
            [RENT_PER_HOME, RENT_PER_M2, "x", None],
            amounts,
        ),
        "precio_compra_venta": generate_rows(
            300, years, zones, _NAMES, [SALE_PRICE_PER_M2, "x"], amounts
        ),
        "incidentes": generate_rows(
            2500,
            years,
            [1, 7, None],
            [5, 6, -1, None],
            incident_types,
            zones,
            _NAMES,
            counts,
        ),
        "tasas": [
            (source, year, zone, choice(_NAMES), choice([*amounts, 1.015, 0.125]))
            for source in ("natalidad", "inmigracion")
            for year, zone in zone_years
        ],
        "ocupacion_media_piso": [
            (
                year,
                zone,
                choice(_NAMES),
                choice(counts),
                choice(counts),
                choice(amounts),
            )
            for year, zone in zone_years
        ],
        "antiguedad_vehiculos": generate_rows(
            400,
            years,
            zones,
            _NAMES,
            ["1 any", "2 anys", "6 anys", "10 anys", None],
            counts,
        ),
        "registros_lugares": [
            (2**33 - i, *listing) for i, listing in enumerate(listings)
        ],
        "censo_negocios": generate_rows(
            400, _NAMES, activities, _NAMES, lats, lons, zones, _NAMES
        ),
    }
