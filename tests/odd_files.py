"""Synthetic source files for the landing table, many of them deliberately malformed."""

import json

from zonetide.sources import catalog

_REGISTER_HEADER = ",".join(catalog.REGISTER_SOURCES[0].headers)
_LISTINGS_CSV = (
    f"{_REGISTER_HEADER}\r\n"
    '007,2015-01-01,2018-01-01,"Cal ""Pep"",\r\nbaixos 🏠",1,Nord,Restaurants,1,2,41.5,2.25\r\n'
    "\r\n"
    '007,2015-01-01,2018-01-01,"NA",1.0,Nord,Museus,--,"12,5",41.5,2.25,surplus\r\n'
    "008,2016-01-01,2016-01-01, C:\\ ,2\r\n"
)
_OTHER_LISTING_CSV = f"{_REGISTER_HEADER}\n007,2014-01-01,2019-01-01,x,2,Sud,Hotels 1 estr.,1,2,41.5,2.25"
_CENSUS_HEADER = ",".join(catalog.BUSINESS_CENSUS.headers)
_INCOME_HEADER = ",".join(catalog.INCOME.headers)
_INCIDENTS_HEADER = ",".join(catalog.INCIDENTS.headers)

SQUARE = {
    "type": "Polygon",
    "coordinates": [[[2, 41.1], [2.1, 41.1], [2.1, 41.2], [2, 41.1]]],
}
FEATURES = [
    {
        "type": "Feature",
        "properties": {"BARRI": "01", "NOM": 'Gràcia "n"'},
        "geometry": SQUARE,
    },
    {
        "type": "Feature",
        "properties": {"BARRI": 1, "DISTRICTE": "02"},
        "geometry": None,
    },
    {"type": "Feature", "properties": {"BARRI": "s/n"}, "geometry": SQUARE},
    {
        "type": "Feature",
        "properties": None,
        "geometry": {"coordinates": [SQUARE["coordinates"]], "type": "MultiPolygon"},
    },
]
_SHAPES_GEOJSON = json.dumps(
    {"type": "FeatureCollection", "features": FEATURES}, indent=1
)

_TEXT_FILES = [
    ("formas", "utf-8", _SHAPES_GEOJSON),
    ("formas", "utf-8", '{"type": "FeatureCollection", "features": []}'),
    ("formas", "utf-8", _SHAPES_GEOJSON[:-1]),
    ("formas", "utf-8", _SHAPES_GEOJSON + " trailing"),
    ("formas", "utf-8", _SHAPES_GEOJSON + _SHAPES_GEOJSON),
    ("formas", "utf-8", f"[{_SHAPES_GEOJSON}]"),
    ("formas", "utf-8", '{"features": {"not": "an array"}}'),
    ("formas", "utf-8", "{'features': [{}]}"),
    ("formas", "utf-8", ""),
    (
        "superficie",
        "utf-8",
        "\N{BOM}\n\nSuperfície (ha),Codi_Barri,Nom_Barri\n1e1,1,Nord\n5,2,Sud",
    ),
    (
        "superficie",
        "utf-8",
        "Codi_Barri,Nom_Barri,Superfície (ha),Nom_Barri\n2,Sud bis,6,second",
    ),
    ("superficie", "utf-8", "CODI_BARRI,NOM_BARRI,SUPERFÍCIE (HA)\n3,Est,7"),
    (
        "censo_negocios",
        "utf-8",
        f'{_CENSUS_HEADER}\ng,Vestir,12" LP,1,2,1,Nord\n""\n,,,\ng,"a"b,"open',
    ),
    ("censo_negocios", "utf-8", _CENSUS_HEADER),
    ("restaurantes", "utf-16le", _LISTINGS_CSV),
    ("hoteles", "utf-16le", f"\N{BOM}{_LISTINGS_CSV}"),
    ("hoteles", "utf-16le", _OTHER_LISTING_CSV),
    ("cines_teatros_auditorios", "utf-16", _LISTINGS_CSV),
    (
        "renta",
        "utf-8",
        f"{_INCOME_HEADER.upper()}\n2015,1,d,1,Nord,1,101\n2015,1,d,1,Nord,3000000000,-1",
    ),
    ("renta", "utf-8", f"{_INCOME_HEADER.strip()}\n2018,1,d,1,Nord,1,5"),
    ("renta", "utf-8", '<html>\n<a href="x">Not found</a>\n</html>'),
    (
        "incidentes",
        "utf-8",
        f"{_INCIDENTS_HEADER}\n2015,1,5,BARALLES ,1,n, 12 \n2018,1,5,BARALLES,1,n,<5",
    ),
    ("incidentes", "utf-8", "a,b,c,d,e,f,g,h,i,j\n5,BARALLES,,,2,Sud,2015,1,,3.9\n5,x"),
    ("incidentes", "utf-8", "a,b,c,d,e,f,g,h,i\n5,BARALLES,,,2,Sud,2016,1,,3"),
    (
        "natalidad",
        "utf-8",
        "a,b,c,d,e,f\n2015,,,2,Sud,1.015\n2015,,,2,Sud,2\n2015,,,NA,x,nan",
    ),
    (
        "precio_compra_venta",
        "utf-8",
        "valor,any,codi_barri,nom_barri,preu_mitja_habitatge\n1,2,3",
    ),
    ("precio_alquiler", "utf-8", ""),
    ("unheard_of", "utf-8", "a,b\n1,2"),
]
_BINARY_FILES = [
    (
        "cines_teatros_auditorios",
        "utf-16",
        f"\N{BOM}{_OTHER_LISTING_CSV}".encode("utf-16be"),
    ),
    ("hospitales", "utf-16le", _LISTINGS_CSV.encode("utf-16le")[:-1]),
    ("censo_negocios", "utf-8", f"{_CENSUS_HEADER}\nGràcia".encode("latin-1")),
]


def make_edge_case_files() -> list[tuple]:
    """Return the landing table rows, one per file."""
    files = [
        (source, charset, text.encode(charset)) for source, charset, text in _TEXT_FILES
    ] + _BINARY_FILES
    return [
        (file_id, source, f"{source}/file {file_id}", charset, content)
        for file_id, (source, charset, content) in enumerate(files)
    ]
