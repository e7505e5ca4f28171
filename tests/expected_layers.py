"""Expected contents of the two data layers, computed with DuckDB and plain Python."""

import math

from tests.support import run_sql
from zonetide.jobs.sql import build_query
from zonetide.sources.catalog import REGISTERS

Layer = dict[str, tuple[list[str], list[tuple]]]

_NON_NUMERIC_PREFIXES = ("nom", "tipo_", "grupo_", "categoria_", "anyo_date")


def _missing_to_none(value: object) -> object:
    if isinstance(value, str):
        return None if value.strip() in ("", "Desconegut") else value.strip()
    return None if value is None or value == -1 or math.isnan(value) else value


def first_layer(data_dir: str) -> Layer:
    rates_sql = "SELECT anyo, id_barrio, nom_barrio, tasa_mil_habitantes AS {} FROM tasas WHERE {}"
    places_sql = (
        f"SELECT * EXCLUDE (fila, registro) FROM ({build_query('active_places')})"
    )
    queries = {
        "renta": build_query("income_by_zone"),
        "precio_alquiler": build_query("rent_by_zone"),
        "precio_compra_venta": build_query("sale_price_by_zone"),
        "incidentes": build_query("incidents_by_type"),
        "censo_negocios": "SELECT DISTINCT * FROM censo_negocios",
        "superficie": "FROM superficie",
        "ocupacion_media_piso": "FROM ocupacion_media_piso",
        "inmigracion": rates_sql.format(
            "tasa_mil_habitantes", "fuente = 'inmigracion'"
        ),
        "natalidad": rates_sql.format(
            "tasa_natalidad_mil_habitantes", "fuente = 'natalidad'"
        ),
        **{name: f"{places_sql} WHERE registro = '{name}'" for name in REGISTERS},
    }
    layer = {}
    for name, query in queries.items():
        columns, rows = run_sql(data_dir, query)
        layer[name] = columns, [tuple(map(_missing_to_none, row)) for row in rows]
    return layer


def second_layer(data_dir: str) -> Layer:
    upstream = first_layer(data_dir)
    key_cols = ["anyo", "id_barrio"]
    passthrough_tables = (
        "natalidad",
        "ocupacion_media_piso",
        "precio_compra_venta",
        "superficie",
    )
    places_sql = (
        f"SELECT * EXCLUDE (fila, registro) FROM ({build_query('categorized_places')})"
    )
    rent_rows = [
        (year, zone, per_m2) for year, zone, _, per_m2 in upstream["precio_alquiler"][1]
    ]
    return {name: upstream[name] for name in passthrough_tables} | {
        "lugares": run_sql(data_dir, places_sql),
        "censo_negocios": run_sql(data_dir, build_query("categorized_businesses")),
        "incidentes": run_sql(data_dir, build_query("incidents_by_zone")),
        "inmigracion": (
            [*key_cols, "nom_barrio", "inmigracion_mil_hab"],
            upstream["inmigracion"][1],
        ),
        "precio_alquiler": ([*key_cols, "precio_alquiler_mes_m2"], rent_rows),
        "renta": ([*key_cols, "renta"], upstream["renta"][1]),
    }


def expected_control_totals(layer: Layer) -> list[tuple]:
    """Return the row count, null count and sum (None if non-numeric) of every column."""
    report = []
    for name, (columns, rows) in layer.items():
        for idx, column in enumerate(columns):
            values = [row[idx] for row in rows if row[idx] is not None]
            total = (
                None if column.startswith(_NON_NUMERIC_PREFIXES) else float(sum(values))
            )
            report.append((name, column, len(rows), len(rows) - len(values), total))
    return report
