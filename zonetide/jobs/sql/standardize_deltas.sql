-- uses: kpi_deltas
WITH scores AS (
    SELECT *, if(
        min(delta) OVER city = max(delta) OVER city,
        0,
        (delta - avg(delta) OVER city) / stddev_pop(delta) OVER city
    ) AS z
    FROM kpi_deltas
    WINDOW city AS (PARTITION BY kpi)
)
SELECT
    id_barrio,
    nom_barrio,
    max(z) FILTER (kpi = 'num_incidentes') AS num_incidentes,
    max(z) FILTER (kpi = 'inmigracion_mil_hab') AS inmigracion_mil_hab,
    max(z) FILTER (kpi = 'tasa_natalidad_mil_habitantes') AS tasa_natalidad_mil_habitantes,
    max(z) FILTER (kpi = 'num_personas_por_domicilio') AS num_personas_por_domicilio,
    max(z) FILTER (kpi = 'precio_alquiler_mes_m2') AS precio_alquiler_mes_m2,
    max(z) FILTER (kpi = 'precio_compra_venta_m2') AS precio_compra_venta_m2,
    max(z) FILTER (kpi = 'renta') AS renta
FROM scores
GROUP BY id_barrio, nom_barrio
