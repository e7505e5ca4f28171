-- uses: kpi_deltas
SELECT
    id_barrio,
    nom_barrio,
    max(delta) FILTER (kpi = 'num_incidentes') AS num_incidentes,
    max(delta) FILTER (kpi = 'inmigracion_mil_hab') AS inmigracion_mil_hab,
    max(delta) FILTER (kpi = 'tasa_natalidad_mil_habitantes') AS tasa_natalidad_mil_habitantes,
    max(delta) FILTER (kpi = 'num_personas_por_domicilio') AS num_personas_por_domicilio,
    max(delta) FILTER (kpi = 'precio_alquiler_mes_m2') AS precio_alquiler_mes_m2,
    max(delta) FILTER (kpi = 'precio_compra_venta_m2') AS precio_compra_venta_m2,
    max(delta) FILTER (kpi = 'renta') AS renta
FROM kpi_deltas
GROUP BY id_barrio, nom_barrio
