-- uses: kpi_deltas
SELECT
    id_barrio,
    nom_barrio,
    max(known) FILTER (kpi = 'num_incidentes') AS num_incidentes,
    max(known) FILTER (kpi = 'inmigracion_mil_hab') AS inmigracion_mil_hab,
    max(known) FILTER (kpi = 'tasa_natalidad_mil_habitantes') AS tasa_natalidad_mil_habitantes,
    max(known) FILTER (kpi = 'num_personas_por_domicilio') AS num_personas_por_domicilio,
    max(known) FILTER (kpi = 'precio_alquiler_mes_m2') AS precio_alquiler_mes_m2,
    max(known) FILTER (kpi = 'precio_compra_venta_m2') AS precio_compra_venta_m2,
    max(known) FILTER (kpi = 'renta') AS renta,
    (count(*) - count(known))::INT AS n_missing
FROM (SELECT *, if(n_values = 2, delta, NULL) AS known FROM kpi_deltas WHERE n_years = 2)
GROUP BY id_barrio, nom_barrio
