-- uses: incidents_by_zone, rent_by_zone, sale_price_by_zone, income_by_zone
WITH grid AS (
    SELECT *, unnest(range($min_year, $max_year + 1))::INT AS anyo
    FROM superficie
    WHERE id_barrio NOT IN (-1, 99)
),
rates AS (SELECT fuente, anyo, id_barrio, clean_double[tasa_mil_habitantes] AS rate FROM tasas)
SELECT
    id_barrio,
    clean_text[grid.nom_barrio] AS nom_barrio,
    clean_double[superficie_ha] AS superficie_ha,
    anyo,
    num_incidentes,
    round2[immigration.rate] AS inmigracion_mil_hab,
    round2[births.rate] AS tasa_natalidad_mil_habitantes,
    clean_int[poblacion] AS poblacion,
    clean_int[num_domicilios] AS num_domicilios,
    clean_double[num_personas_por_domicilio] AS num_personas_por_domicilio,
    clean_double[precio_mes_m2] AS precio_alquiler_mes_m2,
    clean_double[precio_compra_venta_m2] AS precio_compra_venta_m2,
    clean_double[importe_eur_anyo] AS renta
FROM grid
LEFT JOIN incidents_by_zone USING (anyo, id_barrio)
LEFT JOIN (FROM rates WHERE fuente = 'inmigracion') AS immigration USING (anyo, id_barrio)
LEFT JOIN (FROM rates WHERE fuente = 'natalidad') AS births USING (anyo, id_barrio)
LEFT JOIN ocupacion_media_piso USING (anyo, id_barrio)
LEFT JOIN rent_by_zone USING (anyo, id_barrio)
LEFT JOIN sale_price_by_zone USING (anyo, id_barrio)
LEFT JOIN income_by_zone USING (anyo, id_barrio)
