-- uses: zone_year_indicators
WITH gaps AS (
    SELECT *, list_filter([
        if(num_incidentes IS NULL, 'num_incidentes', NULL),
        if(inmigracion_mil_hab IS NULL, 'inmigracion_mil_hab', NULL),
        if(tasa_natalidad_mil_habitantes IS NULL, 'tasa_natalidad_mil_habitantes', NULL),
        if(poblacion IS NULL, 'poblacion', NULL),
        if(num_domicilios IS NULL, 'num_domicilios', NULL),
        if(num_personas_por_domicilio IS NULL, 'num_personas_por_domicilio', NULL),
        if(precio_alquiler_mes_m2 IS NULL, 'precio_alquiler_mes_m2', NULL),
        if(precio_compra_venta_m2 IS NULL, 'precio_compra_venta_m2', NULL),
        if(renta IS NULL, 'renta', NULL)
    ], lambda kpi: kpi IS NOT NULL) AS missing
    FROM zone_year_indicators
)
SELECT
    id_barrio,
    anyo,
    num_incidentes IS NOT NULL AS in_panel,
    len(missing)::INT AS n_missing,
    coalesce(array_to_string(missing, ','), '') AS missing_kpis
FROM gaps
