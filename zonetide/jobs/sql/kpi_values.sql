-- uses: zone_year_panel
SELECT id_barrio, nom_barrio, anyo, kpi, amount::DOUBLE AS amount
FROM zone_year_panel
UNPIVOT INCLUDE NULLS (amount FOR kpi IN (
    num_incidentes,
    inmigracion_mil_hab,
    tasa_natalidad_mil_habitantes,
    poblacion,
    num_domicilios,
    num_personas_por_domicilio,
    precio_alquiler_mes_m2,
    precio_compra_venta_m2,
    renta
))
