SELECT table_name, id_barrio, clean_text[nom_barrio] AS nom_barrio
FROM (
    SELECT 'incidentes' AS table_name, id_barrio, nom_barrio FROM incidentes
    UNION ALL SELECT 'renta', id_barrio, nom_barrio FROM renta
    UNION ALL SELECT 'precio_alquiler', id_barrio, nom_barrio FROM precio_alquiler
    UNION ALL SELECT 'precio_compra_venta', id_barrio, nom_barrio FROM precio_compra_venta
    UNION ALL SELECT 'tasas', id_barrio, nom_barrio FROM tasas
    UNION ALL SELECT 'ocupacion_media_piso', id_barrio, nom_barrio FROM ocupacion_media_piso
    UNION ALL SELECT 'antiguedad_vehiculos', id_barrio, nom_barrio FROM antiguedad_vehiculos
    UNION ALL SELECT 'registros_lugares', id_barrio, nom_barrio FROM registros_lugares
    UNION ALL SELECT 'censo_negocios', id_barrio, nom_barrio FROM censo_negocios
)
WHERE id_barrio != -1
