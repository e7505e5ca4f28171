WITH used AS (
    SELECT 'lugares' AS lista, tipo_lugar AS raw, id_barrio FROM registros_lugares
    UNION ALL SELECT 'negocios', nom_actividad, id_barrio FROM censo_negocios
    UNION ALL SELECT 'incidentes', nom_incidente, id_barrio FROM incidentes
    UNION ALL SELECT 'antiguedad', antiguedad, id_barrio FROM antiguedad_vehiculos
),
cleaned AS (SELECT lista, clean_text[raw] AS etiqueta, clean_int[id_barrio] AS id_barrio FROM used)
SELECT lista, etiqueta AS label, count(*) AS n_rows, count(DISTINCT id_barrio) AS n_zones
FROM cleaned
ANTI JOIN categorias USING (lista, etiqueta)
WHERE etiqueta IS NOT NULL
GROUP BY lista, etiqueta
