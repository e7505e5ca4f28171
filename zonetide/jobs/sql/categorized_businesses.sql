WITH cleaned AS (
    SELECT
        clean_text[grupo_actividad] AS grupo_actividad,
        clean_text[nom_actividad] AS nom_actividad,
        clean_text[nombre] AS nombre,
        clean_double[lat] AS lat,
        clean_double[lon] AS lon,
        clean_int[id_barrio] AS id_barrio,
        clean_text[nom_barrio] AS nom_barrio
    FROM (SELECT DISTINCT * FROM censo_negocios)
)
SELECT cleaned.*, coalesce(categoria, nom_actividad) AS categoria_lugar
FROM cleaned
LEFT JOIN categorias ON lista = 'negocios' AND etiqueta = nom_actividad
WHERE categoria_lugar IN (SELECT categoria FROM categorias WHERE lista = 'negocios')
