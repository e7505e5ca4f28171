-- uses: active_places
WITH cleaned AS (
    SELECT
        fila,
        clean_text[registro] AS registro,
        clean_text[nombre] AS nombre,
        clean_int[id_barrio] AS id_barrio,
        clean_text[nom_barrio] AS nom_barrio,
        clean_text[tipo_lugar] AS tipo_lugar,
        clean_double[geo_epgs_25831_x] AS geo_epgs_25831_x,
        clean_double[geo_epgs_25831_y] AS geo_epgs_25831_y,
        clean_double[geo_epgs_4326_x] AS lat,
        clean_double[geo_epgs_4326_y] AS lon,
        anyo
    FROM active_places
    WHERE registro != 'roba_amiga'
)
SELECT
    cleaned.*,
    coalesce(categoria, tipo_lugar) AS categoria_lugar,
    CASE
        WHEN categoria_lugar IN ('Arxius municipals', 'Altres', 'Interiors d''illa') THEN 'label'
        WHEN anyo IS NULL THEN 'no_year'
        WHEN id_barrio IS NULL THEN 'no_zone'
        WHEN anyo > $max_year THEN 'after_window'
        WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates'
        WHEN lat <= 41 OR lat >= 42 OR lon <= 2 OR lon >= 2.5 THEN 'outside_box'
    END AS reason
FROM cleaned
LEFT JOIN categorias ON lista = 'lugares' AND etiqueta = tipo_lugar
