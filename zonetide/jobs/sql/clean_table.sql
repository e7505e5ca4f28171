SELECT
    fila,
    clean_text[registro] AS registro,
    clean_text[id] AS id,
    clean_text[created] AS created,
    clean_text[modified] AS modified,
    clean_text[nombre] AS nombre,
    clean_int[id_barrio] AS id_barrio,
    clean_text[nom_barrio] AS nom_barrio,
    clean_text[tipo_lugar] AS tipo_lugar,
    clean_double[geo_epgs_25831_x] AS geo_epgs_25831_x,
    clean_double[geo_epgs_25831_y] AS geo_epgs_25831_y,
    clean_double[geo_epgs_4326_x] AS geo_epgs_4326_x,
    clean_double[geo_epgs_4326_y] AS geo_epgs_4326_y
FROM registros_lugares
