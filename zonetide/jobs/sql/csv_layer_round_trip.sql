SELECT
    nullif(grupo_actividad, '') AS grupo_actividad,
    nullif(nom_actividad, '') AS nom_actividad,
    nullif(nombre, '') AS nombre,
    nullif(lat, 'nan'::DOUBLE) AS lat,
    nullif(lon, 'nan'::DOUBLE) AS lon,
    id_barrio,
    nullif(nom_barrio, '') AS nom_barrio
FROM censo_negocios
