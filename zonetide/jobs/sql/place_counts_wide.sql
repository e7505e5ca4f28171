-- uses: categorized_places
SELECT
    id_barrio,
    anyo,
    count(*) FILTER (categoria_lugar = 'centros_comerciales') AS num_ubic_centros_comerciales,
    count(*) FILTER (categoria_lugar = 'cultura') AS num_ubic_cultura,
    count(*) FILTER (categoria_lugar = 'deporte') AS num_ubic_deporte,
    count(*) FILTER (categoria_lugar = 'gastronomia') AS num_ubic_gastronomia,
    count(*) FILTER (categoria_lugar = 'hoteles') AS num_ubic_hoteles,
    count(*) FILTER (categoria_lugar = 'lugares_culto') AS num_ubic_lugares_culto,
    count(*) FILTER (categoria_lugar = 'ocio') AS num_ubic_ocio,
    count(*) FILTER (categoria_lugar = 'parques_jardines') AS num_ubic_parques_jardines,
    count(*) FILTER (categoria_lugar = 'sanidad') AS num_ubic_sanidad
FROM categorized_places
WHERE categoria_lugar IS NOT NULL
GROUP BY id_barrio, anyo
