-- uses: categorized_businesses
WITH counts AS (
    SELECT
        grouping(id_barrio) = 1 AS is_total,
        coalesce(id_barrio, 99) AS id_barrio,
        coalesce(nom_barrio, 'Media') AS nom_barrio,
        count(*) FILTER (categoria_lugar = 'alojamiento') AS num_ubic_alojamiento,
        count(*) FILTER (categoria_lugar = 'culto') AS num_ubic_culto,
        count(*) FILTER (categoria_lugar = 'deporte') AS num_ubic_deporte,
        count(*) FILTER (categoria_lugar = 'educacion') AS num_ubic_educacion,
        count(*) FILTER (categoria_lugar = 'estetica_peluquerias') AS num_ubic_estetica_peluquerias,
        count(*) FILTER (categoria_lugar = 'minoristas_alimentacion_supermercado')
            AS num_ubic_minoristas_alimentacion_supermercado,
        count(*) FILTER (categoria_lugar = 'negocios_tradicionales')
            AS num_ubic_negocios_tradicionales,
        count(*) FILTER (categoria_lugar = 'ocio_cultura') AS num_ubic_ocio_cultura,
        count(*) FILTER (categoria_lugar = 'restaurantes') AS num_ubic_restaurantes,
        count(*) FILTER (categoria_lugar = 'ropa_cc') AS num_ubic_ropa_cc,
        count(*) FILTER (categoria_lugar = 'sanidad') AS num_ubic_sanidad,
        count(*) AS total_barrio
    FROM categorized_businesses AS premises
    WHERE premises.id_barrio IS NOT NULL AND premises.nom_barrio IS NOT NULL
    GROUP BY GROUPING SETS ((premises.id_barrio, premises.nom_barrio), ())
)
SELECT *, (SELECT total_barrio FROM counts WHERE is_total) AS total_city FROM counts
