-- uses: business_counts_with_total
WITH series AS (
    SELECT id_barrio, nom_barrio AS media, unnest([false, true]) AS is_city
    FROM business_counts_with_total
    WHERE NOT is_total
)
SELECT
    series.id_barrio,
    is_city,
    nom_barrio,
    num_ubic_alojamiento / total_barrio AS alojamiento,
    num_ubic_culto / total_barrio AS culto,
    num_ubic_deporte / total_barrio AS deporte,
    num_ubic_restaurantes / total_barrio AS restaurantes,
    num_ubic_ocio_cultura / total_barrio AS ocio_cultura,
    num_ubic_ropa_cc / total_barrio AS ropa_cc,
    num_ubic_sanidad / total_barrio AS sanidad,
    num_ubic_educacion / total_barrio AS educacion,
    num_ubic_estetica_peluquerias / total_barrio AS estet_peluq,
    num_ubic_negocios_tradicionales / total_barrio AS neg_trad,
    num_ubic_minoristas_alimentacion_supermercado / total_barrio AS alim_super,
    media
FROM series
JOIN business_counts_with_total AS counts
    ON is_total = is_city
    AND counts.id_barrio = if(is_city, 99, series.id_barrio)
    AND nom_barrio = if(is_city, 'Media', media)
