-- uses: categorized_places
SELECT
    anyo,
    id_barrio,
    categoria_lugar,
    count(*) AS n_places,
    count(*) / sum(count(*)) OVER (PARTITION BY anyo, id_barrio) AS share,
    sum(count(*)) OVER (PARTITION BY anyo, categoria_lugar)
        / sum(count(*)) OVER (PARTITION BY anyo) AS city_share
FROM categorized_places
WHERE categoria_lugar IS NOT NULL
GROUP BY anyo, id_barrio, categoria_lugar
