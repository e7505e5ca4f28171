-- uses: place_mix_by_year
WITH grid AS (
    SELECT
        id_barrio,
        anyo,
        unnest((SELECT list(DISTINCT categoria_lugar) FROM place_mix_by_year)) AS categoria_lugar
    FROM (SELECT DISTINCT id_barrio, anyo FROM place_mix_by_year)
)
SELECT
    id_barrio,
    anyo,
    'num_ubic_' || categoria_lugar AS column_name,
    coalesce(n_places, 0) AS n_places
FROM grid
LEFT JOIN place_mix_by_year USING (id_barrio, anyo, categoria_lugar)
