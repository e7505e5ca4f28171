WITH keyed AS (
    SELECT
        'renta' AS table_name,
        anyo,
        id_barrio || '/' || seccion_censal AS rest_of_key,
        to_json(renta) AS whole_row
    FROM renta
    UNION ALL
    SELECT 'precio_alquiler', anyo, id_barrio || '/' || trimestre || '/' || tipo_valor, to_json(t)
    FROM precio_alquiler AS t
    UNION ALL
    SELECT 'incidentes', anyo, id_barrio || '/' || mes || '/' || cod_incidente, to_json(t)
    FROM incidentes AS t
    UNION ALL
    SELECT 'antiguedad_vehiculos', anyo, id_barrio || '/' || antiguedad, to_json(t)
    FROM antiguedad_vehiculos AS t
),
counted AS (
    SELECT
        *,
        anyo IS NOT NULL AND rest_of_key IS NOT NULL AS has_key,
        count(*) OVER (PARTITION BY table_name, anyo, rest_of_key) AS n_same_key
    FROM keyed
)
SELECT
    table_name,
    anyo,
    count(*) AS n_rows,
    count(*) FILTER (NOT has_key) AS n_null_key,
    count(DISTINCT rest_of_key) FILTER (has_key) AS n_keys,
    count(DISTINCT rest_of_key) FILTER (has_key AND n_same_key > 1) AS n_repeated_keys,
    count(*) FILTER (has_key) - count(DISTINCT whole_row) FILTER (has_key) AS n_copies
FROM counted
GROUP BY table_name, anyo
