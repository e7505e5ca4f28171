WITH means AS (
    SELECT anyo, id_barrio, categoria AS int_antiguedad, avg(num_turismos::DOUBLE) AS num_turismos
    FROM antiguedad_vehiculos
    JOIN categorias ON lista = 'antiguedad' AND etiqueta = antiguedad
    WHERE anyo IS NOT NULL AND id_barrio IS NOT NULL
    GROUP BY anyo, id_barrio, categoria
)
SELECT
    *,
    round2[num_turismos / nullif(sum(num_turismos) OVER (PARTITION BY anyo, id_barrio), 0)]
        AS porc_total_barrio
FROM means
