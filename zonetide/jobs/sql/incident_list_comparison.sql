-- uses: incidents_by_zone
WITH longer AS (
    SELECT anyo, id_barrio, sum(num_incidentes)::BIGINT AS num_all
    FROM incidents_by_name
    JOIN categorias ON lista = 'incidentes' AND etiqueta = nom_incidente
    WHERE categoria IN ('contado', 'opcional')
    GROUP BY anyo, id_barrio
)
SELECT
    anyo, id_barrio, num_incidentes AS num_counted, num_all,
    num_all - coalesce(num_incidentes, 0) AS num_added
FROM longer
LEFT JOIN incidents_by_zone USING (anyo, id_barrio)
