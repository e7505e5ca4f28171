-- uses: incidents_by_type
SELECT anyo, id_barrio, nom_incidente, coalesce(sum(cases), 0)::BIGINT AS num_incidentes
FROM (
    SELECT
        anyo,
        id_barrio,
        clean_text[nom_incidente] AS nom_incidente,
        clean_int[num_incidentes] AS cases
    FROM incidents_by_type
)
WHERE anyo != -1 AND id_barrio != -1 AND nom_incidente IS NOT NULL
GROUP BY anyo, id_barrio, nom_incidente
