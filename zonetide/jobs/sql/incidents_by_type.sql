SELECT
    anyo, id_barrio, cod_incidente, nom_incidente,
    coalesce(sum(num_incidentes), 0)::BIGINT AS num_incidentes
FROM incidentes
WHERE anyo IS NOT NULL AND id_barrio IS NOT NULL
    AND cod_incidente IS NOT NULL AND nom_incidente IS NOT NULL
GROUP BY anyo, id_barrio, cod_incidente, nom_incidente
