-- uses: incidents_by_name
SELECT anyo, id_barrio, sum(num_incidentes)::BIGINT AS num_incidentes
FROM incidents_by_name
JOIN categorias ON lista = 'incidentes' AND etiqueta = nom_incidente
WHERE categoria = 'contado'
GROUP BY anyo, id_barrio
