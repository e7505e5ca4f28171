-- uses: incidents_by_name
SELECT
    *,
    num_incidentes / nullif(sum(num_incidentes) OVER (PARTITION BY anyo, id_barrio), 0) AS share,
    sum(num_incidentes) OVER (PARTITION BY anyo, nom_incidente)
        / nullif(sum(num_incidentes) OVER (PARTITION BY anyo), 0) AS city_share
FROM incidents_by_name
