-- uses: zone_mentions
SELECT table_name, id_barrio, nom_barrio, official_name, count(*) AS n_rows
FROM zone_mentions
JOIN (SELECT id_barrio, clean_text[nom_barrio] AS official_name FROM superficie) USING (id_barrio)
WHERE nom_barrio IS NOT NULL AND nom_barrio IS DISTINCT FROM official_name
GROUP BY table_name, id_barrio, nom_barrio, official_name
