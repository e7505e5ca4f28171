-- uses: zone_mentions
SELECT table_name, id_barrio, count(*) AS n_rows
FROM zone_mentions
ANTI JOIN superficie USING (id_barrio)
GROUP BY table_name, id_barrio
