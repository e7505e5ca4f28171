-- uses: screened_places
SELECT fila, anyo, registro, id_barrio, tipo_lugar, lat, lon, reason
FROM screened_places
WHERE reason IS NOT NULL
