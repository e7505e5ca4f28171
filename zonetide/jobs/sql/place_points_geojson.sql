-- uses: categorized_places
SELECT fila, anyo, anyo_date, id_barrio, nombre, categoria_lugar, 'Point' AS geometry_type, lon, lat
FROM categorized_places
