-- uses: listing_years
SELECT * EXCLUDE (id)
FROM listing_years
WHERE registro != 'restaurantes' OR tipo_lugar = 'Restaurants'
QUALIFY row_number() OVER (PARTITION BY registro, id, anyo ORDER BY fila) = 1
