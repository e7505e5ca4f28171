-- uses: listing_years
SELECT fila, registro, id, anyo FROM listing_years
