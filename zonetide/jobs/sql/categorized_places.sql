-- uses: screened_places
SELECT * EXCLUDE (reason), make_date(anyo, 1, 1) AS anyo_date
FROM screened_places
WHERE reason IS NULL
