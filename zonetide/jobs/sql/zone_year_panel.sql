-- uses: zone_year_indicators, place_counts_wide
SELECT *, make_date(anyo, 1, 1) AS anyo_date
FROM zone_year_indicators
LEFT JOIN place_counts_wide USING (id_barrio, anyo)
WHERE num_incidentes IS NOT NULL
