-- uses: zone_year_panel, age_band_wide
SELECT * FROM zone_year_panel LEFT JOIN age_band_wide USING (id_barrio, anyo)
