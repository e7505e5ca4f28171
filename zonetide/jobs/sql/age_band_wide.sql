-- uses: age_band_shares
SELECT
    anyo,
    id_barrio,
    max(porc_total_barrio) FILTER (int_antiguedad = '0005_anyos') AS vehic_antig_0005_anyos,
    max(porc_total_barrio) FILTER (int_antiguedad = '0611_anyos') AS vehic_antig_0611_anyos,
    max(porc_total_barrio) FILTER (int_antiguedad = '1120_anyos') AS vehic_antig_1120_anyos,
    max(porc_total_barrio) FILTER (int_antiguedad = '20_anyos') AS vehic_antig_20_anyos
FROM age_band_shares
GROUP BY anyo, id_barrio
