SELECT
    anyo,
    id_barrio,
    count(clean_int[importe_eur_anyo]) AS n_values,
    count(*) FILTER (importe_eur_anyo = -1) AS n_placeholders,
    round2[avg(importe_eur_anyo::DOUBLE)] AS mean_default,
    round2[avg(nullif(importe_eur_anyo, -1)::DOUBLE)] AS mean_cleaned
FROM renta
WHERE anyo != -1 AND id_barrio != -1
GROUP BY anyo, id_barrio
