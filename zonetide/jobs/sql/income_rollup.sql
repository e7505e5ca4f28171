SELECT
    CASE grouping(cod_dist, id_barrio) WHEN 0 THEN 'zone' WHEN 1 THEN 'district' ELSE 'city' END
        AS level,
    anyo,
    cod_dist,
    id_barrio,
    count(*) AS n_rows,
    avg(importe_eur_anyo::DOUBLE) AS mean_income
FROM renta
WHERE anyo != -1 AND cod_dist != -1 AND id_barrio != -1 AND importe_eur_anyo != -1
GROUP BY anyo, ROLLUP (cod_dist, id_barrio)
