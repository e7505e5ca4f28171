-- uses: kpi_values
SELECT
    id_barrio,
    nom_barrio,
    kpi,
    round2[coalesce(sum(if(anyo = $min_year, -amount, amount)), 0)] AS delta,
    count(*) AS n_years,
    count(amount) AS n_values
FROM kpi_values
WHERE anyo IN ($min_year, $max_year) AND nom_barrio IS NOT NULL
    AND kpi NOT IN ('poblacion', 'num_domicilios')
GROUP BY id_barrio, nom_barrio, kpi
