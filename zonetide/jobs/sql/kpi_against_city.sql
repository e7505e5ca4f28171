-- uses: kpi_values
SELECT
    id_barrio,
    anyo,
    kpi,
    amount AS zone_value,
    avg(amount) OVER city AS city_mean,
    count(amount) OVER city AS n_zones,
    amount / nullif(avg(amount) OVER city, 0) AS ratio
FROM kpi_values
WINDOW city AS (PARTITION BY anyo, kpi)
