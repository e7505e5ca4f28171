WITH sums AS (
    -- Ordinary prices are summed exactly, as they are written.
    SELECT
        anyo, id_barrio, tipo_valor,
        sum(CASE WHEN abs(price) < 1e9 THEN price::VARCHAR::DECIMAL(28, 18) END) AS exact,
        sum(CASE WHEN abs(price) >= 1e9 THEN price END) AS rest,
        count(price) AS n
    FROM (SELECT *, nullif(precio_mes, 'nan'::DOUBLE) AS price FROM precio_alquiler)
    GROUP BY anyo, id_barrio, tipo_valor
),
means AS (
    SELECT *, round2[(coalesce(exact::VARCHAR::DOUBLE, 0) + coalesce(rest, 0)) / nullif(n, 0)] price
    FROM sums
)
SELECT anyo, id_barrio, home.price AS precio_mes, metre.price AS precio_mes_m2
FROM means AS home
JOIN means AS metre USING (anyo, id_barrio)
WHERE home.tipo_valor = 'Lloguer mitjà mensual (Euros/mes)'
    AND metre.tipo_valor = 'Lloguer mitjà per superfície (Euros/m2 mes)'
