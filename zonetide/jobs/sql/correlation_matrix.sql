-- uses: kpi_deltas
WITH kpis AS (
    SELECT [
        'num_incidentes',
        'inmigracion_mil_hab',
        'tasa_natalidad_mil_habitantes',
        'num_personas_por_domicilio',
        'precio_alquiler_mes_m2',
        'precio_compra_venta_m2',
        'renta'
    ] AS every_kpi
),
pairs AS (
    SELECT kpi_a, unnest(every_kpi) AS kpi_b FROM (SELECT *, unnest(every_kpi) AS kpi_a FROM kpis)
),
measured AS (
    SELECT a.kpi AS kpi_a, b.kpi AS kpi_b, round2[corr(a.delta, b.delta)] AS r
    FROM kpi_deltas AS a
    JOIN kpi_deltas AS b USING (id_barrio)
    GROUP BY a.kpi, b.kpi
    HAVING count(DISTINCT a.delta) > 1 AND count(DISTINCT b.delta) > 1
)
SELECT * FROM pairs LEFT JOIN measured USING (kpi_a, kpi_b)
