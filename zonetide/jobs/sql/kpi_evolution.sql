-- uses: kpi_values
WITH pairs AS (
    SELECT kpi, id_barrio, early.nom_barrio, early.amount AS base, late.amount AS target
    FROM kpi_values AS early
    JOIN kpi_values AS late USING (kpi, id_barrio)
    WHERE early.anyo = $min_year AND late.anyo = $max_year
        AND (kpi != 'num_incidentes' OR early.amount > 1000)
),
changes AS (
    SELECT *, round2[100 * (abs(target - base)::DOUBLE / nullif(base, 0))] AS diff_perc FROM pairs
)
SELECT
    *,
    if(base <= target, '+', '-')
        || regexp_replace(printf('%.2f', diff_perc), '0\z', '') || '%' AS evolucion,
    row_number() OVER (
        PARTITION BY kpi ORDER BY diff_perc DESC NULLS LAST, id_barrio
    ) AS position
FROM changes
