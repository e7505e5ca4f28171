-- uses: incidents_by_name
WITH pairs AS (
    SELECT nom_incidente, id_barrio, early.num_incidentes AS base, late.num_incidentes AS target
    FROM incidents_by_name AS early
    JOIN incidents_by_name AS late USING (nom_incidente, id_barrio)
    WHERE early.anyo = $min_year AND late.anyo = $max_year AND id_barrio != 99
),
changes AS (
    SELECT *, round2[100 * (abs(target - base)::DOUBLE / nullif(base, 0))] AS diff_perc FROM pairs
)
SELECT
    *,
    if(base <= target, '+', '-')
        || regexp_replace(printf('%.2f', diff_perc), '0\z', '') || '%' AS evolucion,
    row_number() OVER (
        PARTITION BY nom_incidente ORDER BY diff_perc DESC NULLS LAST, id_barrio
    ) AS position
FROM changes
