-- uses: place_counts_wide
WITH counts AS (
    SELECT replace(name, 'num_ubic_', '') AS categoria_lugar, id_barrio, anyo, n
    FROM place_counts_wide UNPIVOT (n FOR name IN (COLUMNS('^num_ubic_')))
),
pairs AS (
    SELECT categoria_lugar, id_barrio, early.n AS base, late.n AS target
    FROM counts AS early
    JOIN counts AS late USING (categoria_lugar, id_barrio)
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
        PARTITION BY categoria_lugar ORDER BY diff_perc DESC NULLS LAST, id_barrio
    ) AS position
FROM changes
