WITH dated AS (
    SELECT *, list_transform([created, modified], lambda text: CASE
        WHEN regexp_full_match(
            text, '\d{4}-\d\d-\d\d([T ]\d\d(:\d\d(:\d\d(\.\d+)?)?)?(Z|[+-]\d\d(:?\d\d)?)?)?'
        ) AND try_cast(text AS TIMESTAMP) IS NOT NULL THEN left(text, 4)::INT END) AS span
    FROM registros_lugares
),
spanned AS (
    SELECT *, list_filter(range(span[1], span[2] + 1), lambda y: y >= $min_year) AS active
    FROM dated
)
SELECT
    * EXCLUDE (created, modified, span, active),
    unnest(if(len(active) > 0, active, [NULL]))::INT AS anyo
FROM spanned
