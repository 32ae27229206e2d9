-- Every cooling-space row, with its district, status and heatwave opening.
SELECT
    *,
    CASE
        WHEN regexp_matches(code, '^750(0[1-9]|1[0-9]|20)') THEN left(code, 5)
        WHEN regexp_full_match(code, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND trunc(try_cast(code AS DOUBLE)) BETWEEN 75001 AND 75020
            THEN trunc(code::DOUBLE)::BIGINT::VARCHAR
    END AS district,
    nullif(lower(trim(statut_ouverture, ' ')), '') AS status,
    coalesce(lower(trim(canicule_ouverture, ' ')) = 'oui', false) AS heatwave_open
FROM (
    SELECT *, regexp_replace(arrondissement, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code
    FROM raw_cooling_spaces
)
