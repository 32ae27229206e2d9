-- The bulletin that counts for each zone and day, with its district and weight.
SELECT
    *,
    nullif(regexp_extract(code_postal, '^750(0[1-9]|1[0-9]|20)'), '') AS district,
    [1.5e0, 3, 4, 4, 5, 5][indice] AS weight
FROM raw_air_daily
WHERE indice BETWEEN 1 AND 6
QUALIFY row_number() OVER (
    PARTITION BY code_zone, date_ech ORDER BY date_dif DESC, indice DESC, code_postal DESC NULLS LAST
) = 1
