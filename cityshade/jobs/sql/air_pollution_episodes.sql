SELECT
    code_zone,
    min(date_ech) AS first_day,
    max(date_ech) AS last_day,
    count(*)::INTEGER AS day_count,
    max(indice) AS peak_indice
FROM (
    SELECT *, count_if(starts_spell) OVER (PARTITION BY code_zone ORDER BY date_ech) AS spell
    FROM (
        SELECT *, lag(date_ech) OVER by_day IS DISTINCT FROM date_ech - 1 AS starts_spell
        FROM air_readings
        WHERE indice >= 4
        WINDOW by_day AS (PARTITION BY code_zone ORDER BY date_ech)
    )
)
GROUP BY code_zone, spell
HAVING count(*) >= 3
