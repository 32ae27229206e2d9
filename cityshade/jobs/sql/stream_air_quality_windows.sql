SELECT
    district AS arrondissement,
    date_trunc('week', date_ech)::DATE AS week_start,
    count(*) AS zone_days,
    count(*) FILTER (indice >= 4) AS bad_days,
    avg(weight) AS avg_code_qual
FROM air_readings
WHERE district IS NOT NULL
GROUP BY ALL
