SELECT
    code_zone,
    date_ech,
    (count(*) OVER recent)::INTEGER AS window_days,
    avg(weight) OVER recent AS rolling_code_qual,
    avg(weight) OVER (PARTITION BY code_zone) AS zone_mean
FROM air_readings
WINDOW recent AS (PARTITION BY code_zone ORDER BY date_ech RANGE INTERVAL 29 DAYS PRECEDING)
