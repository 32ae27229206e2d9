SELECT arrondissement, year, zone_days, avg_code_qual, city_avg_code_qual, t.tree_density
FROM (
    SELECT DISTINCT
        district AS arrondissement,
        year(date_ech)::INTEGER AS year,
        count(*) OVER (PARTITION BY year(date_ech), district) AS zone_days,
        avg(weight) OVER (PARTITION BY year(date_ech), district) AS avg_code_qual,
        avg(weight) OVER (PARTITION BY year(date_ech)) AS city_avg_code_qual
    FROM air_readings
    WHERE district IS NOT NULL
)
JOIN tree_density AS t USING (arrondissement)
