SELECT arrondissement, coalesce(sum(g.area_m2), 0) AS area_m2, coalesce(sum(g.area_m2), 0) / 1e6 AS area_km2
FROM district_numbers
LEFT JOIN green_areas AS g ON district = arrondissement
GROUP BY arrondissement
