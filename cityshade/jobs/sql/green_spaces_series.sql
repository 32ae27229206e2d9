SELECT arrondissement, area_km2
FROM green_space_area
WHERE area_km2 > 0
ORDER BY arrondissement
