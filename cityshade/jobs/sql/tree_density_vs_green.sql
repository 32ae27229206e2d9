SELECT arrondissement, g.area_km2, t.tree_density
FROM green_space_area AS g
JOIN tree_density AS t USING (arrondissement)
WHERE g.area_km2 > 0 AND t.tree_count > 0
ORDER BY g.area_km2, arrondissement
