SELECT
    *,
    if(tree_density IS NULL, NULL, rank() OVER (ORDER BY tree_density DESC))::INTEGER AS tree_rank,
    if(green_share IS NULL, NULL, rank() OVER (ORDER BY green_share DESC))::INTEGER AS green_rank,
    if(cooling_per_km2 IS NULL, NULL, rank() OVER (ORDER BY cooling_per_km2 DESC))::INTEGER AS cooling_rank
FROM (
    SELECT
        arrondissement,
        t.area_km2,
        t.tree_count,
        t.tree_density,
        g.area_km2 AS green_km2,
        g.area_km2 / nullif(t.area_km2, 0) AS green_share,
        cooling_space_count,
        cooling_space_count / nullif(t.area_km2, 0) AS cooling_per_km2
    FROM tree_density AS t
    JOIN green_space_area AS g USING (arrondissement)
    JOIN cooling_space_counts USING (arrondissement)
)
