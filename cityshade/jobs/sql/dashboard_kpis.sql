SELECT
    (SELECT coalesce(avg(avg_code_qual), 0) FROM air_quality_index) AS avg_air_quality,
    coalesce(sum(area_km2), 0) AS total_green_area,
    (SELECT coalesce(avg(t.tree_density), 0) FROM tree_density AS t WHERE tree_count > 0) AS avg_tree_density,
    (SELECT arrondissement FROM top_district) AS max_cooling_spaces_arr,
    coalesce(avg(area_km2), 0) AS avg_area_km2
FROM green_spaces_series
