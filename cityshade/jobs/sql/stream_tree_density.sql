SELECT arrondissement, tree_count, area_km2, tree_count / nullif(area_km2, 0) AS tree_density
FROM (
    SELECT
        d.arrondissement,
        (SELECT count(DISTINCT idbase) FROM labelled_trees WHERE district = d.arrondissement) AS tree_count,
        nullif(surface, 'NaN'::DOUBLE) / 1e6 AS area_km2
    FROM district_numbers AS d
    LEFT JOIN raw_arrondissements ON c_ar = d.number
)
