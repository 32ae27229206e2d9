SELECT
    coalesce(district, 'ALL') AS arrondissement,
    coalesce(kind, 'ALL') AS space_type,
    count(*) AS space_count,
    coalesce(sum(area_m2), 0) AS area_m2
FROM (SELECT *, coalesce(nullif(lower(trim(type_espace, ' ')), ''), '(none)') AS kind FROM green_areas)
WHERE district IS NOT NULL
GROUP BY CUBE (district, kind)
HAVING count(*) > 0
