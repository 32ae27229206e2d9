SELECT *, count(*) AS row_count
FROM (
    SELECT 'raw_trees', arrondissement, district FROM labelled_trees
    UNION ALL
    SELECT 'raw_green_spaces', adresse_codepostal, district FROM green_rings
    UNION ALL
    SELECT 'raw_cooling_spaces', arrondissement, district FROM coded_cooling_spaces
) AS spellings(table_name, raw_key, arrondissement)
WHERE raw_key IS NOT NULL
GROUP BY ALL
