SELECT
    table_name,
    key_value,
    if(key_value IS NULL, 'missing', 'repeated') AS violation,
    sum(copies)::BIGINT AS row_count,
    count(*) AS distinct_rows
FROM (
    SELECT 'raw_trees', idbase, copies
    FROM (SELECT *, count(*) AS copies FROM raw_trees GROUP BY ALL)
    UNION ALL
    SELECT 'raw_green_spaces', nsq_espace_vert, copies
    FROM (SELECT *, count(*) AS copies FROM raw_green_spaces GROUP BY ALL)
    UNION ALL
    SELECT 'raw_cooling_spaces', identifiant, copies
    FROM (SELECT *, count(*) AS copies FROM raw_cooling_spaces GROUP BY ALL)
    UNION ALL
    SELECT 'raw_air_quality', annee, copies
    FROM (SELECT *, count(*) AS copies FROM raw_air_quality GROUP BY ALL)
    UNION ALL
    SELECT 'raw_shapes', shape_id, copies
    FROM (SELECT *, count(*) AS copies FROM raw_shapes GROUP BY ALL)
) AS different_rows(table_name, key_value, copies)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR sum(copies) > 1
