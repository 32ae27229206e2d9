SELECT arrondissement, count(recordid) AS space_count, coalesce(sum(g.area_m2), 0) AS area_m2
FROM district_numbers
LEFT JOIN (
    SELECT DISTINCT recordid, district, area_m2
    FROM green_areas
    WHERE recordid IN (
        SELECT last(recordid ORDER BY record_timestamp, recordid)
        FROM raw_green_spaces
        WHERE nsq_espace_vert IS NOT NULL
        GROUP BY nsq_espace_vert
    )
) AS g ON district = arrondissement
GROUP BY arrondissement
