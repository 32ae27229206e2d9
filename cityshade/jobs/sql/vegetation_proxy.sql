WITH trees AS (
    SELECT DISTINCT
        idbase,
        district,
        if(circonferenceencm BETWEEN 1 AND 1000, circonferenceencm / 100, NULL) AS girth_m,
        nullif(lower(trim(genre, ' ')), '') AS genus
    FROM labelled_trees
),
shares AS (
    SELECT district, count(*) / sum(count(*)) OVER (PARTITION BY district) AS share
    FROM trees
    WHERE genus IS NOT NULL
    GROUP BY district, genus
)
SELECT
    arrondissement,
    (SELECT count(girth_m) FROM trees WHERE district = arrondissement) AS measured_trees,
    (SELECT coalesce(sum(girth_m ** 2 / (4 * pi())), 0) FROM trees WHERE district = arrondissement) AS basal_area_m2,
    (SELECT count(*) FROM shares WHERE district = arrondissement) AS genus_count,
    (SELECT coalesce(-sum(share * ln(share)), 0) FROM shares WHERE district = arrondissement) AS genus_diversity,
    area_km2 AS green_km2
FROM green_space_area
