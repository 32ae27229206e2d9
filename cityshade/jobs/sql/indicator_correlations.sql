SELECT
    x_name,
    y_name,
    count(x)::INTEGER AS district_count,
    if(count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS pearson,
    if(pearson IS NULL, NULL, corr(y_rank, x_rank) FILTER (x IS NOT NULL)) AS spearman,
    if(pearson IS NULL, NULL, regr_slope(y, x)) AS slope,
    if(pearson IS NULL, NULL, regr_intercept(y, x)) AS intercept
FROM (
    SELECT
        *,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM (
        SELECT x_name, y_name, if(a > 0 AND b > 0, a, NULL) AS x, if(a > 0 AND b > 0, b, NULL) AS y
        FROM (
            SELECT 'green_km2', 'tree_density', green_km2, tree_density FROM district_scorecard
            UNION ALL
            SELECT 'tree_density', 'cooling_space_count', tree_density, cooling_space_count FROM district_scorecard
            UNION ALL
            SELECT 'green_km2', 'cooling_space_count', green_km2, cooling_space_count FROM district_scorecard
        ) AS pairs(x_name, y_name, a, b)
    )
    WINDOW by_x AS (PARTITION BY x_name, y_name ORDER BY x), by_y AS (PARTITION BY x_name, y_name ORDER BY y)
)
GROUP BY x_name, y_name
