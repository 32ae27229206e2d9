SELECT year, avg_code_qual, avg(avg_code_qual) OVER () AS series_mean
FROM air_quality_index
ORDER BY year NULLS LAST
