SELECT *, 3 AS member_count
FROM air_quality_index
