SELECT *
FROM cooling_space_counts
ORDER BY cooling_space_count DESC, arrondissement
LIMIT 1
