SELECT *
FROM cooling_space_counts
WHERE cooling_space_count > 0
ORDER BY arrondissement
