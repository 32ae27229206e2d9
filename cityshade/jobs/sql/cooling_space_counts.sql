SELECT d.arrondissement, count(district) AS cooling_space_count
FROM district_numbers AS d
LEFT JOIN coded_cooling_spaces ON district = d.arrondissement
GROUP BY d.arrondissement
