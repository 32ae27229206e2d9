SELECT DISTINCT recordid, len(rings)::INTEGER AS ring_count, area_m2
FROM green_areas
