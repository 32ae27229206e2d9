SELECT (row_number() OVER (ORDER BY arrondissement))::INTEGER AS line_no, *
FROM green_spaces_series
