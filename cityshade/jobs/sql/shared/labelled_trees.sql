-- Every tree row, with the district that its label names.
SELECT *, CASE WHEN regexp_full_match(rest, '0?[1-9]|1[0-9]|20') THEN '750' || lpad(rest, 2, '0') END AS district
FROM (
    SELECT *, replace(replace(replace(arrondissement, 'PARIS ', ''), 'E ARRDT', ''), 'ER ARRDT', '') AS rest
    FROM raw_trees
)
