SELECT
    code_zone,
    year(date_ech)::INTEGER AS year,
    count(*) FILTER (indice = 1) AS days_bonne,
    count(*) FILTER (indice = 2) AS days_moyenne,
    count(*) FILTER (indice = 3) AS days_degradee,
    count(*) FILTER (indice = 4) AS days_mauvaise,
    count(*) FILTER (indice = 5) AS days_tres_mauvaise,
    count(*) FILTER (indice = 6) AS days_extremement_mauvaise,
    avg(weight) AS avg_code_qual,
    CASE
        WHEN avg_code_qual IS NULL THEN 'Inconnu'
        WHEN avg_code_qual <= 2 THEN 'Bon'
        WHEN avg_code_qual <= 3 THEN 'Moyen'
        WHEN avg_code_qual <= 4 THEN 'Dégradé'
        ELSE 'Mauvais'
    END AS lib_qual
FROM air_readings
GROUP BY code_zone, year
