SELECT
    annee AS year,
    list_dot_product(days, [1.5e0, 3, 4, 4, 5, 5]) / nullif(list_sum(days), 0) AS avg_code_qual,
    CASE
        WHEN avg_code_qual IS NULL THEN 'Inconnu'
        WHEN avg_code_qual <= 2 THEN 'Bon'
        WHEN avg_code_qual <= 3 THEN 'Moyen'
        WHEN avg_code_qual <= 4 THEN 'Dégradé'
        ELSE 'Mauvais'
    END AS lib_qual
FROM (
    SELECT annee, list_transform(
        [
            ind_jour_qa_bonne, ind_jour_qa_moyenne, ind_jour_qa_degradee,
            ind_jour_qa_mauvaise, ind_jour_qa_tres_mauvaise, ind_jour_qa_extremement_mauvaise
        ],
        lambda n: coalesce(n, 0)::DOUBLE
    ) AS days
    FROM raw_air_quality
)
