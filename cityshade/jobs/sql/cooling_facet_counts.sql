SELECT *, space_count / sum(space_count) OVER (PARTITION BY arrondissement, facet) AS space_share
FROM (
    SELECT
        district AS arrondissement,
        facet,
        coalesce(nullif(lower(trim(written, ' ')), ''), '(none)') AS facet_value,
        count(*) AS space_count
    FROM coded_cooling_spaces UNPIVOT INCLUDE NULLS (written FOR facet IN (
        type_ilot, statut_ouverture, ouvert_24h, canicule_ouverture, ouverture_estivale_nocturne, horaires_periode
    ))
    WHERE district IS NOT NULL
    GROUP BY ALL
)
