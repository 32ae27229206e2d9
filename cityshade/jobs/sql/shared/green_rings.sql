-- Every green-space row, with its district and its valid rings.
-- Coordinates that are a valid ring have no rings as members, so both can be tried in one list.
SELECT
    *,
    nullif(regexp_extract(adresse_codepostal, '^750(0[1-9]|1[0-9]|20)'), '') AS district,
    list_filter(
        list_transform(candidates, lambda ring: CASE
            WHEN NOT regexp_matches(ring, '"|true|false|null') THEN try_cast(ring AS DOUBLE[][])
        END),
        lambda ring: len(list_distinct(ring)) >= 3 AND list_bool_and(
            list_transform(ring, lambda p: coalesce(len(p) = 2 AND isfinite(p[1]) AND isfinite(p[2]), false))
        )
    ) AS rings
FROM (
    SELECT
        *,
        CASE
            WHEN list_bool_and(list_transform(json_extract(parsed, '$[*]'), lambda m: json_type(m) = 'ARRAY'))
                THEN list_prepend(parsed, json_extract(parsed, '$[*]'))
            ELSE []
        END AS candidates
    FROM (SELECT *, try_cast(geom_coordinates AS JSON) AS parsed FROM raw_green_spaces)
)
