-- The green-space rows that have a valid ring, with the summed Lambert-93 area of their rings.
SELECT
    *,
    CASE
        WHEN list_max(list_transform(flatten(rings), lambda p: abs(p[2]))) < 90
            THEN list_sum(list_transform(ring_areas, lambda area: if(area < 0.001, 0, area)))
    END AS area_m2
FROM (
    SELECT *, list_transform(projected, lambda r: abs(list_sum(list_transform(range(2, len(r)), lambda i:
        (r[i].x - r[1].x) * (r[i + 1].y - r[1].y) - (r[i + 1].x - r[1].x) * (r[i].y - r[1].y)
    ))) / 2) AS ring_areas
    FROM (
        SELECT *, list_transform(rings, lambda ring: list_transform(
            list_transform(ring, lambda p: {
                'angle': 0.7256077650532701e0 * radians(p[1] - 3),
                'radius': 11754255.426096e0 * exp(-0.7256077650532701e0 * (
                    atanh(sin(radians(p[2])))
                    - 0.08181919104281579e0 * atanh(0.08181919104281579e0 * sin(radians(p[2])))
                ))
            }),
            lambda p: {'x': p.radius * sin(p.angle), 'y': -p.radius * cos(p.angle)}
        )) AS projected
        FROM green_rings
        WHERE len(rings) > 0
    )
)
