SELECT
    identifiant,
    (row_number() OVER site)::INTEGER AS period_no,
    state.district AS arrondissement,
    state.status AS status,
    state.heatwave_open AS heatwave_open,
    record_timestamp AS valid_from,
    lead(record_timestamp) OVER site AS valid_to
FROM (
    SELECT *
    FROM (
        SELECT
            identifiant,
            record_timestamp,
            arg_max(struct_pack(district, status, heatwave_open), recordid) AS state
        FROM coded_cooling_spaces
        WHERE identifiant IS NOT NULL
        GROUP BY identifiant, record_timestamp
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY identifiant ORDER BY record_timestamp)
)
WINDOW site AS (PARTITION BY identifiant ORDER BY record_timestamp)
