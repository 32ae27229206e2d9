SELECT identifiant, recordid, record_timestamp, district AS arrondissement, status, heatwave_open
FROM coded_cooling_spaces
WHERE identifiant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY identifiant ORDER BY record_timestamp DESC, recordid DESC) = 1
