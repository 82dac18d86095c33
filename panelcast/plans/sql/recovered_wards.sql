-- The nearest report with a known ward for every placed report without one.
WITH placed AS (
    SELECT id, nullif(ward, 0) AS ward, x_coordinate AS x, y_coordinate AS y
    FROM (SELECT * FROM incident_reports
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST, updated_on DESC) = 1)
    WHERE x_coordinate <> 0 AND y_coordinate <> 0
)
SELECT m.id, k.id AS nearest_id, k.ward, sqrt((m.x - k.x) * (m.x - k.x) + (m.y - k.y) * (m.y - k.y)) AS distance
FROM placed m JOIN placed k ON m.ward IS NULL AND k.ward IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY (m.x - k.x) * (m.x - k.x) + (m.y - k.y) * (m.y - k.y), k.id) = 1
