-- Primary-key and NOT NULL violations of the export.
SELECT 'primary_key(id)' AS "check", CAST(coalesce(sum(n), 0) AS BIGINT) AS violations,
       CAST(count(*) AS BIGINT) AS distinct_values, coalesce(sum(n), 0) = 0 AS passed
FROM (SELECT id, count(*) AS n FROM incident_reports GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'not_null(' || c || ')', CAST(v AS BIGINT), CAST(NULL AS BIGINT), v = 0
FROM (UNPIVOT (SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE date IS NULL) AS date,
                      count(*) FILTER (WHERE block IS NULL) AS block, count(*) FILTER (WHERE iucr IS NULL) AS iucr,
                      count(*) FILTER (WHERE primary_type IS NULL) AS primary_type,
                      count(*) FILTER (WHERE description IS NULL) AS description,
                      count(*) FILTER (WHERE arrest IS NULL) AS arrest, count(*) FILTER (WHERE domestic IS NULL) AS domestic,
                      count(*) FILTER (WHERE beat IS NULL) AS beat, count(*) FILTER (WHERE fbi_code IS NULL) AS fbi_code,
                      count(*) FILTER (WHERE year IS NULL) AS year, count(*) FILTER (WHERE updated_on IS NULL) AS updated_on
               FROM incident_reports) ON COLUMNS(*) INTO NAME c VALUE v)
