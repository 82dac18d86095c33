-- Current reports of valid wards and the 12 top types inside the window, with time fields.
WITH cur AS (
  SELECT *, try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
                 updated_on DESC NULLS LAST) AS version_rank
    FROM incident_reports)
  WHERE version_rank = 1),
top_types AS (
  SELECT primary_type FROM cur GROUP BY primary_type ORDER BY count(*) DESC, primary_type ASC LIMIT 12),
dated AS (
  SELECT *, CAST(year(s) * 100 + (dayofyear(s) - 1) // 7 + 1 AS INTEGER) AS yw
  FROM (SELECT *, CAST(ts AS DATE) AS d, CAST(ts AS DATE) - CAST(dayofweek(CAST(ts AS DATE)) AS INTEGER) AS s FROM cur)),
cleaned AS (
  SELECT id AS "ID", ts AS "Timestamp", d AS "Date", CAST(year(ts) AS INTEGER) AS "Year",
         CAST(month(ts) AS INTEGER) AS "Month", substring(CAST(yw AS VARCHAR), 5, 2) AS "Week",
         yw AS "Yearweek", CAST(hour(ts) AS INTEGER) AS "Hour", ward AS "Ward",
         primary_type AS "Primary_Type", latitude AS "Latitude", longitude AS "Longitude"
  FROM dated
  WHERE d >= DATE '2002-05-05' AND d < DATE '2023-07-16' AND ward IS NOT NULL AND ward <> 0
    AND primary_type IN (SELECT primary_type FROM top_types))
SELECT * FROM cleaned
