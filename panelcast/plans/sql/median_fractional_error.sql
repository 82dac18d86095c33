-- Lower-middle and interpolated medians of |y - p| / |y + 0.5| on validation rows, p = N_current.
WITH panel AS (
WITH cur AS (
  SELECT id, ward, primary_type,
         CAST(try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS d
  FROM (SELECT *, row_number() OVER (
          PARTITION BY id
          ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
                   updated_on DESC NULLS LAST) AS version_rank
        FROM incident_reports)
  WHERE version_rank = 1),
top_types AS (
  SELECT primary_type FROM cur GROUP BY primary_type
  ORDER BY count(*) DESC, primary_type ASC LIMIT 12),
wards AS (SELECT DISTINCT ward FROM cur WHERE ward IS NOT NULL AND ward <> 0),
spine AS (SELECT DISTINCT d FROM cur WHERE d >= DATE '2002-05-05' AND d < DATE '2023-07-16'),
wk AS (
  SELECT (year(s) * 100 + (dayofyear(s) - 1) // 7 + 1) AS yw, d
  FROM (SELECT d, d - CAST(dayofweek(d) AS INTEGER) AS s FROM spine)),
weeks AS (SELECT yw, min(d) AS first_date FROM wk GROUP BY yw),
counts AS (
  SELECT w.yw, c.ward, c.primary_type, count(*) AS n
  FROM cur c JOIN wk w ON c.d = w.d
  WHERE c.ward IN (SELECT ward FROM wards) AND c.primary_type IN (SELECT primary_type FROM top_types)
  GROUP BY ALL),
filled AS (
  SELECT weeks.first_date AS "Date", CAST(year(weeks.first_date) AS VARCHAR) AS "Year",
         lpad(CAST(weeks.yw % 100 AS VARCHAR), 2, '0') AS "Week",
         lpad(CAST(wards.ward AS VARCHAR), 2, '0') AS "Ward", t.primary_type AS "Primary_Type",
         CAST(coalesce(counts.n, 0) AS BIGINT) AS n_cur
  FROM weeks CROSS JOIN wards CROSS JOIN top_types t
  LEFT JOIN counts ON counts.yw = weeks.yw AND counts.ward = wards.ward
                  AND counts.primary_type = t.primary_type),
lagged AS (
  SELECT *, lead(n_cur) OVER (PARTITION BY "Ward", "Primary_Type" ORDER BY "Date") AS n_next,
            lag(n_cur) OVER (PARTITION BY "Ward", "Primary_Type" ORDER BY "Date") AS n_prev
  FROM filled)
SELECT "Date", "Year", "Week", "Ward", "Primary_Type",
       CAST(n_cur - n_prev AS BIGINT) AS "N_change", n_cur AS "N_current", CAST(n_next AS BIGINT) AS "N_next"
FROM lagged WHERE n_next IS NOT NULL AND n_prev IS NOT NULL
)
SELECT count(*) AS n_rows, CAST(quantile_disc(e, 0.5) AS DOUBLE) AS median_disc,
       CAST(median(e) AS DOUBLE) AS median_interp
FROM (SELECT abs(CAST("N_next" AS DOUBLE) - "N_current") / abs("N_next" + 0.5) AS e
      FROM panel WHERE "Date" >= DATE '2023-01-20')
