-- First date and count per week near both ends of the record.
WITH cur AS (
  SELECT *, CAST(try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS d FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
                 updated_on DESC NULLS LAST) AS version_rank
    FROM incident_reports)
  WHERE version_rank = 1)
SELECT CAST(year(s) * 100 + (dayofyear(s) - 1) // 7 + 1 AS INTEGER) AS "Yearweek", min(d) AS first_date, count(*) AS "N_records"
FROM (SELECT d, d - CAST(dayofweek(d) AS INTEGER) AS s FROM cur
      WHERE ward > 0 AND (d < DATE '2002-10-01' OR d > DATE '2022-11-01'))
GROUP BY 1
