-- Yearly counts of ward 0 beside ward 28.
WITH cur AS (
  SELECT *, CAST(try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS d FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
                 updated_on DESC NULLS LAST) AS version_rank
    FROM incident_reports)
  WHERE version_rank = 1)
SELECT ward AS "Ward", CAST(year(d) AS INTEGER) AS "Year", count(*) AS "N_records"
FROM cur WHERE ward IN (0, 28) GROUP BY ALL
