-- Observed report dates inside the analysis window, numbered.
WITH cur AS (
  SELECT *, CAST(try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS d FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
                 updated_on DESC NULLS LAST) AS version_rank
    FROM incident_reports)
  WHERE version_rank = 1)
SELECT d AS "Date", row_number() OVER (ORDER BY d) AS id
FROM (SELECT DISTINCT d FROM cur WHERE d >= DATE '2002-05-05' AND d < DATE '2023-07-16')
