-- One-row summary of the export.
WITH cur AS (
  SELECT *, CAST(try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS d FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
                 updated_on DESC NULLS LAST) AS version_rank
    FROM incident_reports)
  WHERE version_rank = 1)
SELECT (SELECT count(*) FROM incident_reports) AS n_rows, count(*) AS n_current,
       min(d) AS min_date, max(d) AS max_date, count(*) FILTER (WHERE d IS NULL) AS n_bad_dates
FROM cur
