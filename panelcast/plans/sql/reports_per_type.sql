-- Current reports per offence type as recorded.
WITH cur AS (
  SELECT *, CAST(try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS d FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
                 updated_on DESC NULLS LAST) AS version_rank
    FROM incident_reports)
  WHERE version_rank = 1)
SELECT primary_type AS "Primary_Type", count(*) AS "N_records" FROM cur GROUP BY primary_type
