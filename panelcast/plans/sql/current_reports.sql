-- Current reports: one row per id, the version with the greatest parsed updated_on.
SELECT * EXCLUDE (version_rank) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
               updated_on DESC NULLS LAST) AS version_rank
  FROM incident_reports)
WHERE version_rank = 1
