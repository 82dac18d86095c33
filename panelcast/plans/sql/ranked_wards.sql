-- Valid wards ranked by current-report count.
WITH cur AS (
  SELECT *, CAST(try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS d FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
                 updated_on DESC NULLS LAST) AS version_rank
    FROM incident_reports)
  WHERE version_rank = 1)
SELECT ward AS "Ward", count(*) AS "N_records",
       row_number() OVER (ORDER BY count(*) DESC, ward ASC) AS id
FROM cur WHERE ward IS NOT NULL AND ward <> 0 GROUP BY ward
