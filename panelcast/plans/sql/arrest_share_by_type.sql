-- Arrest and domestic shares per offence type and stored year.
WITH cur AS (
  SELECT *, try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
                 updated_on DESC NULLS LAST) AS version_rank
    FROM incident_reports)
  WHERE version_rank = 1)
SELECT primary_type AS "Primary_Type", year AS "Year", count(*) AS n_reports,
       CAST(count(*) FILTER (WHERE arrest = 'true') AS DOUBLE) / count(*) AS arrest_share,
       CAST(count(*) FILTER (WHERE domestic = 'true') AS DOUBLE) / count(*) AS domestic_share
FROM cur GROUP BY primary_type, year
