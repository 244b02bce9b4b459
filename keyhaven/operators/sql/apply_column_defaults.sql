-- Captured employee inserts completed with the column defaults for omitted columns.
WITH e AS (
  SELECT DISTINCT ON (change_id) * FROM change_event
  WHERE entity = 'employee' AND op = 'insert' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  ORDER BY change_id
)
SELECT TRY_CAST(json_extract_string(payload, '$.employee_id') AS BIGINT) AS employee_id,
       json_extract_string(payload, '$.employee_code') AS employee_code,
       json_extract_string(payload, '$.first_name') AS first_name,
       json_extract_string(payload, '$.last_name') AS last_name,
       json_extract_string(payload, '$.email') AS email,
       json_extract_string(payload, '$.phone') AS phone,
       json_extract_string(payload, '$.job_title') AS job_title,
       CASE WHEN json_exists(payload, '$.employment_status') THEN json_extract_string(payload, '$.employment_status')
            ELSE 'active' END AS employment_status,
       TRY_CAST(json_extract_string(payload, '$.office_id') AS BIGINT) AS office_id,
       TRY_CAST(json_extract_string(payload, '$.manager_id') AS BIGINT) AS manager_id,
       TRY_CAST(json_extract_string(payload, '$.hire_date') AS DATE) AS hire_date,
       CASE WHEN json_exists(payload, '$.commission_rate')
            THEN TRY_CAST(json_extract_string(payload, '$.commission_rate') AS DECIMAL(4, 2))
            ELSE CAST(3.00 AS DECIMAL(4, 2)) END AS commission_rate,
       CASE WHEN json_exists(payload, '$.created_at')
            THEN TRY_CAST(json_extract_string(payload, '$.created_at') AS TIMESTAMP)
            ELSE TIMESTAMP '2024-12-31 00:00:00' END AS created_at
FROM e
