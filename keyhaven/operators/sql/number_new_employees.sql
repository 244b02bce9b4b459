-- Employee codes for inserted employees: office code, hyphen, running number of at least four digits.
WITH ins AS (
  SELECT DISTINCT ON (change_id) change_id,
         TRY_CAST(json_extract_string(payload, '$.employee_id') AS BIGINT) AS employee_id,
         TRY_CAST(json_extract_string(payload, '$.office_id') AS BIGINT) AS office_id
  FROM change_event
  WHERE entity = 'employee' AND op = 'insert' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  ORDER BY change_id
), h AS (
  SELECT i.*, o.office_code || '-' AS prefix FROM ins i JOIN office o ON o.office_id = i.office_id
), base AS (
  SELECT p.prefix, max(CAST(substr(e.employee_code, length(p.prefix) + 1) AS DECIMAL(38, 0))) AS b
  FROM (SELECT DISTINCT prefix FROM h) p
  JOIN employee e ON starts_with(e.employee_code, p.prefix)
   AND regexp_full_match(substr(e.employee_code, length(p.prefix) + 1), '[0-9]+')
  GROUP BY p.prefix
), n AS (
  SELECT h.*, CAST(coalesce(base.b, 0) + row_number() OVER (PARTITION BY h.prefix ORDER BY h.change_id)
                   AS DECIMAL(38, 0)) AS num
  FROM h LEFT JOIN base ON base.prefix = h.prefix
)
SELECT employee_id, change_id, office_id,
       prefix || CASE WHEN length(CAST(num AS VARCHAR)) >= 4 THEN CAST(num AS VARCHAR)
                      ELSE lpad(CAST(num AS VARCHAR), 4, '0') END AS employee_code
FROM n
