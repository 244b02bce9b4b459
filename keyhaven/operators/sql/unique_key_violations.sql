-- Snapshot rows repeating a primary or unique key value held by a row with a smaller first column.
WITH keyed AS (
  SELECT 'office' AS t, 'office_code' AS k, office_id AS id, office_code AS v FROM office
  UNION ALL SELECT 'office', 'email', office_id, email FROM office
  UNION ALL SELECT 'employee', 'employee_code', employee_id, employee_code FROM employee
  UNION ALL SELECT 'employee', 'email', employee_id, email FROM employee
  UNION ALL SELECT 'property_type', 'type_name', type_id, type_name FROM property_type
  UNION ALL SELECT 'property', 'mls_number', property_id, mls_number FROM property
  UNION ALL SELECT 'deal', 'transaction_code', transaction_id, transaction_code FROM deal
  UNION ALL SELECT 'lease', 'lease_number', lease_id, lease_number FROM lease
  UNION ALL SELECT 'client_role', 'role_type', r.client_role_id, CAST(client_id AS VARCHAR) || chr(31) || r.role_type
  FROM (SELECT client_id, unnest(roles) AS r FROM client) WHERE r.role_type IS NOT NULL
), pairs AS (
  SELECT DISTINCT t, k, id, v FROM keyed WHERE v IS NOT NULL
), firsts AS (
  SELECT t, k, v, min(id) AS first_id FROM pairs GROUP BY t, k, v
), primary_keys AS (
  SELECT 'office' AS t, 'office_id' AS k, office_id AS id FROM office
  UNION ALL SELECT 'property_type', 'type_id', type_id FROM property_type
  UNION ALL SELECT 'employee', 'employee_id', employee_id FROM employee
  UNION ALL SELECT 'client', 'client_id', client_id FROM client
  UNION ALL SELECT 'property', 'property_id', property_id FROM property
  UNION ALL SELECT 'appointment', 'appointment_id', appointment_id FROM appointment
  UNION ALL SELECT 'deal', 'transaction_id', transaction_id FROM deal
  UNION ALL SELECT 'lease', 'lease_id', lease_id FROM lease
  UNION ALL SELECT 'marketing_campaign', 'campaign_id', campaign_id FROM marketing_campaign
  UNION ALL SELECT 'client_lead', 'lead_id', lead_id FROM client_lead
)
SELECT p.t AS table_name, p.id AS row_id, 'unique:' || p.t || '.' || p.k AS rule
FROM pairs p JOIN firsts f ON f.t = p.t AND f.k = p.k AND f.v = p.v
WHERE p.id > f.first_id
UNION ALL
SELECT t, id, 'unique:' || t || '.' || k FROM primary_keys GROUP BY t, k, id HAVING count(*) > 1
