-- Snapshot text values longer (in characters) than their column's declared limit.
WITH v AS (
  SELECT 'office' AS t, office_id AS id, 'office_code' AS c, office_code AS s, 10 AS n FROM office
  UNION ALL SELECT 'office', office_id, 'office_name', office_name, 100 FROM office
  UNION ALL SELECT 'office', office_id, 'address', address, 200 FROM office
  UNION ALL SELECT 'office', office_id, 'city', city, 50 FROM office
  UNION ALL SELECT 'office', office_id, 'state', state, 2 FROM office
  UNION ALL SELECT 'office', office_id, 'zip_code', zip_code, 10 FROM office
  UNION ALL SELECT 'office', office_id, 'phone', phone, 20 FROM office
  UNION ALL SELECT 'office', office_id, 'email', email, 100 FROM office
  UNION ALL SELECT 'property_type', type_id, 'type_name', type_name, 50 FROM property_type
  UNION ALL SELECT 'property_type', type_id, 'description', description, 200 FROM property_type
  UNION ALL SELECT 'employee', employee_id, 'employee_code', employee_code, 20 FROM employee
  UNION ALL SELECT 'employee', employee_id, 'first_name', first_name, 50 FROM employee
  UNION ALL SELECT 'employee', employee_id, 'last_name', last_name, 50 FROM employee
  UNION ALL SELECT 'employee', employee_id, 'email', email, 100 FROM employee
  UNION ALL SELECT 'employee', employee_id, 'phone', phone, 20 FROM employee
  UNION ALL SELECT 'employee', employee_id, 'job_title', job_title, 50 FROM employee
  UNION ALL SELECT 'client', client_id, 'full_name', full_name, 150 FROM client
  UNION ALL SELECT 'client', client_id, 'company_name', company_name, 150 FROM client
  UNION ALL SELECT 'client', client_id, 'email', email, 100 FROM client
  UNION ALL SELECT 'client', client_id, 'phone', phone, 20 FROM client
  UNION ALL SELECT 'client', client_id, 'address', address, 200 FROM client
  UNION ALL SELECT 'client', client_id, 'city', city, 50 FROM client
  UNION ALL SELECT 'client', client_id, 'state', state, 2 FROM client
  UNION ALL SELECT 'client', client_id, 'zip_code', zip_code, 10 FROM client
  UNION ALL SELECT 'property', property_id, 'mls_number', mls_number, 50 FROM property
  UNION ALL SELECT 'property', property_id, 'address', address, 200 FROM property
  UNION ALL SELECT 'property', property_id, 'city', city, 50 FROM property
  UNION ALL SELECT 'property', property_id, 'state', state, 2 FROM property
  UNION ALL SELECT 'property', property_id, 'zip_code', zip_code, 10 FROM property
  UNION ALL SELECT 'deal', transaction_id, 'transaction_code', transaction_code, 30 FROM deal
  UNION ALL SELECT 'lease', lease_id, 'lease_number', lease_number, 30 FROM lease
  UNION ALL SELECT 'marketing_campaign', campaign_id, 'campaign_name', campaign_name, 100 FROM marketing_campaign
  UNION ALL SELECT 'client_lead', lead_id, 'first_name', first_name, 50 FROM client_lead
  UNION ALL SELECT 'client_lead', lead_id, 'last_name', last_name, 50 FROM client_lead
  UNION ALL SELECT 'client_lead', lead_id, 'email', email, 100 FROM client_lead
  UNION ALL SELECT 'client_lead', lead_id, 'phone', phone, 20 FROM client_lead
  UNION ALL SELECT 'client_lead', lead_id, 'preferred_location', preferred_location, 100 FROM client_lead
  UNION ALL SELECT 'property_feature', f.feature_id, 'feature_name', f.feature_name, 100
  FROM (SELECT unnest(features) AS f FROM property)
  UNION ALL SELECT 'property_feature', f.feature_id, 'feature_value', f.feature_value, 200
  FROM (SELECT unnest(features) AS f FROM property)
  UNION ALL SELECT 'payment_record', p.payment_id, 'reference_number', p.reference_number, 50
  FROM (SELECT unnest(payments) AS p FROM lease)
)
SELECT t AS table_name, id AS row_id, 'capacity:' || c AS rule FROM v WHERE length(s) > n
