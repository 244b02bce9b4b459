-- Rows per snapshot table (what reading each written table back must give).
SELECT 'office' AS table_name, count(*) AS row_count FROM office
UNION ALL SELECT 'property_type', count(*) FROM property_type
UNION ALL SELECT 'employee', count(*) FROM employee
UNION ALL SELECT 'client', count(*) FROM client
UNION ALL SELECT 'property', count(*) FROM property
UNION ALL SELECT 'appointment', count(*) FROM appointment
UNION ALL SELECT 'deal', count(*) FROM deal
UNION ALL SELECT 'lease', count(*) FROM lease
UNION ALL SELECT 'marketing_campaign', count(*) FROM marketing_campaign
UNION ALL SELECT 'client_lead', count(*) FROM client_lead
