-- Snapshot rows whose non-NULL foreign key matches no parent row.
SELECT 'office' AS table_name, office_id AS row_id, 'ref:office.manager_id' AS rule FROM office c
WHERE manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.manager_id)
UNION ALL SELECT 'employee', employee_id, 'ref:employee.manager_id' FROM employee c
WHERE manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.manager_id)
UNION ALL SELECT 'client', client_id, 'ref:client.assigned_agent_id' FROM client c
WHERE assigned_agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.assigned_agent_id)
UNION ALL SELECT 'property', property_id, 'ref:property.listing_agent_id' FROM property c
WHERE listing_agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.listing_agent_id)
UNION ALL SELECT 'appointment', appointment_id, 'ref:appointment.agent_id' FROM appointment c
WHERE agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.agent_id)
UNION ALL SELECT 'appointment', appointment_id, 'ref:appointment.created_by' FROM appointment c
WHERE created_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.created_by)
UNION ALL SELECT 'deal', transaction_id, 'ref:deal.listing_agent_id' FROM deal c
WHERE listing_agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.listing_agent_id)
UNION ALL SELECT 'deal', transaction_id, 'ref:deal.selling_agent_id' FROM deal c
WHERE selling_agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.selling_agent_id)
UNION ALL SELECT 'lease', lease_id, 'ref:lease.created_by' FROM lease c
WHERE created_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.created_by)
UNION ALL SELECT 'marketing_campaign', campaign_id, 'ref:marketing_campaign.created_by' FROM marketing_campaign c
WHERE created_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.created_by)
UNION ALL SELECT 'client_lead', lead_id, 'ref:client_lead.assigned_agent_id' FROM client_lead c
WHERE assigned_agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.assigned_agent_id)
UNION ALL SELECT 'employee', employee_id, 'ref:employee.office_id' FROM employee c
WHERE office_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM office p WHERE p.office_id = c.office_id)
UNION ALL SELECT 'property', property_id, 'ref:property.listing_office_id' FROM property c
WHERE listing_office_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM office p WHERE p.office_id = c.listing_office_id)
UNION ALL SELECT 'property', property_id, 'ref:property.property_type_id' FROM property c
WHERE property_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM property_type p WHERE p.type_id = c.property_type_id)
UNION ALL SELECT 'appointment', appointment_id, 'ref:appointment.client_id' FROM appointment c
WHERE client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.client_id = c.client_id)
UNION ALL SELECT 'deal', transaction_id, 'ref:deal.buyer_id' FROM deal c
WHERE buyer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.client_id = c.buyer_id)
UNION ALL SELECT 'deal', transaction_id, 'ref:deal.seller_id' FROM deal c
WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.client_id = c.seller_id)
UNION ALL SELECT 'deal', transaction_id, 'ref:deal.renter_id' FROM deal c
WHERE renter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.client_id = c.renter_id)
UNION ALL SELECT 'deal', transaction_id, 'ref:deal.landlord_id' FROM deal c
WHERE landlord_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.client_id = c.landlord_id)
UNION ALL SELECT 'lease', lease_id, 'ref:lease.renter_id' FROM lease c
WHERE renter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.client_id = c.renter_id)
UNION ALL SELECT 'lease', lease_id, 'ref:lease.landlord_id' FROM lease c
WHERE landlord_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.client_id = c.landlord_id)
UNION ALL SELECT 'appointment', appointment_id, 'ref:appointment.property_id' FROM appointment c
WHERE property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM property p WHERE p.property_id = c.property_id)
UNION ALL SELECT 'deal', transaction_id, 'ref:deal.property_id' FROM deal c
WHERE property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM property p WHERE p.property_id = c.property_id)
UNION ALL SELECT 'lease', lease_id, 'ref:lease.property_id' FROM lease c
WHERE property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM property p WHERE p.property_id = c.property_id)
UNION ALL SELECT 'marketing_campaign', campaign_id, 'ref:marketing_campaign.property_id' FROM marketing_campaign c
WHERE property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM property p WHERE p.property_id = c.property_id)
UNION ALL SELECT 'client_lead', lead_id, 'ref:client_lead.property_id' FROM client_lead c
WHERE property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM property p WHERE p.property_id = c.property_id)
UNION ALL SELECT 'lease', lease_id, 'ref:lease.transaction_id' FROM lease c
WHERE transaction_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM deal p WHERE p.transaction_id = c.transaction_id)
