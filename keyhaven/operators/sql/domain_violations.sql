-- Snapshot values outside their column's allowed codes (exact, case-sensitive; NULL passes).
SELECT 'employee' AS table_name, employee_id AS row_id, 'domain:employee.employment_status' AS rule FROM employee
WHERE employment_status NOT IN ('active', 'inactive', 'terminated')
UNION ALL SELECT 'client', client_id, 'domain:client.client_type' FROM client
WHERE client_type NOT IN ('individual', 'company')
UNION ALL SELECT 'client_role', r.client_role_id, 'domain:client_role.role_type'
FROM (SELECT unnest(roles) AS r FROM client) WHERE r.role_type NOT IN ('buyer', 'seller', 'renter', 'landlord')
UNION ALL SELECT 'property', property_id, 'domain:property.current_status' FROM property
WHERE current_status NOT IN ('active', 'pending', 'sold', 'rented', 'withdrawn')
UNION ALL SELECT 'appointment', appointment_id, 'domain:appointment.appointment_type' FROM appointment
WHERE appointment_type NOT IN ('showing', 'open_house', 'virtual_tour', 'inspection')
UNION ALL SELECT 'appointment', appointment_id, 'domain:appointment.status' FROM appointment
WHERE status NOT IN ('scheduled', 'confirmed', 'completed', 'cancelled', 'no_show')
UNION ALL SELECT 'deal', transaction_id, 'domain:deal.transaction_type' FROM deal
WHERE transaction_type NOT IN ('sale', 'rental')
UNION ALL SELECT 'deal', transaction_id, 'domain:deal.status' FROM deal
WHERE status NOT IN ('pending', 'in_escrow', 'completed', 'cancelled')
UNION ALL SELECT 'commission', commission.commission_id, 'domain:commission.payout_status' FROM deal
WHERE commission.payout_status NOT IN ('pending', 'approved', 'paid')
UNION ALL SELECT 'lease', lease_id, 'domain:lease.lease_status' FROM lease
WHERE lease_status NOT IN ('active', 'expired', 'terminated', 'renewed')
UNION ALL SELECT 'payment_record', p.payment_id, 'domain:payment_record.payment_type'
FROM (SELECT unnest(payments) AS p FROM lease)
WHERE p.payment_type NOT IN ('rent', 'deposit', 'late_fee', 'utility', 'maintenance', 'other')
UNION ALL SELECT 'payment_record', p.payment_id, 'domain:payment_record.payment_method'
FROM (SELECT unnest(payments) AS p FROM lease)
WHERE p.payment_method NOT IN ('check', 'cash', 'bank_transfer', 'online', 'money_order')
UNION ALL SELECT 'payment_record', p.payment_id, 'domain:payment_record.status'
FROM (SELECT unnest(payments) AS p FROM lease) WHERE p.status NOT IN ('completed', 'pending', 'failed', 'refunded')
UNION ALL SELECT 'marketing_campaign', campaign_id, 'domain:marketing_campaign.campaign_type' FROM marketing_campaign
WHERE campaign_type NOT IN ('online', 'print', 'social_media', 'open_house', 'email', 'direct_mail')
UNION ALL SELECT 'marketing_campaign', campaign_id, 'domain:marketing_campaign.status' FROM marketing_campaign
WHERE status NOT IN ('planned', 'active', 'paused', 'completed', 'cancelled')
UNION ALL SELECT 'client_lead', lead_id, 'domain:client_lead.lead_source' FROM client_lead
WHERE lead_source NOT IN ('website', 'referral', 'walk_in', 'phone_call', 'social_media', 'advertisement', 'other')
UNION ALL SELECT 'client_lead', lead_id, 'domain:client_lead.interest_type' FROM client_lead
WHERE interest_type NOT IN ('buying', 'selling', 'renting', 'leasing')
UNION ALL SELECT 'client_lead', lead_id, 'domain:client_lead.lead_status' FROM client_lead
WHERE lead_status NOT IN ('new', 'contacted', 'qualified', 'converted', 'closed_lost')
UNION ALL SELECT 'property_feature', f.feature_id, 'domain:property_feature.feature_type'
FROM (SELECT unnest(features) AS f FROM property)
WHERE f.feature_type NOT IN ('amenity', 'appliance', 'structural', 'outdoor', 'parking')
