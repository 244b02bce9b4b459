-- Snapshot rows failing one of the ten business check rules (an unknown result passes).
SELECT 'employee' AS table_name, employee_id AS row_id, 'rate' AS rule FROM employee
WHERE NOT coalesce(commission_rate BETWEEN 0 AND 15, true)
UNION ALL
SELECT 'client', client_id, 'company' FROM client
WHERE NOT coalesce(client_type = 'individual' OR (client_type = 'company' AND company_name IS NOT NULL), true)
UNION ALL
SELECT 'property', property_id, 'list_price' FROM property WHERE NOT coalesce(list_price > 0, true)
UNION ALL
SELECT 'property', property_id, 'sold_price' FROM property WHERE NOT coalesce(sold_price IS NULL OR sold_price > 0, true)
UNION ALL
SELECT 'appointment', appointment_id, 'duration' FROM appointment
WHERE NOT coalesce(duration_minutes BETWEEN 1 AND 480, true)
UNION ALL
SELECT 'deal', transaction_id, 'parties' FROM deal
WHERE NOT coalesce(CASE transaction_type
    WHEN 'sale' THEN buyer_id IS NOT NULL AND seller_id IS NOT NULL AND renter_id IS NULL AND landlord_id IS NULL
    WHEN 'rental' THEN buyer_id IS NULL AND seller_id IS NULL AND renter_id IS NOT NULL AND landlord_id IS NOT NULL
    ELSE false END, true)
UNION ALL
SELECT 'deal', transaction_id, 'amounts' FROM deal
WHERE NOT coalesce(transaction_amount > 0 AND offer_amount > 0, true)
UNION ALL
SELECT 'commission', commission.commission_id, 'commission_total' FROM deal
WHERE commission IS NOT NULL AND NOT coalesce(commission.total_commission_amount > 0, true)
UNION ALL
SELECT 'lease', lease_id, 'lease_dates' FROM lease WHERE NOT coalesce(lease_end_date > lease_start_date, true)
UNION ALL
SELECT 'lease', lease_id, 'lease_amounts' FROM lease
WHERE NOT coalesce(monthly_rent > 0 AND security_deposit >= 0, true)
