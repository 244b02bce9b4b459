-- Snapshot rows leaving a required column NULL, one row per row and column.
SELECT 'office' AS table_name, office_id AS row_id, unnest(list_filter([
    CASE WHEN office_code IS NULL THEN 'required:office_code' END,
    CASE WHEN office_name IS NULL THEN 'required:office_name' END,
    CASE WHEN address IS NULL THEN 'required:address' END,
    CASE WHEN city IS NULL THEN 'required:city' END,
    CASE WHEN state IS NULL THEN 'required:state' END,
    CASE WHEN zip_code IS NULL THEN 'required:zip_code' END,
    CASE WHEN phone IS NULL THEN 'required:phone' END,
    CASE WHEN email IS NULL THEN 'required:email' END], lambda x: x IS NOT NULL)) AS rule
FROM office
UNION ALL
SELECT 'employee', employee_id, unnest(list_filter([
    CASE WHEN employee_code IS NULL THEN 'required:employee_code' END,
    CASE WHEN first_name IS NULL THEN 'required:first_name' END,
    CASE WHEN last_name IS NULL THEN 'required:last_name' END,
    CASE WHEN email IS NULL THEN 'required:email' END,
    CASE WHEN phone IS NULL THEN 'required:phone' END,
    CASE WHEN job_title IS NULL THEN 'required:job_title' END,
    CASE WHEN employment_status IS NULL THEN 'required:employment_status' END,
    CASE WHEN office_id IS NULL THEN 'required:office_id' END,
    CASE WHEN hire_date IS NULL THEN 'required:hire_date' END], lambda x: x IS NOT NULL))
FROM employee
UNION ALL
SELECT 'client', client_id, unnest(list_filter([
    CASE WHEN client_type IS NULL THEN 'required:client_type' END,
    CASE WHEN full_name IS NULL THEN 'required:full_name' END,
    CASE WHEN email IS NULL THEN 'required:email' END,
    CASE WHEN phone IS NULL THEN 'required:phone' END,
    CASE WHEN registration_date IS NULL THEN 'required:registration_date' END], lambda x: x IS NOT NULL))
FROM client
UNION ALL
SELECT 'property_type', type_id, unnest(list_filter([
    CASE WHEN type_name IS NULL THEN 'required:type_name' END], lambda x: x IS NOT NULL))
FROM property_type
UNION ALL
SELECT 'property', property_id, unnest(list_filter([
    CASE WHEN property_type_id IS NULL THEN 'required:property_type_id' END,
    CASE WHEN listing_office_id IS NULL THEN 'required:listing_office_id' END,
    CASE WHEN listing_agent_id IS NULL THEN 'required:listing_agent_id' END,
    CASE WHEN address IS NULL THEN 'required:address' END,
    CASE WHEN city IS NULL THEN 'required:city' END,
    CASE WHEN state IS NULL THEN 'required:state' END,
    CASE WHEN zip_code IS NULL THEN 'required:zip_code' END,
    CASE WHEN list_price IS NULL THEN 'required:list_price' END,
    CASE WHEN current_status IS NULL THEN 'required:current_status' END,
    CASE WHEN date_listed IS NULL THEN 'required:date_listed' END], lambda x: x IS NOT NULL))
FROM property
UNION ALL
SELECT 'appointment', appointment_id, unnest(list_filter([
    CASE WHEN agent_id IS NULL THEN 'required:agent_id' END,
    CASE WHEN client_id IS NULL THEN 'required:client_id' END,
    CASE WHEN property_id IS NULL THEN 'required:property_id' END,
    CASE WHEN scheduled_datetime IS NULL THEN 'required:scheduled_datetime' END,
    CASE WHEN created_by IS NULL THEN 'required:created_by' END], lambda x: x IS NOT NULL))
FROM appointment
UNION ALL
SELECT 'deal', transaction_id, unnest(list_filter([
    CASE WHEN transaction_code IS NULL THEN 'required:transaction_code' END,
    CASE WHEN property_id IS NULL THEN 'required:property_id' END,
    CASE WHEN listing_agent_id IS NULL THEN 'required:listing_agent_id' END,
    CASE WHEN transaction_type IS NULL THEN 'required:transaction_type' END,
    CASE WHEN offer_date IS NULL THEN 'required:offer_date' END,
    CASE WHEN offer_amount IS NULL THEN 'required:offer_amount' END,
    CASE WHEN transaction_amount IS NULL THEN 'required:transaction_amount' END], lambda x: x IS NOT NULL))
FROM deal
UNION ALL
SELECT 'lease', lease_id, unnest(list_filter([
    CASE WHEN lease_number IS NULL THEN 'required:lease_number' END,
    CASE WHEN property_id IS NULL THEN 'required:property_id' END,
    CASE WHEN transaction_id IS NULL THEN 'required:transaction_id' END,
    CASE WHEN renter_id IS NULL THEN 'required:renter_id' END,
    CASE WHEN landlord_id IS NULL THEN 'required:landlord_id' END,
    CASE WHEN lease_start_date IS NULL THEN 'required:lease_start_date' END,
    CASE WHEN lease_end_date IS NULL THEN 'required:lease_end_date' END,
    CASE WHEN monthly_rent IS NULL THEN 'required:monthly_rent' END,
    CASE WHEN security_deposit IS NULL THEN 'required:security_deposit' END,
    CASE WHEN lease_status IS NULL THEN 'required:lease_status' END,
    CASE WHEN created_by IS NULL THEN 'required:created_by' END], lambda x: x IS NOT NULL))
FROM lease
UNION ALL
SELECT 'marketing_campaign', campaign_id, unnest(list_filter([
    CASE WHEN property_id IS NULL THEN 'required:property_id' END,
    CASE WHEN campaign_name IS NULL THEN 'required:campaign_name' END,
    CASE WHEN campaign_type IS NULL THEN 'required:campaign_type' END,
    CASE WHEN start_date IS NULL THEN 'required:start_date' END,
    CASE WHEN created_by IS NULL THEN 'required:created_by' END], lambda x: x IS NOT NULL))
FROM marketing_campaign
UNION ALL
SELECT 'client_lead', lead_id, unnest(list_filter([
    CASE WHEN first_name IS NULL THEN 'required:first_name' END,
    CASE WHEN last_name IS NULL THEN 'required:last_name' END,
    CASE WHEN lead_source IS NULL THEN 'required:lead_source' END,
    CASE WHEN interest_type IS NULL THEN 'required:interest_type' END], lambda x: x IS NOT NULL))
FROM client_lead
