-- Listings closed by an inserted completed transaction; the last firing change decides.
WITH c AS (
  SELECT DISTINCT ON (change_id) * FROM change_event WHERE entity = 'deal' ORDER BY change_id
), t AS (
  SELECT change_id, op, entity_id AS transaction_id, event_time, ingest_time,
         json_extract_string(payload, '$.transaction_code') AS transaction_code,
         json_extract_string(payload, '$.property_id') AS property_id_t,
         json_extract_string(payload, '$.listing_agent_id') AS listing_agent_id_t,
         json_extract_string(payload, '$.selling_agent_id') AS selling_agent_id_t,
         json_extract_string(payload, '$.transaction_type') AS transaction_type,
         json_extract_string(payload, '$.status') AS status,
         json_extract_string(payload, '$.transaction_amount') AS transaction_amount_t,
         json_extract_string(payload, '$.closing_date') AS closing_date_t
  FROM c WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), ch AS (
  SELECT change_id, op, transaction_id, event_time, ingest_time, transaction_code,
         TRY_CAST(property_id_t AS BIGINT) AS property_id,
         TRY_CAST(listing_agent_id_t AS BIGINT) AS listing_agent_id,
         TRY_CAST(selling_agent_id_t AS BIGINT) AS selling_agent_id,
         transaction_type, status,
         TRY_CAST(transaction_amount_t AS DECIMAL(12, 2)) AS transaction_amount,
         TRY_CAST(closing_date_t AS DATE) AS closing_date
  FROM t
  WHERE NOT ((property_id_t IS NOT NULL AND TRY_CAST(property_id_t AS BIGINT) IS NULL)
          OR (listing_agent_id_t IS NOT NULL AND TRY_CAST(listing_agent_id_t AS BIGINT) IS NULL)
          OR (selling_agent_id_t IS NOT NULL AND TRY_CAST(selling_agent_id_t AS BIGINT) IS NULL)
          OR (transaction_amount_t IS NOT NULL AND TRY_CAST(transaction_amount_t AS DECIMAL(12, 2)) IS NULL)
          OR (closing_date_t IS NOT NULL AND TRY_CAST(closing_date_t AS DATE) IS NULL))
)
, last AS (
  SELECT DISTINCT ON (property_id) * FROM ch WHERE op = 'insert' AND status = 'completed'
  ORDER BY property_id, change_id DESC
)
SELECT property_id,
       CASE transaction_type WHEN 'sale' THEN 'sold' WHEN 'rental' THEN 'rented' END AS current_status,
       closing_date AS date_sold, CAST(transaction_amount AS DECIMAL(12, 2)) AS sold_price,
       change_id AS closing_change_id
FROM last WHERE property_id IN (SELECT property_id FROM property)
