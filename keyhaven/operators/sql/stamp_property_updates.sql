-- Listings after captured updates and closings, stamped with the time of the last one.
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
, pc AS (
  SELECT DISTINCT ON (change_id) change_id, entity_id AS property_id, event_time,
         json_extract_string(payload, '$.current_status') AS current_status,
         json_extract_string(payload, '$.list_price') AS list_price_t
  FROM change_event
  WHERE entity = 'property' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  ORDER BY change_id
), pcs AS (
  SELECT property_id, change_id, event_time, current_status, TRY_CAST(list_price_t AS DECIMAL(12, 2)) AS list_price,
         false AS closing
  FROM pc WHERE NOT (list_price_t IS NOT NULL AND TRY_CAST(list_price_t AS DECIMAL(12, 2)) IS NULL)
), closing AS (
  SELECT DISTINCT ON (property_id) property_id, change_id, event_time,
         CASE transaction_type WHEN 'sale' THEN 'sold' WHEN 'rental' THEN 'rented' END AS current_status
  FROM ch WHERE op = 'insert' AND status = 'completed' ORDER BY property_id, change_id DESC
), ev AS (
  SELECT * FROM pcs
  UNION ALL
  SELECT property_id, change_id, event_time, current_status, CAST(NULL AS DECIMAL(12, 2)), true FROM closing
), last AS (
  SELECT DISTINCT ON (property_id) property_id, current_status, event_time FROM ev ORDER BY property_id, change_id DESC
), lastp AS (
  SELECT DISTINCT ON (property_id) property_id, list_price FROM ev WHERE NOT closing
  ORDER BY property_id, change_id DESC
)
SELECT p.property_id, last.current_status,
       CAST(CASE WHEN lastp.property_id IS NOT NULL THEN lastp.list_price ELSE p.list_price END AS DECIMAL(12, 2))
         AS list_price,
       last.event_time AS updated_at
FROM property p JOIN last ON last.property_id = p.property_id LEFT JOIN lastp ON lastp.property_id = p.property_id
