-- Each transaction with the values of its last captured change, else as stored.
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
, last AS (SELECT DISTINCT ON (transaction_id) * FROM ch ORDER BY transaction_id, change_id DESC)
SELECT coalesce(l.transaction_id, d.transaction_id) AS transaction_id,
       CASE WHEN l.change_id IS NULL THEN d.transaction_code ELSE l.transaction_code END AS transaction_code,
       CASE WHEN l.change_id IS NULL THEN d.property_id ELSE l.property_id END AS property_id,
       CASE WHEN l.change_id IS NULL THEN d.listing_agent_id ELSE l.listing_agent_id END AS listing_agent_id,
       CASE WHEN l.change_id IS NULL THEN d.selling_agent_id ELSE l.selling_agent_id END AS selling_agent_id,
       CASE WHEN l.change_id IS NULL THEN d.transaction_type ELSE l.transaction_type END AS transaction_type,
       CASE WHEN l.change_id IS NULL THEN d.status ELSE l.status END AS status,
       CASE WHEN l.change_id IS NULL THEN d.transaction_amount ELSE l.transaction_amount END AS transaction_amount,
       CASE WHEN l.change_id IS NULL THEN d.closing_date ELSE l.closing_date END AS closing_date,
       l.change_id AS last_change_id
FROM deal d FULL JOIN last l ON l.transaction_id = d.transaction_id
