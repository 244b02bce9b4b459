-- Commissions accrued when a transaction is updated to completed and has none yet.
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
, h AS (
  SELECT ch.*, CASE WHEN row_number() OVER w = 1 THEN d.status ELSE lag(ch.status) OVER w END AS before_status
  FROM ch LEFT JOIN deal d ON d.transaction_id = ch.transaction_id
  WINDOW w AS (PARTITION BY ch.transaction_id ORDER BY ch.change_id)
), f AS (
  SELECT * FROM h
  WHERE op = 'update' AND status = 'completed' AND before_status IS NOT NULL AND before_status <> 'completed'
    AND transaction_id NOT IN (SELECT transaction_id FROM deal WHERE commission IS NOT NULL)
), p AS (
  SELECT f.*, le.commission_rate AS lr, se.commission_rate AS sr, round(f.transaction_amount * 0.06, 2) AS total
  FROM f LEFT JOIN employee le ON le.employee_id = f.listing_agent_id
         LEFT JOIN employee se ON se.employee_id = f.selling_agent_id
  WHERE le.commission_rate IS NOT NULL
), first AS (SELECT DISTINCT ON (transaction_id) * FROM p ORDER BY transaction_id, change_id)
SELECT transaction_id, change_id, CAST(total AS DECIMAL(10, 2)) AS total_commission_amount, listing_agent_id,
       CAST(round(total * lr * 0.01, 2) AS DECIMAL(10, 2)) AS listing_agent_amount, selling_agent_id,
       CAST(CASE WHEN selling_agent_id IS NULL THEN 0 ELSE round(total * sr * 0.01, 2) END AS DECIMAL(10, 2))
         AS selling_agent_amount,
       'pending' AS payout_status, CAST(50 AS DECIMAL(4, 2)) AS office_split_percentage, event_time AS created_at
FROM first
