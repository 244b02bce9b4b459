-- Leads per channel by current status: a lead's last captured status, else its stored one.
WITH c AS (
  SELECT DISTINCT ON (change_id) * FROM change_event WHERE entity = 'client_lead' ORDER BY change_id
), t AS (
  SELECT change_id, op, entity_id AS lead_id, event_time, ingest_time,
         json_extract_string(payload, '$.first_name') AS first_name,
         json_extract_string(payload, '$.last_name') AS last_name,
         json_extract_string(payload, '$.email') AS email,
         json_extract_string(payload, '$.phone') AS phone,
         json_extract_string(payload, '$.assigned_agent_id') AS assigned_agent_id_t,
         json_extract_string(payload, '$.lead_status') AS lead_status
  FROM c WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), ch AS (
  SELECT change_id, op, lead_id, event_time, ingest_time, first_name, last_name, email, phone,
         TRY_CAST(assigned_agent_id_t AS BIGINT) AS assigned_agent_id, lead_status
  FROM t WHERE NOT (assigned_agent_id_t IS NOT NULL AND TRY_CAST(assigned_agent_id_t AS BIGINT) IS NULL)
)
, last AS (SELECT DISTINCT ON (lead_id) lead_id, lead_status FROM ch ORDER BY lead_id, change_id DESC)
, leads AS (
  SELECT l.lead_source, CASE WHEN x.lead_id IS NOT NULL THEN x.lead_status ELSE l.lead_status END AS status
  FROM client_lead l FULL JOIN last x ON x.lead_id = l.lead_id
)
SELECT lead_source, count(*) AS total_leads,
       count(*) FILTER (WHERE status = 'contacted') AS contacted,
       count(*) FILTER (WHERE status = 'qualified') AS qualified,
       count(*) FILTER (WHERE status = 'converted') AS converted,
       round(100.0 * count(*) FILTER (WHERE status = 'converted') / count(*), 2)::DOUBLE AS conversion_rate_pct
FROM leads GROUP BY lead_source
