-- This year's leads per source by current status.
SELECT lead_source, count(*) AS total_leads,
       count(*) FILTER (WHERE lead_status = 'contacted') AS contacted,
       count(*) FILTER (WHERE lead_status = 'qualified') AS qualified,
       count(*) FILTER (WHERE lead_status = 'converted') AS converted,
       round(100.0 * count(*) FILTER (WHERE lead_status = 'converted') / count(*), 2)::DOUBLE AS conversion_rate_pct
FROM client_lead
WHERE created_at >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY lead_source
