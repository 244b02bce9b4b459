-- Recent completed campaigns by type: cost, leads per dollar and share whose listing is sold.
SELECT c.campaign_type, count(*) AS total_campaigns,
       round(avg(c.budget), 0)::DOUBLE AS avg_budget,
       round(avg(c.actual_cost), 0)::DOUBLE AS avg_actual_cost,
       round(avg(c.leads_generated), 0)::DOUBLE AS avg_leads_generated,
       round(avg(CASE WHEN c.actual_cost <> 0 THEN c.leads_generated / c.actual_cost END), 4)::DOUBLE AS leads_per_dollar,
       count(*) FILTER (WHERE p.current_status = 'sold') AS properties_sold,
       round(100.0 * count(*) FILTER (WHERE p.current_status = 'sold') / count(*), 2)::DOUBLE AS success_rate
FROM marketing_campaign c JOIN property p ON p.property_id = c.property_id
WHERE c.status = 'completed' AND c.start_date >= CAST(DATE '2024-12-31' - INTERVAL 18 MONTH AS DATE)
GROUP BY c.campaign_type HAVING count(*) >= 5
