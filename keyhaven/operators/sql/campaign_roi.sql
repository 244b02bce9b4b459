-- Deal revenue closed on each recent campaign's listing while it ran, per cost and per lead.
WITH rev AS (
  SELECT c.campaign_id, sum(d.transaction_amount) AS r
  FROM marketing_campaign c JOIN deal d
    ON d.property_id = c.property_id
   AND d.closing_date BETWEEN c.start_date AND coalesce(c.end_date, DATE '2024-12-31')
  WHERE c.start_date >= CAST(DATE '2024-12-31' - INTERVAL 1 YEAR AS DATE)
  GROUP BY c.campaign_id
)
SELECT c.campaign_id, c.campaign_name, c.actual_cost, c.leads_generated,
       coalesce(r.r, 0)::DECIMAL(38, 2) AS total_revenue,
       round(coalesce(r.r, 0) / nullif(c.actual_cost, 0), 2)::DOUBLE AS roi_multiplier,
       round(coalesce(r.r, 0) / nullif(c.leads_generated, 0), 2)::DOUBLE AS revenue_per_lead
FROM marketing_campaign c LEFT JOIN rev r ON r.campaign_id = c.campaign_id
