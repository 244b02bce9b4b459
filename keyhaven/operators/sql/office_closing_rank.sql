-- Listing offices ranked by mean days from offer to closing on sales.
WITH g AS (
  SELECT o.office_id, o.office_name, avg(d.closing_date - d.offer_date) AS avg_days_to_close, count(*) AS total_sales
  FROM deal d JOIN property p ON p.property_id = d.property_id JOIN office o ON o.office_id = p.listing_office_id
  WHERE d.transaction_type = 'sale' AND d.closing_date IS NOT NULL
  GROUP BY o.office_id, o.office_name
)
SELECT CAST(rank() OVER (ORDER BY avg_days_to_close) AS INTEGER) AS closing_rank,
       office_id, office_name, avg_days_to_close, total_sales
FROM g
