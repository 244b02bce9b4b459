-- Listing size bands over listing-sale rows (each listing once per sale deal, or once without one).
WITH rows AS (
  SELECT CASE WHEN p.square_footage < 1000 THEN 'Small (<1000 sqft)'
              WHEN p.square_footage < 1500 THEN 'Medium (1000-1500 sqft)'
              WHEN p.square_footage < 2000 THEN 'Large (1500-2000 sqft)'
              ELSE 'Extra Large (>2000 sqft)' END AS size_category,
         p.list_price, p.list_price / nullif(p.square_footage, 0) AS pps,
         d.status, d.closing_date - p.date_listed AS days
  FROM property p LEFT JOIN deal d ON d.property_id = p.property_id AND d.transaction_type = 'sale'
  WHERE p.square_footage IS NOT NULL AND p.list_price > 0
)
SELECT size_category, count(*) AS property_count,
       round(avg(list_price), 0)::DOUBLE AS avg_list_price,
       round(avg(pps), 2)::DOUBLE AS avg_price_per_sqft,
       round(min(pps), 2)::DOUBLE AS min_price_per_sqft,
       round(max(pps), 2)::DOUBLE AS max_price_per_sqft,
       count(*) FILTER (WHERE status = 'completed') AS sold_count,
       round(avg(days), 0)::DOUBLE AS avg_days_to_sell,
       round(100.0 * count(*) FILTER (WHERE status = 'completed') / count(*), 2)::DOUBLE AS sell_through_rate
FROM rows GROUP BY 1
