-- Active listings priced from last year's comparable sales of the same zip and type.
WITH comps AS (
  SELECT zip_code, property_type_id, count(*) AS n, avg(sold_price / square_footage) AS pps
  FROM property
  WHERE current_status = 'sold' AND date_sold > DATE '2024-12-31' - 365 AND date_sold <= DATE '2024-12-31'
    AND sold_price > 0 AND square_footage > 0
  GROUP BY 1, 2
)
SELECT p.property_id, p.list_price, coalesce(c.n, 0) AS comp_count, c.pps AS comp_price_per_sqft,
       round(c.pps * p.square_footage, 0)::DOUBLE AS estimated_price
FROM property p LEFT JOIN comps c ON c.zip_code = p.zip_code AND c.property_type_id = p.property_type_id
WHERE p.current_status = 'active' AND p.square_footage <> 0
