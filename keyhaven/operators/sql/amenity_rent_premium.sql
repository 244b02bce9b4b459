-- Mean rent per feature of active leases on rented listings, against all active leases.
WITH active AS (
  SELECT l.monthly_rent, p.current_status, p.square_footage, p.features
  FROM lease l JOIN property p ON p.property_id = l.property_id
  WHERE l.lease_status = 'active'
), rows AS (
  SELECT monthly_rent, square_footage, unnest(features) AS f FROM active WHERE current_status = 'rented'
)
SELECT f.feature_type AS feature_type, f.feature_name AS feature_name, count(*) AS properties_with_feature,
       round(avg(monthly_rent), 0)::DOUBLE AS avg_rent_with_feature,
       round(avg(monthly_rent) - (SELECT avg(monthly_rent) FROM active), 0)::DOUBLE AS rent_premium,
       round(avg(CASE WHEN square_footage <> 0 THEN monthly_rent / square_footage END), 2)::DOUBLE AS rent_per_sqft
FROM rows GROUP BY 1, 2 HAVING count(*) >= 3
