-- Security-feature share per city and zip over listing-feature rows, with a relative value index.
WITH listed AS (
  SELECT property_id, city, zip_code, list_price FROM property
  WHERE current_status IN ('active', 'sold') AND list_price > 0
), feats AS (
  SELECT property_id, unnest(features) AS f FROM property
), rows AS (
  SELECT l.city, l.zip_code, l.list_price, x.f.feature_name AS feature_name
  FROM listed l LEFT JOIN feats x ON x.property_id = l.property_id
), g AS (
  SELECT city, zip_code, count(*) AS total_properties, avg(list_price) AS v,
         count(*) FILTER (WHERE feature_name ILIKE '%security%' OR feature_name ILIKE '%alarm%'
                                OR feature_name ILIKE '%gate%') AS security_properties
  FROM rows GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT city, zip_code, total_properties, round(v, 0)::DOUBLE AS avg_property_value, security_properties,
       round(100.0 * security_properties / total_properties, 2)::DOUBLE AS security_feature_percentage,
       CASE WHEN 100.0 * security_properties / total_properties >= 50 THEN 'High Security Area'
            WHEN 100.0 * security_properties / total_properties >= 25 THEN 'Medium Security Area'
            ELSE 'Standard Area' END AS security_rating,
       round(100.0 * v / (SELECT avg(v) FROM g), 2)::DOUBLE AS relative_value_index
FROM g
