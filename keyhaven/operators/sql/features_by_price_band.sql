-- Feature counts per list-price band and share of the band's kept counts.
WITH rows AS (
  SELECT CASE WHEN list_price < 300000 THEN 'Under $300K'
              WHEN list_price < 500000 THEN '$300K-500K'
              WHEN list_price < 750000 THEN '$500K-750K'
              ELSE 'Over $750K' END AS price_range,
         unnest(features) AS f
  FROM property
  WHERE current_status IN ('active', 'sold') AND list_price > 0
), g AS (
  SELECT price_range, f.feature_type AS feature_type, f.feature_name AS feature_name, count(*) AS feature_count
  FROM rows GROUP BY 1, 2, 3 HAVING count(*) >= 5
)
SELECT price_range, feature_type, feature_name, feature_count,
       round(100.0 * feature_count / sum(feature_count) OVER (PARTITION BY price_range), 2)::DOUBLE AS percentage_in_range
FROM g
