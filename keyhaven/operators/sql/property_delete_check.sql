-- Deletability of every listing: features and media go with it, other references block.
WITH refs AS (
  SELECT property_id AS id FROM appointment UNION ALL SELECT property_id FROM deal
  UNION ALL SELECT property_id FROM lease UNION ALL SELECT property_id FROM marketing_campaign
  UNION ALL SELECT property_id FROM client_lead
), n AS (SELECT id, count(*) AS k FROM refs WHERE id IS NOT NULL GROUP BY id)
SELECT p.property_id, coalesce(n.k, 0) = 0 AS deletable, coalesce(n.k, 0) AS blocking_rows,
       CAST(coalesce(len(p.features), 0) AS INTEGER) AS features_removed
FROM property p LEFT JOIN n ON n.id = p.property_id
