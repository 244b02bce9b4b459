-- Deletability of every client: roles go with it, any appointment, deal party or lease party blocks.
WITH refs AS (
  SELECT client_id AS id FROM appointment
  UNION ALL SELECT buyer_id FROM deal UNION ALL SELECT seller_id FROM deal
  UNION ALL SELECT renter_id FROM deal UNION ALL SELECT landlord_id FROM deal
  UNION ALL SELECT renter_id FROM lease UNION ALL SELECT landlord_id FROM lease
), n AS (SELECT id, count(*) AS k FROM refs WHERE id IS NOT NULL GROUP BY id)
SELECT c.client_id, coalesce(n.k, 0) = 0 AS deletable, coalesce(n.k, 0) AS blocking_rows,
       CAST(coalesce(len(c.roles), 0) AS INTEGER) AS roles_removed
FROM client c LEFT JOIN n ON n.id = c.client_id
