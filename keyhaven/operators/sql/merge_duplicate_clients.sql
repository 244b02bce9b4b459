-- Clients with the same email as one, with all their roles and references.
WITH k AS (
  SELECT *, CASE WHEN trim(email) <> '' AND NOT lower(trim(email)) LIKE '%@email.com' THEN lower(trim(email)) END AS person FROM client
), g AS (
  SELECT *, min(client_id) OVER (PARTITION BY person, CASE WHEN person IS NULL THEN client_id END) AS kept FROM k
), refs AS (
  SELECT client_id AS id FROM appointment
  UNION ALL SELECT buyer_id FROM deal UNION ALL SELECT seller_id FROM deal
  UNION ALL SELECT renter_id FROM deal UNION ALL SELECT landlord_id FROM deal
  UNION ALL SELECT renter_id FROM lease UNION ALL SELECT landlord_id FROM lease
), n AS (SELECT g.kept, count(*) AS n FROM refs JOIN g ON g.client_id = refs.id GROUP BY g.kept),
r AS (SELECT kept, string_agg(DISTINCT role_type, ',' ORDER BY role_type) AS types
      FROM (SELECT kept, unnest(roles).role_type AS role_type FROM g) GROUP BY kept)
SELECT g.kept AS client_id, string_agg(CAST(client_id AS VARCHAR), ',' ORDER BY client_id) AS merged_ids,
       arg_min(full_name, client_id) AS full_name, arg_min(phone, client_id) FILTER (phone IS NOT NULL) AS phone,
       coalesce(any_value(r.types), '') AS role_types, coalesce(any_value(n.n), 0) AS reference_rows
FROM g LEFT JOIN n ON n.kept = g.kept LEFT JOIN r ON r.kept = g.kept
GROUP BY g.kept
