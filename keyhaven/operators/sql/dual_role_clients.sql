-- Clients with both an active buyer role and an active seller role.
SELECT client_id, full_name, 'buyer, seller' AS roles FROM client
WHERE len(list_filter(roles, lambda r: r.role_type = 'buyer' AND r.is_active)) > 0
  AND len(list_filter(roles, lambda r: r.role_type = 'seller' AND r.is_active)) > 0
