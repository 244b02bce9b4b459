-- One row per element of client.roles.
SELECT r.client_role_id, client_id, r.role_type, r.is_active, r.created_at
FROM (SELECT client_id, unnest(roles) AS r FROM client)
