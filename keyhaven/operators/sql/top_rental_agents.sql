-- Active agents with at least three active leases on rented listings they list.
WITH r AS (
  SELECT p.listing_agent_id AS employee_id, p.property_id, l.lease_id, l.monthly_rent,
         coalesce(CAST(p.bedrooms AS VARCHAR), '') || '-bed' AS label
  FROM property p JOIN lease l ON l.property_id = p.property_id
  WHERE p.current_status = 'rented' AND l.lease_status = 'active'
), agg AS (
  SELECT employee_id, count(DISTINCT property_id) AS rental_properties_managed,
         count(DISTINCT lease_id) AS active_leases, avg(monthly_rent) AS avg_rent,
         string_agg(DISTINCT label, ', ' ORDER BY label) AS property_types_managed
  FROM r GROUP BY employee_id HAVING count(DISTINCT lease_id) >= 3
), appts AS (
  SELECT agent_id, count(*) AS n FROM appointment GROUP BY agent_id
)
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS agent_name, e.phone, e.email, o.office_name,
       a.rental_properties_managed, a.active_leases, round(a.avg_rent, 0)::DOUBLE AS avg_rental_price,
       a.property_types_managed, coalesce(ap.n, 0) AS total_appointments
FROM employee e
JOIN office o ON o.office_id = e.office_id
JOIN agg a ON a.employee_id = e.employee_id
LEFT JOIN appts ap ON ap.agent_id = e.employee_id
WHERE e.employment_status = 'active'
