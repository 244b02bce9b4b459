-- Active renters with leases: lease counts, span, payment-weighted rent and payment success.
WITH renters AS (
  SELECT client_id, full_name, email, registration_date FROM client
  WHERE len(list_filter(roles, lambda r: r.role_type = 'renter' AND r.is_active)) > 0
), l AS (
  SELECT renter_id, lease_status, monthly_rent, lease_start_date, lease_end_date,
         coalesce(len(payments), 0) AS n_pay,
         coalesce(len(list_filter(payments, lambda p: p.status = 'completed')), 0) AS n_ok
  FROM lease
)
SELECT c.client_id, c.full_name, c.email, c.registration_date,
       count(*) AS total_leases,
       count(*) FILTER (WHERE l.lease_status = 'active') AS current_leases,
       round(sum(l.monthly_rent * greatest(l.n_pay, 1))
             / sum(CASE WHEN l.monthly_rent IS NOT NULL THEN greatest(l.n_pay, 1) END), 0)::DOUBLE AS avg_rental_amount,
       min(l.lease_start_date) AS first_lease_date,
       max(l.lease_end_date) AS latest_lease_end,
       sum(l.n_pay)::BIGINT AS total_payments_made,
       sum(l.n_ok)::BIGINT AS successful_payments,
       round(100.0 * sum(l.n_ok) / nullif(sum(l.n_pay), 0), 2)::DOUBLE AS payment_success_rate
FROM renters c JOIN l ON l.renter_id = c.client_id
GROUP BY c.client_id, c.full_name, c.email, c.registration_date
