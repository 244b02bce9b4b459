-- One row per element of lease.payments.
SELECT p.payment_id, lease_id, p.payment_date, p.amount, p.payment_type, p.payment_method, p.reference_number,
       p.status, p.notes
FROM (SELECT lease_id, unnest(payments) AS p FROM lease)
