-- Monthly counts of each neighborhood's events, and the change of their sum against the calendar month before.
WITH e AS (
  SELECT city, zip_code, CAST(date_trunc('month', date_listed) AS DATE) AS month, 'l' AS kind, 0 AS value
  FROM property WHERE date_listed IS NOT NULL
  UNION ALL
  SELECT p.city, p.zip_code, CAST(date_trunc('month', o.day) AS DATE), o.kind, o.value
  FROM (
    SELECT property_id, CAST(scheduled_datetime AS DATE) AS day, 's' AS kind, 0 AS value FROM appointment
    UNION ALL SELECT property_id, CAST(created_at AS DATE), 'i', 0 FROM client_lead
    UNION ALL SELECT property_id, offer_date, 'o', 0 FROM deal
    UNION ALL SELECT property_id, closing_date, 'c', CASE WHEN transaction_type = 'sale' THEN transaction_amount ELSE 0 END
    FROM deal WHERE status = 'completed'
  ) o JOIN property p USING (property_id) WHERE o.day IS NOT NULL
), m AS (
  SELECT city, zip_code, month, count(*) FILTER (kind = 'l') AS new_listings, count(*) FILTER (kind = 's') AS showings,
         count(*) FILTER (kind = 'i') AS leads, count(*) FILTER (kind = 'o') AS offers, count(*) FILTER (kind = 'c') AS closings,
         CAST(coalesce(sum(value), 0) AS DECIMAL(38,2)) AS sales_value, count(*) AS total
  FROM e GROUP BY city, zip_code, month
)
SELECT m.city, m.zip_code, m.month, m.new_listings, m.showings, m.leads, m.offers, m.closings, m.sales_value,
       m.total - coalesce(b.total, 0) AS activity_change
FROM m LEFT JOIN m b ON b.city = m.city AND b.zip_code = m.zip_code AND b.month = m.month - INTERVAL 1 MONTH
