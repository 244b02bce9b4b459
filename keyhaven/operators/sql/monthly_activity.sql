-- Offers of the last 24 months by month of the year, tiered against the mean month.
WITH m AS (
  SELECT CAST(month(offer_date) AS INTEGER) AS month, count(*) AS total_transactions,
         count(*) FILTER (WHERE transaction_type = 'sale') AS sales,
         count(*) FILTER (WHERE transaction_type = 'rental') AS rentals,
         round(avg(transaction_amount), 0)::DOUBLE AS avg_transaction_value,
         round(100.0 * count(*) FILTER (WHERE status = 'completed') / count(*), 2)::DOUBLE AS completion_rate
  FROM deal WHERE offer_date >= CAST(DATE '2024-12-31' - INTERVAL 24 MONTH AS DATE)
  GROUP BY 1
), s AS (SELECT count(*) AS n, sum(total_transactions) AS t FROM m)
SELECT month, monthname(make_date(2000, month, 1)) AS month_name, CAST((month + 2) // 3 AS INTEGER) AS quarter,
       total_transactions, sales, rentals, avg_transaction_value, completion_rate,
       CASE WHEN 5 * s.n * total_transactions >= 6 * s.t THEN 'High Activity'
            WHEN 5 * s.n * total_transactions >= 4 * s.t THEN 'Normal Activity'
            ELSE 'Low Activity' END AS activity_level
FROM m, s
