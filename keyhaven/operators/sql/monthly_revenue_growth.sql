-- Monthly sale revenue and rent income of the last year, with growth on the previous month present.
WITH s AS (
  SELECT CAST(date_trunc('month', closing_date) AS DATE) AS month, sum(transaction_amount) AS v
  FROM deal WHERE transaction_type = 'sale' AND closing_date >= DATE '2023-12-31' GROUP BY 1
), p AS (
  SELECT unnest(payments) AS x FROM lease
), r AS (
  SELECT CAST(date_trunc('month', x.payment_date) AS DATE) AS month, sum(x.amount) AS v
  FROM p WHERE x.payment_type = 'rent' AND x.payment_date >= DATE '2023-12-31' GROUP BY 1
), m AS (
  SELECT coalesce(s.month, r.month) AS month,
         CAST(coalesce(s.v, 0) AS DECIMAL(38, 2)) AS sale_revenue,
         CAST(coalesce(r.v, 0) AS DECIMAL(38, 2)) AS rental_income
  FROM s FULL JOIN r ON r.month = s.month
), t AS (
  SELECT month, sale_revenue, rental_income, CAST(sale_revenue + rental_income AS DECIMAL(38, 2)) AS total_revenue FROM m
), w AS (
  SELECT *, lag(total_revenue) OVER (ORDER BY month) AS prev_month_revenue FROM t
)
SELECT month, sale_revenue, rental_income, total_revenue, prev_month_revenue,
       round(100.0 * (total_revenue - prev_month_revenue) / nullif(prev_month_revenue, 0), 2)::DOUBLE AS mom_growth_pct
FROM w
