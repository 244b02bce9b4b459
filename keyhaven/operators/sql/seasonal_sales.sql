-- Completed sales closed in the last 24 months by quarter of the year.
SELECT CAST(quarter(d.closing_date) AS INTEGER) AS quarter,
       CASE quarter(d.closing_date) WHEN 1 THEN 'Q1 (Jan-Mar)' WHEN 2 THEN 'Q2 (Apr-Jun)'
            WHEN 3 THEN 'Q3 (Jul-Sep)' ELSE 'Q4 (Oct-Dec)' END AS season,
       count(*) AS total_sales,
       round(avg(d.transaction_amount), 0)::DOUBLE AS avg_sale_price,
       round(avg(d.closing_date - p.date_listed), 0)::DOUBLE AS avg_days_on_market,
       round(avg(CASE WHEN p.list_price <> 0 THEN 100.0 * d.transaction_amount / p.list_price END), 2)::DOUBLE
         AS avg_sale_to_list_ratio,
       count(*) FILTER (WHERE d.transaction_amount > p.list_price) AS sales_above_asking
FROM deal d JOIN property p ON p.property_id = d.property_id
WHERE d.transaction_type = 'sale' AND d.status = 'completed'
  AND d.closing_date >= CAST(DATE '2024-12-31' - INTERVAL 24 MONTH AS DATE)
GROUP BY 1, 2
