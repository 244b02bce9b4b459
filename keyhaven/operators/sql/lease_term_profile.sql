-- Active and expired leases by term band.
WITH l AS (
  SELECT lease_end_date - lease_start_date AS d, monthly_rent, security_deposit FROM lease
  WHERE lease_status IN ('active', 'expired')
)
SELECT CASE WHEN d <= 180 THEN 'Short-term (≤6 months)' WHEN d <= 365 THEN 'Standard (6-12 months)'
            ELSE 'Long-term (>12 months)' END AS lease_term_category,
       count(*) AS lease_count,
       round(avg(d), 0)::DOUBLE AS avg_duration_days,
       round(avg(monthly_rent), 0)::DOUBLE AS avg_monthly_rent,
       round(avg(security_deposit), 0)::DOUBLE AS avg_security_deposit,
       round(avg(CASE WHEN security_deposit IS NOT NULL AND monthly_rent <> 0
                      THEN security_deposit / monthly_rent END), 1)::DOUBLE AS deposit_to_rent_ratio,
       round(min(monthly_rent), 0)::DOUBLE AS min_rent,
       round(max(monthly_rent), 0)::DOUBLE AS max_rent
FROM l GROUP BY 1
