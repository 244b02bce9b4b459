-- Top five listing agents by whole commission created in the last year; NULL totals rank first.
WITH c AS (
  SELECT d.listing_agent_id AS agent_id,
         CAST(sum(d.commission.total_commission_amount) FILTER (
           WHERE d.commission.created_at >= TIMESTAMP '2023-12-31 00:00:00') AS DECIMAL(38, 2)) AS total_commission,
         count(*) FILTER (WHERE d.commission.created_at >= TIMESTAMP '2023-12-31 00:00:00') AS transactions_count
  FROM deal d WHERE d.commission IS NOT NULL GROUP BY 1
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY c.total_commission DESC NULLS FIRST, c.agent_id) AS INTEGER) AS rank,
         c.agent_id, e.first_name, e.last_name, c.total_commission, c.transactions_count
  FROM c JOIN employee e ON e.employee_id = c.agent_id
)
SELECT * FROM r WHERE rank <= 5
