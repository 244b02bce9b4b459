-- All pairs of manager and team member, then the members' deals and commissions.
WITH RECURSIVE team(manager, member) AS (
  SELECT employee_id, employee_id FROM employee WHERE employee_id IN (SELECT manager_id FROM employee)
  UNION
  SELECT t.manager, e.employee_id FROM team t JOIN employee e ON e.manager_id = t.member
), done AS (
  SELECT listing_agent_id AS id, count(*) AS n, sum(transaction_amount) AS value FROM deal WHERE status = 'completed' GROUP BY 1
), earned AS (
  SELECT id, sum(amount) AS amount FROM (
    SELECT listing_agent_id AS id, commission.listing_agent_amount AS amount FROM deal
    UNION ALL SELECT selling_agent_id, commission.selling_agent_amount FROM deal) GROUP BY id
)
SELECT t.manager AS employee_id, count(*) AS team_size, CAST(coalesce(sum(d.n), 0) AS BIGINT) AS closed_deals,
       CAST(coalesce(sum(d.value), 0) AS DECIMAL(38,2)) AS deal_value, CAST(coalesce(sum(c.amount), 0) AS DECIMAL(38,2)) AS commission_earned
FROM team t LEFT JOIN done d ON d.id = t.member LEFT JOIN earned c ON c.id = t.member
GROUP BY t.manager
