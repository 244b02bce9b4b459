-- Every open buyer lead against every active listing; the ten newest matches of each lead.
WITH m AS (
  SELECT l.lead_id, p.property_id, count(*) OVER (PARTITION BY l.lead_id) AS matching_listings,
         CAST(row_number() OVER (PARTITION BY l.lead_id ORDER BY p.date_listed DESC, p.property_id) AS INTEGER) AS match_rank
  FROM client_lead l JOIN property p
    ON p.list_price >= coalesce(l.budget_min, p.list_price) AND p.list_price <= coalesce(l.budget_max, p.list_price)
   AND (coalesce(trim(l.preferred_location), '') = '' OR lower(trim(l.preferred_location)) = lower(trim(p.city)))
  WHERE l.interest_type = 'buying' AND l.lead_status IN ('new', 'contacted', 'qualified') AND p.current_status = 'active'
)
SELECT lead_id, match_rank, property_id, matching_listings FROM m WHERE match_rank <= 10
